"""Tests for the command-line interface."""

import pytest

from duecast.cli import main
from duecast.operators.quality import QualityGateError
from duecast.plans.catalog import JOBS
from duecast.sources.store import TableStore
from tests.support import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) < set(capsys.readouterr().out.split())


def test_prints_report_to_stdout(spark, small_tables, capsys):
    main(["default_rate_by_risk_band", small_tables])
    assert "3. High Risk (9+)" in capsys.readouterr().out


def test_writes_tables_and_result_to_requested_locations(spark, small_tables, tmp_path):
    output = str(tmp_path / "output")
    result_path = str(tmp_path / "result")
    main(
        [
            "silver_transform",
            small_tables,
            "--output",
            output,
            "--save",
            result_path,
            "--schema",
            "a",
        ]
    )
    assert_same_rows(
        spark.read.parquet(result_path), TableStore(spark, output).read("silver")
    )
    assert_same_rows(spark.read.parquet(result_path), spark.table("a.silver"))


def test_enforce_flag_raises_on_quality_gate_failure(spark, small_tables):
    with pytest.raises(QualityGateError):
        main(["quality_gate", small_tables, "--window", "1000000..", "--enforce"])
