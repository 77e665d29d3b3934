"""Tests for data quality check statuses, row count bounds and the quality gate."""

import pytest

from duecast.operators.quality import QualityGateError, RowCountRange, check_bronze
from duecast.plans import quality
from duecast.schema import BRONZE_COLUMNS
from duecast.sources.store import TableStore
from tests.support import make_account, make_arrow_table, write_input_file, make_df


def collect_check_statuses(log_df) -> dict[str, str]:
    return dict(log_df.select("check_name", "status").collect())


def test_check_warns_only_above_95_percent_pass_rate(spark):
    rows = [
        make_account(id=i, age=None if i < 5 else 30, sex=None if i < 4 else 1)
        for i in range(100)
    ]
    statuses = collect_check_statuses(
        check_bronze(make_df(spark, rows), RowCountRange(100, 100))
    )
    assert (statuses.pop("not_null_age"), statuses.pop("not_null_sex")) == (
        "FAIL",
        "WARN",
    )
    assert set(statuses.values()) == {"PASS"}


def test_missing_columns_are_reported_and_fail_quality_gate(spark, tmp_path):
    incomplete_table = make_arrow_table([make_account()], BRONZE_COLUMNS).drop_columns(
        ["age", "pay_status_2"]
    )
    source = write_input_file(tmp_path, "bronze_accounts", incomplete_table)
    output = str(tmp_path / "output")
    statuses = collect_check_statuses(quality.data_quality_run(spark, source, output))
    assert statuses["schema_completeness"] == statuses["not_null_age"] == "FAIL"

    log_df = TableStore(spark, output).read(quality.QUALITY_LOG)
    assert log_df.filter("run_at IS NOT NULL").count() == 37
    with pytest.raises(QualityGateError, match="Bronze:schema_completeness"):
        quality.quality_gate(spark, source, RowCountRange(1), enforce=True)


def test_quality_gate_enforces_row_count_range(spark, small_tables):
    with pytest.raises(QualityGateError, match="Bronze:record_count_range"):
        quality.quality_gate(spark, small_tables, enforce=True)
    result_df = quality.quality_gate(
        spark, small_tables, RowCountRange(10, 5_000), enforce=True
    )
    assert [row.gate for row in result_df.collect()] == ["PASSED", "PASSED"]


def test_distribution_checks_report_observed_statistics(spark, tmp_path):
    rows = [make_account(age=age, credit_limit=None) for age in (18, 42, None)]
    source = write_input_file(
        tmp_path, "bronze_accounts", make_arrow_table(rows, BRONZE_COLUMNS)
    )
    checks = quality.quality_checks_distribution(spark, source).collect()
    actual = {row.check_name: (row.status, *row[-3:]) for row in checks}
    assert actual["distribution_age"] == ("PASS", 18, 42, 30)
    assert actual["distribution_credit_limit"] == ("FAIL", None, None, None)
