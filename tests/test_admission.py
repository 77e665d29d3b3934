"""Tests for quality-gated CSV ingestion, using synthetic files and simulated crashes."""

import pyarrow.compute as pc
import pytest

from duecast.layers.bronze import HEADER_ALIASES
from duecast.plans.streams import gated_delivery_run
from duecast.schema import BRONZE, GOLD, SILVER
from duecast.sources.store import TableStore
from duecast.streaming import admission
from tests.support import (
    make_account,
    assert_same_rows,
    write_input_file,
    run_in_duckdb,
    read_table,
)


def to_csv_text(*accounts: dict) -> str:
    rows = [
        [aliases[0] for aliases in HEADER_ALIASES.values()],
        *map(dict.values, accounts),
    ]
    return "".join(",".join(map(str, row)) + "\n" for row in rows)


def test_files_are_loaded_exactly_once_after_crash(
    spark, small_tables, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    write_input_file(
        landing_dir, "model_nodes", read_table(small_tables, "model_nodes")
    )
    assert gated_delivery_run(spark, str(landing_dir), output).isEmpty()

    (landing_dir / "good.csv").write_text(
        to_csv_text(make_account(id=1), make_account(id=1))
    )
    (landing_dir / "bad.csv").write_text(
        to_csv_text(make_account(id=2, default_payment=7))
    )
    (landing_dir / "empty.csv").touch()
    original_append = TableStore.append_batch

    def crash_before_gold(store, table, *args):
        if table == GOLD:
            raise OSError("storage is away")
        return original_append(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(TableStore, "append_batch", crash_before_gold)
        gated_delivery_run(spark, str(landing_dir), output)
    (landing_dir / "later.csv").write_text(to_csv_text(make_account(id=3)))
    gated_delivery_run(spark, str(landing_dir), output)
    files_before = set(tmp_path.rglob("*"))
    (landing_dir / "good.csv").write_text(to_csv_text(make_account(id=9)))
    result_df = gated_delivery_run(spark, str(landing_dir), output).select(
        "file_name", "id", "outcome"
    )

    assert set(tmp_path.rglob("*")) == files_before
    assert sorted(result_df.collect()) == [
        ("bad.csv", 2, "quarantined"),
        *[("good.csv", 1, "loaded")] * 2,
        ("later.csv", 3, "loaded"),
    ]
    store = TableStore(spark, output)
    for table in (BRONZE, SILVER, GOLD, admission.SCORES):
        assert sorted(row.id for row in store.read(table).collect()) == [1, 1, 3]
    gate_results = store.read(admission.VERDICTS).orderBy("file_name").collect()
    assert [row.gate for row in gate_results] == [
        "BLOCKED",
        "BLOCKED",
        "PASSED",
        "PASSED",
    ]
    quarantined = store.read(admission.QUARANTINED_LINES).orderBy("line_no").collect()
    assert [row.line_text for row in quarantined] == (
        landing_dir / "bad.csv"
    ).read_text().splitlines()
    assert {row.failed_checks for row in quarantined} == {"target"}


def test_handles_out_of_order_and_duplicate_files(spark, odd_tables, tmp_path):
    source = write_input_file(
        tmp_path / "source", "model_nodes", read_table(odd_tables, "model_nodes")
    )
    lines = read_table(odd_tables, "csv_lines")
    subset = lines.filter(
        pc.field("file_name").isin(pc.unique(lines["file_name"])[::2])
    )
    for deliveries in ([subset, subset], [lines]):
        for delivery in deliveries:
            write_input_file(tmp_path / "source", "csv_lines", delivery)
        result_df = gated_delivery_run(spark, source, str(tmp_path / "output"))
    assert_same_rows(result_df, run_in_duckdb(odd_tables, "gated_delivery_run"))
