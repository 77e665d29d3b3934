"""Tests for daily job orchestration and its quality gate, using simulated failures."""

import pyarrow as pa
import pytest

from duecast.plans import daily, layers
from duecast.sources.store import TableStore
from tests.support import write_input_file, read_table


def inject_transient_failures(monkeypatch, step_name: str, num_failures: int) -> None:
    original_step = getattr(layers, step_name)
    remaining_failures = iter(range(num_failures))

    def flaky_step(*args):
        if next(remaining_failures, None) is not None:
            raise OSError("storage is away")
        return original_step(*args)

    monkeypatch.setattr(layers, step_name, flaky_step)


def test_invalid_labels_block_monitoring_and_streaming(spark, small_tables, tmp_path):
    upload = read_table(small_tables, "upload_rows").drop_columns("y")
    labels = pa.array(["1", "0"] + ["maybe"] * (len(upload) - 2))
    source = write_input_file(
        tmp_path / "source", "upload_rows", upload.append_column("y", labels)
    )
    run_summary = daily.daily_run(spark, source, str(tmp_path / "output")).collect()
    blocked = [
        (row.task, row.row_count) for row in run_summary if row.status == "BLOCKED"
    ]
    assert blocked == [("monitoring", None)] * 2 + [("streaming", None)] * 2
    assert (
        len(TableStore(spark, str(tmp_path / "output")).tables())
        == len(run_summary) - 4
        == 6
    )
