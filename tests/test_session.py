"""Tests for how jobs configure and use the caller's SparkSession."""

import pytest

from duecast.plans.streams import stream_summary
from duecast.session import run_concurrently, apply_query_settings


def test_query_settings_preserve_user_config(spark, setting):
    setting("spark.sql.codegen.hugeMethodLimit", "12345")
    assert (
        apply_query_settings(spark).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "12345"
    )


def test_stateful_stream_does_not_modify_caller_config(
    spark, small_tables, setting, tmp_path, monkeypatch
):
    setting("spark.sql.shuffle.partitions", "4000")
    with monkeypatch.context() as patch:
        patch.setattr(spark.conf, "set", lambda *args: pytest.fail(f"changed {args}"))
        stream_summary(spark, small_tables, str(tmp_path))
    assert '"4000"' not in next(tmp_path.glob("_progress/*/offsets/0")).read_text()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
