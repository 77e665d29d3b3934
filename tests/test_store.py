"""Tests that table writes are atomic and idempotent, and preserve pre-existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from duecast.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_df,
    create_scratch_folder,
    ensure_checkpoint_folder,
    materialize_as_parquet,
)
from duecast.sources.store import MissingTableError, RowCountMismatchError, TableStore


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables {1}"))


def reopen_store(store):
    return TableStore(store.spark, store.root.path)


def test_replace_stores_timestamp_but_returns_original_columns(spark, store):
    store.replace("numbers", spark.range(9))
    assert store.replace(
        "numbers", spark.range(3), stamp="at", verify=True
    ).columns == ["id"]
    assert ids(reopen_store(store).read("numbers").filter("at IS NOT NULL")) == [
        0,
        1,
        2,
    ]


def test_row_count_mismatch_prevents_publish(spark, store, monkeypatch):
    original_write = store._write

    def write_one_row(table, df, *args):
        return original_write(table, df.limit(1), *args)

    monkeypatch.setattr(store, "_write", write_one_row)
    with pytest.raises(RowCountMismatchError, match="1 rows instead of 3"):
        store.replace("numbers", spark.range(3), verify=True)
    assert not store.has("numbers")


def test_failed_write_preserves_previous_version(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.replace("numbers", spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert ids(reopen_store(store).read("numbers")) == [0, 1]


def test_replace_can_overwrite_its_source_table(spark, store):
    store.replace("numbers", spark.range(2))
    for _ in range(3):
        store.replace("numbers", store.read("numbers").selectExpr("id + 1 AS id"))
    assert ids(store.read("numbers")) == [3, 4]


def test_cleanup_only_removes_versions_from_current_run(spark, store):
    store.replace("numbers", spark.range(1))
    existing_files = set(Path(store.root.path).rglob("*"))
    reopened_store = reopen_store(store)
    for row_count in range(4):
        reopened_store.replace("numbers", spark.range(row_count))
    assert existing_files < set(Path(store.root.path).rglob("*"))
    assert len(reopened_store.superseded("numbers")) == 2


def test_history_includes_versions_from_previous_runs(spark, store):
    for run in range(3):
        reopen_store(store).replace("log", spark.range(run, run + 1))
    assert (ids(store.read("log")), ids(store.history("log"))) == ([2], [0, 1, 2])


def test_append_batch_is_idempotent(spark, store):
    for batch_id in (0, 1, 1):
        reopen_store(store).append_batch(
            "numbers", spark.range(batch_id, batch_id + 1), batch_id
        )
    assert ids(store.read("numbers")) == [0, 1]


def test_shards_are_replaced_independently(spark, store):
    store.replace_shards(
        "numbers", spark.range(12).selectExpr("id", "id % 11 AS shard"), 0
    )
    store.replace_shards(
        "numbers", spark.range(99, 100).selectExpr("id", "0 AS shard"), 1
    )
    assert ids(reopen_store(store).read("numbers")) == [*range(1, 11), 99]
    assert ids(store.read("numbers", shards=[0, 1])) == [1, 99]
    assert store.read("numbers", shards=[77]).isEmpty()


def test_tables_can_be_queried_in_sql(spark, store):
    for batch_id in range(2):
        store.append_batch("numbers", spark.range(4), batch_id)
    reopen_store(store).register_views("stored")
    assert spark.sql("SELECT sum(id) FROM stored.numbers").first()[0] == 12


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="numbers"):
        store.read("numbers")


def test_intermediate_results_use_shared_checkpoint_folder(spark):
    checkpoint_folder = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_folder.glob("*/rdd-*"))
    checkpointed_df = checkpoint_df(spark.range(50).selectExpr("rand() AS id"))
    assert set(checkpoint_folder.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 50 and ids(checkpointed_df) == ids(
        checkpointed_df
    )
    assert Path(create_scratch_folder(spark)).parent == checkpoint_folder


def test_materialize_as_parquet_uses_checkpoint_folder_and_caller_config(
    spark, setting
):
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.adaptive.enabled", False)
    df = materialize_as_parquet(spark.range(50).repartition("id"))
    assert ids(df) == list(range(50)) and df.sparkSession is spark
    assert [spark.conf.get(CHECKPOINT_SETTING) in file for file in df.inputFiles()] == [
        True
    ] * 3


def test_cluster_requires_configured_checkpoint_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
