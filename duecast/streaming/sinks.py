"""Streaming table sinks with exactly-once semantics.

Spark replays any micro-batch that it did not commit to the checkpoint. Tables track their committed
batch IDs, so a replay is idempotent and performs only the missing writes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from duecast.operators.frames import extend
from duecast.session import with_settings
from duecast.sources.scratch import checkpoint_df
from duecast.sources.store import SHARD, TableStore

MAX_STATE_PARTITIONS = 64
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

BatchWriter = Callable[[DataFrame, int], object]


def run_available_now(
    stream: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    write_batch: BatchWriter,
    mode: str = "append",
) -> None:
    """Run ``write_batch`` on all available data, then stop. Checkpoints go under the store root."""
    if mode != "append":
        stream = _cap_state_partitions(stream)
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", store.root.child(f"_progress/{checkpoint_name}"))
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()


def _cap_state_partitions(stream: DataFrame) -> DataFrame:
    """Cap shuffle partitions, since each commits a state file per batch and the state is small."""
    spark = stream.sparkSession
    configured_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    num_partitions = min(
        configured_partitions,
        spark.sparkContext.defaultParallelism,
        MAX_STATE_PARTITIONS,
    )
    return with_settings(stream, {_SHUFFLE_PARTITIONS: str(num_partitions)})


@dataclass(frozen=True)
class KeyedTable:
    """A stored table with one current row per key.

    The integer expression ``shard`` partitions the keys, so a micro-batch rewrites only the
    affected shards. An incoming row replaces the stored row with the same key.
    """

    name: str
    keys: Sequence[str]
    shard: str

    def upsert(self, store: TableStore, updates: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch idempotently. ``updates`` must have one row per key."""
        if store.has(self.name, batch_id):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            updates.write.format("noop").mode("append").save()
            return
        if store.has(self.name):
            checkpointed = checkpoint_df(updates)
            (affected_shards,) = checkpointed.selectExpr(
                f"collect_set({self.shard})"
            ).first()
            unchanged = store.read(self.name, affected_shards).join(
                checkpointed, list(self.keys), "anti"
            )
            updates = checkpointed.unionByName(unchanged)
        sharded = extend(updates, **{SHARD: self.shard})
        # Without the hint every task would write a small file into every shard.
        store.replace_shards(self.name, sharded.hint("rebalance", SHARD), batch_id)
