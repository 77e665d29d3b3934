"""Upsert uploaded accounts into a stored table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, spark_partition_id

from duecast.operators.frames import extend
from duecast.operators.joins import SkewAwareLookup
from duecast.sources.store import SHARD, TableStore, get_shard_column

ROW_ACTION = "row_action"


def classify_uploaded_ids(
    source_df: DataFrame, target_df: DataFrame
) -> SkewAwareLookup:
    """Map each source id to a ``row_action``: updated if it is in ``target_df``, else inserted.

    Ids are deduplicated before the join so that duplicate keys cannot cause fan-out.
    """
    existing_ids = extend(target_df.select("id").distinct(), restated="true")
    joined_df = (
        source_df.filter("id IS NOT NULL")
        .select("id")
        .distinct()
        .join(existing_ids, "id", "left")
    )
    actions_df = joined_df.selectExpr(
        "id", f"IF(restated, 'updated', 'inserted') AS {ROW_ACTION}"
    )
    return SkewAwareLookup(actions_df, "id")


def merge_accounts(
    store: TableStore, table: str, source_df: DataFrame, action_lookup: SkewAwareLookup
) -> None:
    """Upsert in one operation, replacing all stored rows for an id with all of its source rows.

    Affected shards are found by scanning only the id column. Only those shards are rewritten,
    without the matched rows. Source rows are appended as new shards; null ids are skipped.
    """
    existing_ids = store.read(table).select("id", get_shard_column().alias(SHARD))
    matched_df = action_lookup.attach_to(existing_ids).filter(
        f"{ROW_ACTION} IS NOT NULL"
    )
    (affected_shards,) = matched_df.agg(collect_set(SHARD)).first()

    next_shard_id = max(store.shards(table), default=-1) + 1
    output_df = source_df.filter("id IS NOT NULL").withColumn(
        SHARD, spark_partition_id() + next_shard_id
    )
    if affected_shards:
        existing_df = action_lookup.attach_to(
            store.read(table, affected_shards).withColumn(SHARD, get_shard_column())
        )
        output_df = output_df.unionByName(
            existing_df.filter(f"{ROW_ACTION} IS NULL").drop(ROW_ACTION)
        )
    store.replace_shards(table, output_df, also=affected_shards)
