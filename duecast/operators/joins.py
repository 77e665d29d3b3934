"""Join helpers that broadcast based on actual row counts and avoid shuffling hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from duecast.functions.expressions import sql_literals
from duecast.sources.scratch import checkpoint_df

# Broadcast threshold for narrow rows, about 64 MB. It is proportionally lower for wider rows.
BROADCAST_ROWS = 1_000_000
NARROW_ROW_BYTES = 64
HOT_KEYS = 2_000


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame if its row count is small enough."""
    can_broadcast = (df.count() if rows is None else rows) <= BROADCAST_ROWS
    return broadcast(df) if can_broadcast else df


class SkewAwareLookup:
    """A narrow lookup table, unique on ``key``, for joining to fact tables of any size and skew.

    A small table is broadcast in full. For a large one, only the hot keys are broadcast, so fact
    rows with a hot or null join key are not shuffled. Each shuffled key accounts for at most
    1 / ``HOT_KEYS`` of the fact rows. Unlike random salting, this partitions rows
    deterministically when a task is retried.
    """

    def __init__(
        self, lookup_df: DataFrame, key: str, row_bytes: int = NARROW_ROW_BYTES
    ):
        self.table = checkpoint_df(lookup_df)
        self.bytes = self.table.count() * row_bytes
        self.key = key

    def attach_to(self, facts_df: DataFrame, only_where: str = "true") -> DataFrame:
        """Left join the lookup table to ``facts_df``; unmatched rows get null lookup columns.

        If only some fact rows can match, pass that condition as ``only_where`` to avoid shuffling
        the rest.
        """
        key, lookup_df = self.key, self.table
        if self.bytes <= BROADCAST_ROWS * NARROW_ROW_BYTES:
            return facts_df.join(broadcast(lookup_df), key, "left")

        can_match = expr(f"({key} IS NOT NULL AND ({only_where})) IS TRUE")
        (hot_keys,) = (
            facts_df.filter(can_match).freqItems([key], support=1 / HOT_KEYS).first()
        )
        is_hot = expr(f"{key} IN ({sql_literals(hot_keys)})" if hot_keys else "false")
        skip_shuffle = ~can_match | is_hot
        broadcast_joined_df = facts_df.filter(skip_shuffle).join(
            broadcast(lookup_df.filter(is_hot)), key, "left"
        )
        return broadcast_joined_df.unionByName(
            facts_df.filter(~skip_shuffle).join(lookup_df, key, "left")
        )
