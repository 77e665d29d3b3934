"""Broadcast join hints guarded by a byte-size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, zeroifnull

BROADCAST_BYTES = 32 << 20
# Per-row overhead in a join's hash table, excluding the row's data.
ROW_OVERHEAD_BYTES = 48


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if its measured size fits ``BROADCAST_BYTES``.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    row_bytes = octet_length(struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    (total_bytes,) = df.select(zeroifnull(F.sum(row_bytes))).first()
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df
