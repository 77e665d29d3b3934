"""Helpers for common DataFrame transformations."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duecast.functions.expressions import (
    Scalar,
    array_of,
    sql_literals,
    to_select_exprs,
)


def summarise(frame: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Empty ``keys`` yield exactly one row."""
    return frame.groupBy(*keys).agg(*map(expr, to_select_exprs(agg_exprs)))


def extend(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Append the named SQL expressions as new columns."""
    return frame.selectExpr("*", *to_select_exprs(columns))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], *columns: str
) -> DataFrame:
    """Inline a few rows into the query plan as a VALUES table, so reading it triggers no job."""
    values = ", ".join(f"({sql_literals(row)})" for row in rows)
    return spark.sql(f"VALUES {values} AS small_table({', '.join(columns)})")


def reindex_by_key(
    summary_df: DataFrame, key: str, values: Iterable[Scalar]
) -> DataFrame:
    """Reindex a small ``summary_df`` to the given ``key`` values, with nulls for missing keys."""
    keys_df = create_literal_table(
        summary_df.sparkSession, ([value] for value in values), key
    )
    return keys_df.join(summary_df, key, "left")


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row column-wise. Empty inputs produce null columns."""
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)
    return summarise(
        union_df, [], **{name: f"max({name})" for name in union_df.columns}
    )


def filter_without_pushdown(frame: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    Spark pushes a plain filter below the projection by inlining the projection's expressions,
    which parses or scores every row twice. A generator is not pushed down.
    """
    return frame.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS kept"
    ).drop("kept")


def melt(frame: DataFrame, columns: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot the numeric ``columns`` into rows of ``keep_cols``, ``column_no`` and ``value``."""
    values_expr = array_of(f"CAST({column} AS DOUBLE)" for column in columns)
    return frame.selectExpr(
        *keep_cols, f"posexplode({values_expr}) AS (column_no, value)"
    )


def column_name(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps the ``column_no`` from ``melt`` to its column name."""
    return f"array({sql_literals(columns)})[column_no]"


def ensure_parallelism(frame: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Increase the partition count by up to 8x if the file splits would leave most cores idle.

    Use before expensive per-row work. Pass the source table as ``scan`` if ``frame`` is more than
    a plain scan. A table with enough splits is not shuffled.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_splits = (frame if scan is None else scan).select().rdd.getNumPartitions()
    return (
        frame.repartition(min(num_cores, 8 * num_splits))
        if 0 < 2 * num_splits <= num_cores
        else frame
    )
