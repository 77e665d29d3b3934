"""Data profiling for numeric tables: summary statistics, null counts, value counts and previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from duecast.functions.expressions import array_of, literal, struct_of
from duecast.operators.frames import (
    column_name,
    extend,
    melt,
    reindex_by_key,
    summarise,
)
from duecast.operators.quantiles import (
    compute_exact_quantiles,
    compute_approx_quantiles,
)

_QUARTILE_EXPRS = [
    f"quantiles[{i}] AS {name}"
    for i, name in enumerate(("min_value", "p25", "p50", "p75", "max_value"))
]


def _format_column_stats(
    df: DataFrame, stats_df: DataFrame, *extra_columns: str
) -> DataFrame:
    return reindex_by_key(stats_df, "column_no", range(len(df.columns))).selectExpr(
        f"{column_name(df.columns)} AS column_name",
        "coalesce(total, 0) AS non_null",
        *extra_columns,
        *_QUARTILE_EXPRS,
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    values_df = melt(df, df.columns)
    quartiles_df = compute_exact_quantiles(values_df, ["column_no"], parts=4)
    stddev_df = summarise(values_df, ["column_no"], std="stddev_samp(value)")
    return _format_column_stats(
        df, quartiles_df.join(stddev_df, "column_no"), "mean", "std"
    )


def describe_approx(df: DataFrame) -> DataFrame:
    """Compute exact count, min and max plus approximate quartiles per column in a single pass."""
    values_df = melt(df, df.columns)
    return _format_column_stats(
        df, compute_approx_quantiles(values_df, ["column_no"], parts=4)
    )


def profile_nulls(df: DataFrame, positive_columns: Sequence[str]) -> DataFrame:
    """Count nulls in every column and non-positive values in ``positive_columns``."""
    profiles_expr = array_of(
        struct_of(
            column_name=literal(column),
            total_records="count(*)",
            null_count=f"count(*) - count({column})",
            non_positive_count=(
                f"count_if({column} <= 0)"
                if column in positive_columns
                else "bigint(NULL)"
            ),
        )
        for column in df.columns
    )
    return summarise(df, [], profiles=profiles_expr).selectExpr("inline(profiles)")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null value in each of ``columns``, with values cast to strings."""
    entries_expr = array_of(
        struct_of(column_name=literal(column), category=f"string({column})")
        for column in columns
    )
    non_null_df = df.selectExpr(f"inline({entries_expr})").filter(
        "category IS NOT NULL"
    )
    return summarise(non_null_df, ["column_name", "category"], records="count(*)")


def get_first_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first rows sorted by all columns (nulls last), numbered by ``position``."""
    order_by = [asc_nulls_last(column) for column in df.columns]
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(num_rows).select(position.alias("position"), "*")


def count_rows_and_ids(df: DataFrame, **labels: str | int) -> DataFrame:
    """Return one row with the row count, distinct id count and ``labels`` as literal columns."""
    counts_df = summarise(
        df, [], total_records="count(*)", unique_ids="count(DISTINCT id)"
    )
    return extend(counts_df, **{name: literal(label) for name, label in labels.items()})
