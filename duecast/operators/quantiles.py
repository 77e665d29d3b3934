"""Exact and approximate quantiles for large groups, without sorting or collecting all values.

The exact algorithm first builds a coarse histogram to find the few ranges that contain a target
rank. Later passes subdivide only those ranges until each is small enough to sort. Only counts are
shuffled, so a skewed value shared by a third of the rows is just one large count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import array_of, window_sum, preceding_sum
from duecast.operators.frames import extend, summarise
from duecast.operators.joins import broadcast_if_small
from duecast.sources.scratch import checkpoint_df

MAX_SORT_ROWS = 2_000_000
# A KLL sketch of this size has a rank error below 0.03% with 99% confidence.
SKETCH_SIZE = 12_000

# Monotonic buckets about 1% wide, suitable for both ratios and amounts; at most 131,073 buckets.
_BUCKET_EXPR = "int(signum(value) * least(512 * sqrt(sqrt(sqrt(abs(value)))), 65536))"
# Splits [low, high] into equal-width sub-buckets. Halving keeps the differences from overflowing.
_SUB_BUCKET_EXPR = "IF(value = high, -1, int(4096 * try_divide(value / 2 - low / 2, high / 2 - low / 2)))"
_RANGE_AGGS = {"rows": "sum(weight)", "low": "min(value)", "high": "max(value)"}
_MAX_UNRESOLVED_ROWS_EXPR = "coalesce(max(IF(low < high, rows, 0)), 0)"


def compute_exact_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    parts: int,
    weight: str = "1L",
    sortable_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Compute the quantiles that split each group into ``parts`` equal parts, including min and max.

    ``values_df`` has a double column ``value``; nulls are ignored, and each row counts
    ``weight`` times. Quantile k lies at zero-based rank k * (n - 1) / parts and is linearly
    interpolated between adjacent values. Returns per group ``total`` (n), ``mean``, the array
    ``quantiles`` and, for each quantile, the number of values strictly ``below`` it.
    """
    bucketed_df = values_df.filter(f"value IS NOT NULL AND {weight} > 0").selectExpr(
        *keys, "value + 0D AS value", f"{weight} AS weight", f"{_BUCKET_EXPR} AS cell"
    )
    histogram_df = summarise(
        bucketed_df, [*keys, "cell"], **_RANGE_AGGS, amount="sum(value * weight)"
    )
    ranges_df = extend(
        histogram_df,
        total=window_sum("rows", keys),
        mean=f"{window_sum('amount', keys)} / {window_sum('rows', keys)}",
        start=preceding_sum("rows", keys, ["cell"]),
    )
    ranges_df = ranges_df.drop("amount").filter(_build_target_range_filter(parts))
    while True:
        target_ranges_df = checkpoint_df(ranges_df)
        range_count, max_unresolved_rows = target_ranges_df.selectExpr(
            "count(*)", _MAX_UNRESOLVED_ROWS_EXPR
        ).first()
        is_sortable = max_unresolved_rows <= sortable_rows
        unresolved_df = broadcast_if_small(
            target_ranges_df.filter("low < high"), range_count
        )
        refined_df = _refine_ranges(
            bucketed_df,
            unresolved_df,
            keys,
            parts,
            "value" if is_sortable else _SUB_BUCKET_EXPR,
        )
        ranges_df = refined_df.unionByName(target_ranges_df.filter("low = high"))
        if is_sortable:
            return _interpolate(ranges_df, keys, parts)


def compute_approx_quantiles(
    values_df: DataFrame, keys: Sequence[str], parts: int
) -> DataFrame:
    """Compute ``total`` and ``quantiles`` in a single pass. Only the count, min and max are exact."""
    sketches_df = summarise(
        values_df.filter("value IS NOT NULL").selectExpr(*keys, "value + 0D AS value"),
        keys,
        total="count(*)",
        low="min(value)",
        high="max(value)",
        sketch=f"kll_sketch_agg_double(value, {SKETCH_SIZE})",
    )
    ranks_expr = array_of(f"{part / parts}D" for part in range(1, parts))
    quantiles_expr = f"concat(array(low), kll_sketch_get_quantile_double(sketch, {ranks_expr}), array(high))"
    return sketches_df.selectExpr(*keys, "total", f"{quantiles_expr} AS quantiles")


def _build_target_range_filter(parts: int) -> str:
    """Build a filter for ranges (beginning at rank ``start``) needed to interpolate a quantile."""
    next_quantile_expr = f"((start - 1) * {parts}) DIV greatest(total - 1, 1) + 1"
    return (
        f"start = 0 OR ({next_quantile_expr}) * (total - 1) < (start + rows) * {parts}"
    )


def _refine_ranges(
    bucketed_df: DataFrame,
    unresolved_df: DataFrame,
    keys: Sequence[str],
    parts: int,
    sub_bucket_expr: str,
) -> DataFrame:
    """Split ranges with multiple distinct values into sub-buckets and keep those with a target rank."""
    in_range_df = bucketed_df.join(unresolved_df, [*keys, "cell"]).filter(
        "value BETWEEN low AND high"
    )
    sub_buckets_df = summarise(
        extend(in_range_df, piece=sub_bucket_expr, range_start="start"),
        [*keys, "cell", "range_start", "piece", "total", "mean"],
        **_RANGE_AGGS,
    )
    start_expr = (
        f"range_start + {preceding_sum('rows', [*keys, 'range_start'], ['low'])}"
    )
    refined_df = extend(sub_buckets_df, start=start_expr).filter(
        _build_target_range_filter(parts)
    )
    return refined_df.drop("range_start", "piece")


def _interpolate(points_df: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """Interpolate quantiles from adjacent points. Each group has at most two points per quantile."""

    def build_value_expr(rank_expr: str) -> str:
        return f"array_max(filter(points, point -> point.start <= {rank_expr})).low"

    lower = build_value_expr(f"(k * (total - 1)) DIV {parts}")
    upper = build_value_expr(f"(k * (total - 1) + {parts - 1}) DIV {parts}")
    fraction = f"k * (total - 1) % {parts} / {parts}"
    half_offset = f"({upper} / 2 - {lower} / 2) * ({fraction})"
    grouped_df = summarise(
        points_df, [*keys, "total", "mean"], points="collect_list(struct(start, low))"
    )
    quantiles_expr = f"transform(sequence(0L, {parts}L), k -> least({lower} + 2 * {half_offset}, {upper}))"
    below_expr = "transform(quantiles, q -> array_min(filter(points, point -> point.low >= q)).start)"
    return extend(extend(grouped_df, quantiles=quantiles_expr), below=below_expr).drop(
        "points"
    )
