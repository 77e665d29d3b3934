"""Binary classification metrics: exact AUC, confusion counts and derived metrics.

Scored input rows must have ``actual`` (0 or 1) and a non-null ``score``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import array_of, literal, struct_of, preceding_sum
from duecast.functions.rounding import round_aggregate, share
from duecast.operators.frames import extend, summarise
from duecast.operators.joins import broadcast_if_small
from duecast.sources.scratch import checkpoint_df

# Adjacent scores are merged into ranges of width 1 / resolution, finest first.
_RESOLUTIONS = (2**28, 2**14)
_HISTOGRAM_BINS = 4_096

_AUC_EXPR = "try_divide(wins, double(defaults) * non_defaults)"

# Metric expressions over the columns that ``evaluate`` returns.
METRIC_EXPRS = {
    "default_rate": share("defaults", "records"),
    "predicted_default_rate": share("true_positives + false_positives", "records"),
    "mean_score": "try_divide(score_sum, records)",
    "auc": _AUC_EXPR,
    "accuracy": share("true_positives + true_negatives", "records"),
    "precision": share("true_positives", "true_positives + false_positives"),
    "recall": share("true_positives", "defaults"),
    "f1_score": share(
        "2 * true_positives", "true_positives + false_positives + defaults"
    ),
}
CONFUSION_COUNTS = (
    "true_positives",
    "true_negatives",
    "false_positives",
    "false_negatives",
)
PERFORMANCE_METRICS = ("auc", "accuracy", "precision", "recall", "f1_score")

_CLASS_COUNTS = {
    "defaults": "count_if(actual = 1)",
    "non_defaults": "count_if(actual = 0)",
}


def build_metric_exprs(
    *names: str, decimals: int | None = None, **aliases: str
) -> list[str]:
    """Build ``selectExpr`` arguments from ``METRIC_EXPRS``; ``aliases`` maps columns to metrics."""
    columns = {**{name: name for name in names}, **aliases}
    return [
        f"{METRIC_EXPRS[name] if decimals is None else round_aggregate(METRIC_EXPRS[name], decimals)} AS {column}"
        for column, name in columns.items()
    ]


def _build_count_exprs(predicted: str) -> dict[str, str]:
    return {
        **_CLASS_COUNTS,
        "true_positives": f"count_if(actual = 1 AND {predicted})",
        "false_positives": f"count_if(actual = 0 AND {predicted})",
        "score_sum": "sum(score)",
    }


def _add_derived_counts(counts_df: DataFrame) -> DataFrame:
    return extend(
        counts_df,
        records="defaults + non_defaults",
        true_negatives="non_defaults - false_positives",
        false_negatives="defaults - true_positives",
    )


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge disjoint score ranges, accumulating the concordant pair count in ``wins``.

    Each default forms a concordant pair with every non-default in a lower range.
    """
    lower_non_defaults = preceding_sum("non_defaults", keys, ["score"])
    return summarise(
        extend(ranges_df, beaten=lower_non_defaults),
        keys,
        **{column: f"sum({column})" for column in sum_cols},
        wins="sum(wins + double(defaults) * beaten)",
        score="min(score)",
    )


def compute_confusion_counts(
    scored_df: DataFrame, keys: Sequence[str], predicted: str = "score > 0.5"
) -> DataFrame:
    """Compute the per-group counts needed for all ``METRIC_EXPRS`` except AUC."""
    return _add_derived_counts(
        summarise(scored_df, keys, **_build_count_exprs(predicted))
    )


def evaluate(
    scored_df: DataFrame, keys: Sequence[str], predicted: str = "score > 0.5"
) -> DataFrame:
    """Compute the per-group counts needed for all ``METRIC_EXPRS`` in a single scan.

    The AUC is exact: the fraction of (default, non-default) pairs in which the default scores
    higher, with ties counting half. Tied scores are aggregated first and then merged into
    progressively wider ranges, so a task sorts one narrow range and never a whole group.
    """
    count_exprs = _build_count_exprs(predicted)
    score_counts_df = summarise(scored_df, [*keys, "score"], **count_exprs)
    ranges_df = extend(score_counts_df, wins="0.5D * defaults * non_defaults")
    for resolution in _RESOLUTIONS:
        binned_df = extend(ranges_df, score_range=f"floor(score * {resolution}D)")
        ranges_df = _merge_score_ranges(
            binned_df, [*keys, "score_range"], list(count_exprs)
        ).drop("score_range")
    return _add_derived_counts(
        _merge_score_ranges(ranges_df, keys, list(count_exprs)).drop("score")
    )


def approximate_auc(
    scored_df: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return ``defaults``, ``non_defaults`` and a histogram-based ``auc`` within ``tolerance``.

    Pairs in the same bin are treated as ties, so the error is at most half their count. Groups
    whose scores are so concentrated that this bound exceeds the tolerance fall back to exact AUC.
    """
    binned_df = extend(scored_df, bin=f"floor(score * {_HISTOGRAM_BINS})")
    histogram_df = summarise(
        binned_df, [*keys, "bin"], **_CLASS_COUNTS, mixed="min(score) < max(score)"
    )
    half_pairs = "0.5D * defaults * non_defaults"
    histogram_df = extend(
        histogram_df, score="bin", wins=half_pairs, doubt=f"IF(mixed, {half_pairs}, 0D)"
    )
    merged_df = _merge_score_ranges(histogram_df, keys, [*_CLASS_COUNTS, "doubt"])
    exceeds_tolerance = f"doubt > {literal(tolerance)} * defaults * non_defaults"
    estimates_df = checkpoint_df(merged_df)

    columns = [*keys, *_CLASS_COUNTS, f"{_AUC_EXPR} AS auc"]
    result_df = estimates_df.filter(f"NOT {exceeds_tolerance}").selectExpr(*columns)
    fallback_groups_df = estimates_df.filter(exceeds_tolerance)
    if not (num_groups := fallback_groups_df.count()):
        return result_df
    fallback_rows_df = scored_df.join(
        broadcast_if_small(fallback_groups_df, num_groups), list(keys), "semi"
    )
    return result_df.unionByName(evaluate(fallback_rows_df, keys).selectExpr(*columns))


def build_classification_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support per class, with macro and weighted averages.

    ``counts_df`` is the result of ``compute_confusion_counts`` or ``evaluate``.
    """

    def build_class_metrics(tp: str, fp: str, support: str) -> dict[str, str]:
        return {
            "precision": share(tp, f"{tp} + {fp}"),
            "recall": share(tp, support),
            "f1_score": share(f"2 * {tp}", f"{tp} + {fp} + {support}"),
        }

    negative_metrics = build_class_metrics(
        "true_negatives", "false_negatives", "non_defaults"
    )
    positive_metrics = build_class_metrics(
        "true_positives", "false_positives", "defaults"
    )
    macro_avg = {
        name: f"({negative_metrics[name]} + {positive_metrics[name]}) / 2"
        for name in negative_metrics
    }
    weighted_avg = {
        name: share(
            f"{negative_metrics[name]} * non_defaults + {positive_metrics[name]} * defaults",
            "records",
        )
        for name in negative_metrics
    }
    rows = [
        struct_of(
            report_row="'No Default'", **negative_metrics, support="non_defaults"
        ),
        struct_of(report_row="'Default'", **positive_metrics, support="defaults"),
        struct_of(report_row="'macro avg'", **macro_avg, support="records"),
        struct_of(report_row="'weighted avg'", **weighted_avg, support="records"),
    ]
    return counts_df.selectExpr(*keys, f"inline({array_of(rows)})")
