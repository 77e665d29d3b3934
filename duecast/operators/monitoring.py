"""Model monitoring: feature drift, score stability, segment performance and fairness.

Scored rows have ``model_name``, ``score`` (the probability of default) and ``actual``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import literal
from duecast.functions.labels import AGE_SEGMENT_RULES, CREDIT_SEGMENT_RULES
from duecast.functions.rounding import round_aggregate
from duecast.layers.features import unpivot_features
from duecast.operators.frames import column_name, extend, summarise
from duecast.operators.joins import SkewAwareLookup
from duecast.operators.metrics import (
    PERFORMANCE_METRICS,
    compute_confusion_counts,
    evaluate,
    build_metric_exprs,
)
from duecast.operators.psi import FEATURE_STATUS_BANDS, SCORE_STATUS_BANDS, Baseline
from duecast.operators.ranking import halves
from duecast.schema import FEATURES
from duecast.sources.scratch import checkpoint_df

HAS_LABEL = "actual IN (0, 1)"
# Groups of 50 rows or fewer are too small for reliable model metrics.
MIN_GROUP_SIZE_FILTER = "records > 50"
FEATURE_NAME_EXPR = f"{column_name(FEATURES)} AS feature"


def build_feature_baseline(gold_df: DataFrame, approximate: bool = False) -> Baseline:
    """Build the baseline distribution of each model feature, keyed by ``column_no``."""
    build_baseline = Baseline.approximate if approximate else Baseline.exact
    return build_baseline(unpivot_features(gold_df), ["column_no"])


def compute_feature_drift(baseline: Baseline, gold_df: DataFrame) -> DataFrame:
    """Compute PSI, drift status and mean shift per feature, ranked by descending PSI."""
    mean_shift_expr = (
        "try_divide(100 * abs(baseline_mean - mean), baseline_mean + 0.001D)"
    )
    drift_df = baseline.compare(unpivot_features(gold_df)).selectExpr(
        FEATURE_NAME_EXPR,
        "psi",
        f"{FEATURE_STATUS_BANDS.of('psi')} AS status",
        f"{round_aggregate('baseline_mean', 2)} AS train_mean",
        f"{round_aggregate('mean', 2)} AS current_mean",
        f"{round_aggregate(mean_shift_expr, 1)} AS mean_shift_pct",
    )
    return extend(drift_df, psi_rank="row_number() OVER (ORDER BY psi DESC, feature)")


def recommend_retraining(drift_df: DataFrame) -> DataFrame:
    """Return one row with feature counts by status, a recommendation and the drifted features."""
    count_exprs = {
        f"{status.lower()}_features": f"int(count_if(status = '{status}'))"
        for status in FEATURE_STATUS_BANDS.outcomes
    }
    recommendation_expr = f"""CASE
        WHEN {count_exprs["drift_features"]} > 0 THEN 'RETRAIN'
        WHEN {count_exprs["monitor_features"]} > 2 THEN 'WATCH'
        ELSE 'OK'
    END"""
    drifted_expr = "sort_array(collect_list(IF(status = 'DRIFT', struct(psi_rank, feature), NULL)))"
    return summarise(
        drift_df,
        [],
        **count_exprs,
        recommendation=recommendation_expr,
        drifted=f"array_join({drifted_expr}.feature, ',')",
    )


def compute_score_stability(scored_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Compute each model's score drift from the first to the second half, ordered by ``order_by``."""
    split_df = halves(scored_df, ["model_name"], [*order_by, "score"])
    values_df = checkpoint_df(
        split_df.selectExpr("model_name", "score AS value", "first_half", "second_half")
    )
    baseline = Baseline.exact(values_df, ["model_name"], weight="first_half")
    return baseline.compare(values_df, weight="second_half").selectExpr(
        "model_name",
        "baseline_records AS period_1_records",
        "records AS period_2_records",
        f"{round_aggregate('baseline_mean', 4)} AS period_1_mean",
        f"{round_aggregate('mean', 4)} AS period_2_mean",
        "psi",
        f"{SCORE_STATUS_BANDS.of('psi')} AS status",
    )


def compute_monthly_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute performance and drift from the first month, per model and ``scored_at`` month."""
    keys = ["model_name", "score_month"]
    monthly_df = extend(
        scored_df, score_month="trunc(date(scored_at), 'month')", value="score"
    )
    first_months_df = summarise(
        monthly_df, ["model_name"], first_month="min(score_month)"
    )
    baseline_df = (
        SkewAwareLookup(first_months_df, "model_name")
        .attach_to(monthly_df)
        .filter("score_month = first_month")
    )
    drift_df = Baseline.exact(baseline_df, ["model_name"]).compare(
        monthly_df, ["score_month"]
    )
    performance_df = evaluate(monthly_df.filter(HAS_LABEL), keys).selectExpr(
        *keys,
        "records AS labelled",
        *build_metric_exprs("default_rate", *PERFORMANCE_METRICS, decimals=4),
    )
    return drift_df.join(performance_df, keys, "left").selectExpr(
        *keys,
        "records",
        "coalesce(labelled, 0) AS labelled",
        "mean AS avg_probability",
        "psi",
        "default_rate",
        *PERFORMANCE_METRICS,
    )


def compute_score_drift(
    baseline_scores_df: DataFrame, scores_df: DataFrame, by: str
) -> DataFrame:
    """Compute ``score`` drift from a shared baseline per ``by`` group, excluding small groups."""

    def add_psi_input_columns(df: DataFrame) -> DataFrame:
        return extend(df, column_no="0", value="score")

    baseline = Baseline.exact(
        checkpoint_df(add_psi_input_columns(baseline_scores_df.select("score"))),
        ["column_no"],
    )
    drift_df = baseline.compare(add_psi_input_columns(scores_df), [by]).filter(
        MIN_GROUP_SIZE_FILTER
    )
    return drift_df.selectExpr(
        by,
        "records",
        "mean AS avg_probability",
        "psi",
        f"{SCORE_STATUS_BANDS.of('psi')} AS status",
    )


def compute_segment_performance(scored_df: DataFrame, segment_expr: str) -> DataFrame:
    """Compute default rate, AUC and accuracy per model and non-null value of ``segment_expr``."""
    keys = ["model_name", "segment"]
    counts_df = evaluate(
        extend(scored_df, segment=segment_expr).filter("segment IS NOT NULL"), keys
    )
    return counts_df.filter(MIN_GROUP_SIZE_FILTER).selectExpr(
        *keys,
        "records",
        *build_metric_exprs("default_rate", "auc", "accuracy", decimals=4),
    )


def compute_fairness_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute actual and predicted default rates, mean risk and AUC per model and ``gender``."""
    keys = ["model_name", "gender"]
    metric_exprs = build_metric_exprs(
        actual_default_rate="default_rate",
        predicted_default_rate="predicted_default_rate",
        avg_risk_probability="mean_score",
        auc="auc",
        decimals=4,
    )
    return (
        evaluate(scored_df, keys)
        .filter(MIN_GROUP_SIZE_FILTER)
        .selectExpr(*keys, "records", *metric_exprs)
    )


def check_four_fifths_rule(scored_df: DataFrame) -> DataFrame:
    """Check the disparate impact ratio of each model with two or more gender groups.

    The ratio is the lowest predicted default rate divided by the highest. Rates are rounded to
    four places and compared as decimals, so exactly 0.8 passes.
    """
    counts_df = compute_confusion_counts(scored_df, ["model_name", "gender"]).filter(
        MIN_GROUP_SIZE_FILTER
    )
    rates_df = counts_df.selectExpr(
        "model_name", *build_metric_exprs(rate="predicted_default_rate", decimals=4)
    )
    rate_ranges_df = summarise(
        rates_df,
        ["model_name"],
        group_count="int(count(*))",
        min_rate="min(rate)",
        max_rate="max(rate)",
    )
    pass_condition = (
        "5 * CAST(min_rate AS DECIMAL(5, 4)) >= 4 * CAST(max_rate AS DECIMAL(5, 4))"
    )
    return extend(
        rate_ranges_df.filter("group_count >= 2"),
        impact_ratio=round_aggregate("coalesce(try_divide(min_rate, max_rate), 1D)", 3),
        status=f"IF({pass_condition}, 'PASS', 'WARNING')",
    )


def evaluate_segments(scored_df: DataFrame) -> DataFrame:
    """Compute a single model's metrics by age segment, credit limit segment and gender.

    Each row includes the AUC of the untrained ``total_risk_score`` as a baseline. Gender rows also
    include the result of the four-fifths rule.
    """
    keys = ["dimension", "segment"]
    dimensions = {
        "age": AGE_SEGMENT_RULES.of("age"),
        "credit_limit": CREDIT_SEGMENT_RULES.of("credit_limit"),
        "gender": "gender",
    }
    map_entries = ", ".join(
        f"{literal(name)}, {segment_expr}" for name, segment_expr in dimensions.items()
    )
    segmented_df = scored_df.selectExpr(
        "actual",
        "score",
        "total_risk_score",
        f"explode(map({map_entries})) AS (dimension, segment)",
    ).filter("segment IS NOT NULL")
    baseline_df = evaluate(
        segmented_df.withColumn("score", segmented_df.total_risk_score), keys
    )
    impact_df = check_four_fifths_rule(scored_df).selectExpr(
        "'gender' AS dimension", "impact_ratio", "status AS impact_status"
    )
    rate_metrics = ("default_rate", "predicted_default_rate", "accuracy")
    return (
        evaluate(segmented_df, keys)
        .filter(MIN_GROUP_SIZE_FILTER)
        .join(
            baseline_df.selectExpr(
                *keys, *build_metric_exprs(baseline_auc="auc", decimals=4)
            ),
            keys,
        )
        .join(impact_df, "dimension", "left")
        .selectExpr(
            *keys,
            "records",
            "defaults",
            "true_positives",
            "false_positives",
            *build_metric_exprs(
                *rate_metrics, avg_risk_probability="mean_score", auc="auc", decimals=4
            ),
            "baseline_auc",
            "impact_ratio",
            "impact_status",
        )
    )
