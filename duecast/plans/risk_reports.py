"""Portfolio reports on default risk factors and scorecard performance.

In the warehouse pipeline, the default rate is the sum of the raw label values divided by the
group's total row count. The ``daily_`` reports use the model input data (daily gold) instead.
"""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import ThresholdRules, literal
from duecast.functions.rounding import percent, round_aggregate
from duecast.layers.scorecard import scorecard
from duecast.operators.frames import extend, summarise
from duecast.plans.layers import gold_of
from duecast.plans.warehouse import build_reporting_gold
from duecast.schema import LABEL
from duecast.sources.inputs import Inputs

# Bucketing rules used by the reports.
RISK_BAND = ThresholdRules(
    "<=", {4: "1. Low Risk (0-4)", 8: "2. Medium Risk (5-8)"}, "3. High Risk (9+)"
)
UTILIZATION_BAND = ThresholdRules(
    "<",
    {
        0.2: "1. Very Low (<20%)",
        0.4: "2. Low (20-40%)",
        0.6: "3. Medium (40-60%)",
        0.8: "4. High (60-80%)",
    },
    "5. Very High (>80%)",
)
SCORE_RANGE = ThresholdRules(
    "<", {low + 10: f"{low:02d}-{low + 9:02d}" for low in range(0, 70, 10)}, "70+"
)
CATEGORY_ORDER = ThresholdRules("=", {"LOW RISK": 1, "MEDIUM RISK": 2}, 3)

# Confusion matrix outcomes as (label, prediction, description).
OUTCOMES = {
    "true_positives": (1, 1, "True Positive (Correctly predicted default)"),
    "true_negatives": (0, 0, "True Negative (Correctly predicted no default)"),
    "false_positives": (0, 1, "False Positive (Wrongly predicted default)"),
    "false_negatives": (1, 0, "False Negative (Missed default)"),
}
_OUTCOME_CONDITIONS = {
    name: f"{LABEL} = {label} AND predicted_default = {prediction}"
    for name, (label, prediction, _) in OUTCOMES.items()
}

_DEFAULT_COUNT = f"sum({LABEL})"
_DEFAULT_RATE = percent(_DEFAULT_COUNT, "count(*)", 1)


def _aggregate_by_band(
    accounts_df: DataFrame, *group_cols: str, **agg_exprs: str
) -> DataFrame:
    """Aggregate by band and coalesce the small result to one partition to sort without a shuffle."""
    return summarise(accounts_df, group_cols, **agg_exprs).coalesce(1)


def _compute_default_rates(
    accounts_df: DataFrame, *group_cols: str, **agg_exprs: str
) -> DataFrame:
    return _aggregate_by_band(
        accounts_df, *group_cols, **agg_exprs, default_rate_pct=_DEFAULT_RATE
    )


def _compute_daily_default_rates(
    spark: SparkSession, source: str, band: str
) -> DataFrame:
    gold_df = gold_of(Inputs(spark, source).accounts())
    banded_df = extend(gold_df, risk_category=RISK_BAND.of("total_risk_score"))
    rate_expr = round_aggregate(f"100 * avg({LABEL})", 1)
    return _aggregate_by_band(
        banded_df, band, customer_count="count(id)", default_rate_pct=rate_expr
    ).orderBy(band)


def _load_scorecard_scores(spark: SparkSession, source: str) -> DataFrame:
    return scorecard(build_reporting_gold(spark, source))


def default_rate_by_months_delayed(spark: SparkSession, source: str) -> DataFrame:
    """Return the default rate by number of months with a late payment."""
    accounts_df = build_reporting_gold(spark, source)
    rates_df = _compute_default_rates(
        accounts_df, "months_delayed", customer_count="count(*)"
    )
    return rates_df.orderBy("months_delayed")


def default_rate_by_risk_band(spark: SparkSession, source: str) -> DataFrame:
    """Return the default rate for the low, medium and high bands of the additive risk score."""
    banded_df = extend(
        build_reporting_gold(spark, source),
        risk_category=RISK_BAND.of("total_risk_score"),
    )
    rates_df = _compute_default_rates(
        banded_df, "risk_category", customer_count="count(*)", defaults=_DEFAULT_COUNT
    )
    return rates_df.orderBy("risk_category")


def default_rate_by_education(spark: SparkSession, source: str) -> DataFrame:
    """Return the default rate by education level, highest first."""
    rates_df = _compute_default_rates(
        build_reporting_gold(spark, source), "education", customer_count="count(*)"
    )
    return rates_df.orderBy("default_rate_pct", ascending=False)


def default_rate_by_age_group(spark: SparkSession, source: str) -> DataFrame:
    """Return the default rate by age group, highest first."""
    rates_df = _compute_default_rates(
        build_reporting_gold(spark, source), "age_group", customer_count="count(*)"
    )
    return rates_df.orderBy("default_rate_pct", ascending=False)


def default_rate_by_credit_bucket(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer count, mean credit limit and default rate by credit limit bucket."""
    return _compute_default_rates(
        build_reporting_gold(spark, source),
        "credit_bucket",
        customer_count="count(*)",
        avg_credit=round_aggregate("avg(credit_limit)", 0),
    ).orderBy("avg_credit")


def default_rate_by_latest_status(spark: SparkSession, source: str) -> DataFrame:
    """Return the default rate by the latest month's payment status."""
    accounts_df = extend(
        build_reporting_gold(spark, source), factor="'Recent Payment Delay'"
    )
    group_cols = ["factor", "pay_status_1"]
    rates_df = summarise(
        accounts_df, group_cols, customers="count(*)", default_rate_pct=_DEFAULT_RATE
    )
    return rates_df.orderBy("pay_status_1")


def default_rate_by_utilization(spark: SparkSession, source: str) -> DataFrame:
    """Return the default rate by credit utilization band."""
    accounts_df = extend(
        build_reporting_gold(spark, source),
        factor="'Credit Utilization'",
        utilization_band=UTILIZATION_BAND.of("credit_utilization"),
    )
    rates_df = _compute_default_rates(
        accounts_df, "factor", "utilization_band", customers="count(*)"
    )
    return rates_df.orderBy("utilization_band")


def daily_default_rate_by_months_delayed(spark: SparkSession, source: str) -> DataFrame:
    """Group daily gold by months delayed: non-null ID count and default rate of labelled rows."""
    return _compute_daily_default_rates(spark, source, "months_delayed")


def daily_default_rate_by_risk_band(spark: SparkSession, source: str) -> DataFrame:
    """Group daily gold by risk band: non-null ID count and default rate of labelled rows."""
    return _compute_daily_default_rates(spark, source, "risk_category")


def scorecard_category_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the portfolio share and actual default rate of each scorecard category."""
    categories_df = _aggregate_by_band(
        extend(
            _load_scorecard_scores(spark, source),
            category_order=CATEGORY_ORDER.of("risk_category"),
        ),
        "risk_category",
        "category_order",
        customers="count(*)",
        actual_defaults=_DEFAULT_COUNT,
        actual_default_rate_pct=_DEFAULT_RATE,
    )
    share_expr = percent("customers", "sum(customers) OVER ()", 1)
    return extend(categories_df, pct_of_portfolio=share_expr).orderBy("category_order")


def scorecard_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the scorecard's confusion matrix. Rows without a binary label are grouped under null."""
    when_clauses = " ".join(
        f"WHEN {_OUTCOME_CONDITIONS[name]} THEN {literal(text)}"
        for name, (*_, text) in OUTCOMES.items()
    )
    outcomes_df = extend(
        _load_scorecard_scores(spark, source),
        prediction_result=f"CASE {when_clauses} END",
    )
    counts_df = _aggregate_by_band(outcomes_df, "prediction_result", records="count(*)")
    share_expr = percent("records", "sum(records) OVER ()", 1)
    return extend(counts_df, percentage=share_expr).orderBy("prediction_result")


def scorecard_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute scorecard accuracy, precision and recall. Unlabelled rows never count as correct."""
    count_exprs = {
        name: f"count_if({condition})"
        for name, condition in _OUTCOME_CONDITIONS.items()
    }
    true_positives = count_exprs["true_positives"]
    return summarise(
        _load_scorecard_scores(spark, source),
        [],
        accuracy_pct=percent(
            f"{true_positives} + {count_exprs['true_negatives']}", "count(*)", 2
        ),
        precision_pct=percent(true_positives, "count_if(predicted_default = 1)", 2),
        recall_pct=percent(true_positives, f"count_if({LABEL} = 1)", 2),
        **count_exprs,
    )


def scorecard_score_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return the account count and default rate for each ten-point scorecard bucket."""
    banded_df = extend(
        _load_scorecard_scores(spark, source),
        score_range=SCORE_RANGE.of("weighted_risk_score"),
    )
    return _compute_default_rates(
        banded_df, "score_range", customers="count(*)"
    ).orderBy("score_range")


def high_risk_profile(spark: SparkSession, source: str, groups: int = 10) -> DataFrame:
    """Return the largest demographic groups among high-risk accounts, with their averages."""
    group_cols = ["gender", "education", "marital_status"]
    profiles_df = summarise(
        _load_scorecard_scores(spark, source).filter("risk_category = 'HIGH RISK'"),
        group_cols,
        avg_age=round_aggregate("avg(age)", 1),
        avg_credit_limit=round_aggregate("avg(credit_limit)", 0),
        avg_utilization=round_aggregate("avg(credit_utilization)", 2),
        avg_months_delayed=round_aggregate("avg(months_delayed)", 1),
        customer_count="count(*)",
    )
    return profiles_df.orderBy(profiles_df.customer_count.desc(), *group_cols).limit(
        groups
    )


JOBS = (
    default_rate_by_months_delayed,
    default_rate_by_risk_band,
    default_rate_by_education,
    default_rate_by_age_group,
    default_rate_by_credit_bucket,
    default_rate_by_latest_status,
    default_rate_by_utilization,
    daily_default_rate_by_months_delayed,
    daily_default_rate_by_risk_band,
    scorecard_category_distribution,
    scorecard_confusion_matrix,
    scorecard_metrics,
    scorecard_score_distribution,
    high_risk_profile,
)
