"""Data profiling jobs: summary statistics, distributions and row count reconciliation by layer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.rounding import percent, round_aggregate
from duecast.layers.gold import daily_gold, warehouse_gold
from duecast.layers.scorecard import scorecard
from duecast.layers.silver import (
    REQUIRED_POSITIVE_COLUMNS,
    daily_silver,
    warehouse_silver,
)
from duecast.operators import profiling
from duecast.operators.frames import extend, combine_single_rows, summarise
from duecast.plans.layers import gold_of
from duecast.plans.warehouse import build_reporting_gold
from duecast.schema import LABEL
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import materialize_as_parquet

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14
# Raise the sort-based fallback threshold from 128 sketches per task; 4096 use at most 64 MB.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

_GOLD_SUMMARY_AGGS = {
    "avg_credit_limit": round_aggregate("avg(credit_limit)", 2),
    "avg_age": round_aggregate("avg(age)", 1),
    "avg_utilization": round_aggregate("avg(credit_utilization)", 3),
    "avg_risk_score": round_aggregate("avg(total_risk_score)", 2),
    "min_risk_score": "min(total_risk_score)",
    "max_risk_score": "max(total_risk_score)",
    "min_months_delayed": "min(months_delayed)",
    "max_months_delayed": "max(months_delayed)",
    "min_max_delay": "min(max_delay_months)",
    "max_max_delay": "max(max_delay_months)",
}
_DEFAULT_RATE_AGGS = {
    "total_defaults": f"sum({LABEL})",
    "total_records": "count(*)",
    "default_rate_pct": percent(f"sum({LABEL})", "count(*)", 2),
}


def bronze_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise bronze in one row: credit limit and age statistics, default count and rate."""
    return summarise(
        Inputs(spark, source).accounts(),
        [],
        min_credit="min(credit_limit)",
        max_credit="max(credit_limit)",
        avg_credit=round_aggregate("avg(credit_limit)", 2),
        min_age="min(age)",
        max_age="max(age)",
        avg_age=round_aggregate("avg(age)", 1),
        **_DEFAULT_RATE_AGGS,
    )


def bronze_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per bronze column."""
    return profiling.describe(Inputs(spark, source).accounts())


def bronze_describe_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate quartiles for every bronze column in a single pass."""
    return profiling.describe_approx(Inputs(spark, source).accounts())


def bronze_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values in each bronze column, plus non-positive credit limits and ages."""
    return profiling.profile_nulls(
        Inputs(spark, source).accounts(), REQUIRED_POSITIVE_COLUMNS
    )


def bronze_preview(spark: SparkSession, source: str, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` accounts by id. The result is independent of storage layout."""
    return profiling.get_first_rows(Inputs(spark, source).accounts(), rows)


def category_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count accounts per value of each decoded or binned category and of the label."""
    columns = ["gender", "education_level", "marital_status", "age_group", LABEL]
    return profiling.value_counts(gold_of(Inputs(spark, source).accounts()), columns)


def silver_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarise warehouse silver: row count, distinct customers, demographics and default rate."""
    return summarise(
        warehouse_silver(Inputs(spark, source).accounts()),
        [],
        total_records="count(*)",
        unique_customers="count(DISTINCT id)",
        male_count="count_if(gender = 'male')",
        female_count="count_if(gender = 'female')",
        graduate_count="count_if(education = 'graduate_school')",
        university_count="count_if(education = 'university')",
        high_school_count="count_if(education = 'high_school')",
        total_defaults=_DEFAULT_RATE_AGGS["total_defaults"],
        default_rate_pct=_DEFAULT_RATE_AGGS["default_rate_pct"],
    )


def gold_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise warehouse gold in one row: feature means, derived score ranges and default rate."""
    return summarise(
        build_reporting_gold(spark, source),
        [],
        **_GOLD_SUMMARY_AGGS,
        **_DEFAULT_RATE_AGGS,
    )


def daily_gold_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise daily gold, the model input. The default rate excludes unlabelled rows."""
    gold = gold_of(Inputs(spark, source).accounts())
    summary = summarise(
        gold,
        [],
        total_columns=str(len(gold.columns)),
        **_GOLD_SUMMARY_AGGS,
        default_rate_pct=round_aggregate(f"100 * avg({LABEL})", 2),
    )
    return combine_single_rows(profiling.count_rows_and_ids(gold), summary)


def layer_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows, distinct ids and dropped rows per layer of the daily and warehouse pipelines.

    Layers that only add columns share the same query plan for their ids, so Spark computes it once.
    """
    pipelines = {
        "daily": {"silver": daily_silver, "gold": daily_gold},
        "warehouse": {
            "silver": warehouse_silver,
            "gold": warehouse_gold,
            "scores": scorecard,
        },
    }
    count_dfs = []
    for pipeline, steps in pipelines.items():
        layer_df = Inputs(spark, source).accounts()
        count_dfs.append(
            profiling.count_rows_and_ids(
                layer_df, chain=pipeline, layer="bronze", step=0
            )
        )
        for step, (layer, transform) in enumerate(steps.items(), 1):
            layer_df = transform(layer_df)
            count_dfs.append(
                profiling.count_rows_and_ids(
                    layer_df, chain=pipeline, layer=layer, step=step
                )
            )
    rows_lost_expr = "lag(total_records) OVER (PARTITION BY chain ORDER BY step) - total_records AS rows_lost"
    counts = reduce(DataFrame.union, count_dfs)
    reconciliation = counts.selectExpr(
        "chain", "layer", "total_records", "unique_ids", rows_lost_expr
    )
    return extend(reconciliation, consistent="rows_lost = 0")


def unique_applications_approx(spark: SparkSession, source: str) -> DataFrame:
    """Count events and estimate distinct applications (HyperLogLog) per branch and overall."""
    branch_sketches = summarise(
        Inputs(spark, source).events(),
        ["branch_id"],
        events="count(*)",
        sketch=f"hll_sketch_agg(application_id, {_SKETCH_BITS})",
    )
    branch_sketches = materialize_as_parquet(
        branch_sketches, settings=_SKETCH_AGG_SETTINGS
    )
    overall_sketch = summarise(
        branch_sketches,
        [],
        events="coalesce(sum(events), 0)",
        sketch="hll_union_agg(sketch)",
    )
    sketches = extend(branch_sketches, scope="'branch'").unionByName(
        extend(overall_sketch, scope="'all'"), allowMissingColumns=True
    )
    estimate_expr = "least(hll_sketch_estimate(sketch), events) AS unique_applications"
    return sketches.selectExpr("scope", "branch_id", "events", estimate_expr)


JOBS = (
    bronze_summary,
    bronze_describe,
    bronze_describe_approx,
    bronze_null_profile,
    bronze_preview,
    category_value_counts,
    silver_quality_report,
    gold_summary,
    daily_gold_summary,
    layer_counts,
    unique_applications_approx,
)
