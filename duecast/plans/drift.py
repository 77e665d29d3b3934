"""Drift detection jobs that compare current data with the training baseline."""

from pyspark.sql import DataFrame, SparkSession

from duecast.layers.features import (
    unpivot_features,
    select_model_features,
    with_gold_columns,
)
from duecast.models.scoring import with_probability
from duecast.models.split import TEST_CONDITION, TRAIN_CONDITION, with_train_test_split
from duecast.models.storage import serving_model
from duecast.operators.frames import ensure_parallelism
from duecast.operators.monitoring import (
    FEATURE_NAME_EXPR,
    build_feature_baseline,
    compute_feature_drift,
    recommend_retraining,
    compute_score_drift,
)
from duecast.operators.psi import FEATURE_STATUS_BANDS
from duecast.plans.layers import load_gold
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import materialize_as_parquet
from duecast.sources.store import TableStore

FEATURE_DRIFT_LOG = "feature_drift_log"


def split_gold(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Split the gold features into training and test sets, materialized once for reuse."""
    features = materialize_as_parquet(
        select_model_features(with_train_test_split(load_gold(inputs)), "side"), "side"
    )
    return ensure_parallelism(features.filter(TRAIN_CONDITION)), ensure_parallelism(
        features.filter(TEST_CONDITION)
    )


def _load_applicant_features(spark: SparkSession, source: str) -> DataFrame:
    return with_gold_columns(Inputs(spark, source).events())


def write_holdout_drift(
    store: TableStore, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Overwrite the feature drift log with the drift between the training and test sets."""
    drift = compute_feature_drift(build_feature_baseline(train_df), test_df)
    return store.replace(
        FEATURE_DRIFT_LOG, drift.withColumnRenamed("current_mean", "test_mean")
    )


def feature_drift_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each feature's train/test population stability index (PSI) and drift status."""
    return write_holdout_drift(
        TableStore(spark, output), *split_gold(Inputs(spark, source))
    )


def application_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-feature drift between the training set and incoming applications."""
    train_df, _ = split_gold(Inputs(spark, source))
    return compute_feature_drift(
        build_feature_baseline(train_df), _load_applicant_features(spark, source)
    )


def application_drift_approx(spark: SparkSession, source: str) -> DataFrame:
    """Compute feature drift for incoming applications, using approximate deciles as bin edges."""
    train_df, _ = split_gold(Inputs(spark, source))
    current_features = unpivot_features(_load_applicant_features(spark, source))
    drift = build_feature_baseline(train_df, approximate=True).compare(current_features)
    return drift.selectExpr(
        FEATURE_NAME_EXPR,
        "baseline_records AS train_records",
        "records AS current_records",
        "edges",
        "psi",
        f"{FEATURE_STATUS_BANDS.of('psi')} AS status",
    )


def retrain_recommendation(spark: SparkSession, source: str) -> DataFrame:
    """Recommend whether to retrain, based on feature drift in the test set and in applications."""
    train_df, test_df = split_gold(Inputs(spark, source))
    baseline = build_feature_baseline(train_df)
    samples = {
        "holdout": test_df,
        "applications": _load_applicant_features(spark, source),
    }
    holdout, applications = (
        recommend_retraining(compute_feature_drift(baseline, sample)).selectExpr(
            f"'{name}' AS comparison", "*"
        )
        for name, sample in samples.items()
    )
    return holdout.union(applications)


def branch_score_drift(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute score drift between the training set and each branch's applicants."""
    inputs = Inputs(spark, source)
    trees = serving_model(inputs, model)
    train_df, _ = split_gold(inputs)
    applicants = with_gold_columns(inputs.events().filter("branch_id IS NOT NULL"))
    baseline_scores = with_probability(train_df, trees)
    current_scores = with_probability(applicants, trees)
    return compute_score_drift(baseline_scores, current_scores, by="branch_id")


JOBS = (
    feature_drift_log,
    application_drift,
    application_drift_approx,
    retrain_recommendation,
    branch_score_drift,
)
