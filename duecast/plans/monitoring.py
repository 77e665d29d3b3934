"""Performance, stability and fairness monitoring for logged predictions and the weighted model."""

from pyspark.sql import DataFrame, SparkSession

from duecast.functions.expressions import literal
from duecast.functions.labels import (
    AGE_SEGMENT_RULES,
    CREDIT_SEGMENT_RULES,
    SERVICE_LABEL_RULES,
    STREAM_LABEL_RULES,
)
from duecast.functions.rounding import round_aggregate
from duecast.layers.silver import GENDER_RULES
from duecast.models.dataset import Dataset
from duecast.models.families import WEIGHTED_MODEL_TYPE, Boosted
from duecast.operators import metrics, monitoring
from duecast.operators.frames import extend, combine_single_rows, summarise
from duecast.operators.joins import SkewAwareLookup
from duecast.operators.monitoring import HAS_LABEL
from duecast.plans.drift import write_holdout_drift
from duecast.plans.layers import load_gold
from duecast.plans.reporting import report
from duecast.schema import FEATURES
from duecast.session import run_concurrently
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import checkpoint_df
from duecast.sources.store import RUN_AT, TableStore

PERFORMANCE_LOG = "model_performance_log"
LOGGED_MODEL_PERFORMANCE = "logged_model_performance"
MODEL_SEGMENTS = "model_segments"
MODEL_FAIRNESS = "model_fairness"


def _load_scores(spark: SparkSession, source: str) -> DataFrame:
    predictions = Inputs(spark, source).predictions()
    return predictions.withColumnRenamed("probability", "score").filter(
        "score IS NOT NULL"
    )


def _load_labelled_scores(spark: SparkSession, source: str) -> DataFrame:
    return _load_scores(spark, source).filter(HAS_LABEL)


def _load_labelled_scores_with_attribute(
    spark: SparkSession, source: str, trait: str
) -> DataFrame:
    """Join labelled scores to each account's maximum ``trait`` value, dropping unmatched ids."""
    accounts = Inputs(spark, source).accounts().filter("id IS NOT NULL")
    attribute_lookup = SkewAwareLookup(
        summarise(accounts, ["id"], **{trait: f"max({trait})"}, known="true"), "id"
    )
    return attribute_lookup.attach_to(_load_labelled_scores(spark, source)).filter(
        "known"
    )


def _load_labelled_scores_with_gender(spark: SparkSession, source: str) -> DataFrame:
    return extend(
        _load_labelled_scores_with_attribute(spark, source, "sex"),
        gender=GENDER_RULES.of("sex"),
    )


def model_performance_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write exact AUC, accuracy, precision, recall, F1 and confusion counts per logged model."""
    performance = metrics.evaluate(
        _load_labelled_scores(spark, source), ["model_name"]
    ).selectExpr(
        "model_name",
        "records",
        *metrics.CONFUSION_COUNTS,
        *metrics.build_metric_exprs(
            "default_rate", *metrics.PERFORMANCE_METRICS, decimals=4
        ),
    )
    return TableStore(spark, output).replace(
        LOGGED_MODEL_PERFORMANCE, performance, stamp=RUN_AT
    )


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus averages, for each logged model."""
    counts = metrics.compute_confusion_counts(
        _load_labelled_scores(spark, source), ["model_name"]
    )
    return metrics.build_classification_report(counts, ["model_name"])


def roc_auc_approx(
    spark: SparkSession, source: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each logged model's AUC to within ``tolerance`` using a score histogram."""
    return metrics.approximate_auc(
        _load_labelled_scores(spark, source), ["model_name"], tolerance
    )


def probability_labels(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate the scoring service and streaming risk labels for each logged model."""
    label_exprs = {
        "service_label": SERVICE_LABEL_RULES.of("score"),
        "stream_label": f"coalesce({STREAM_LABEL_RULES.of('score')}, 'NONE')",
    }
    labelled_df = extend(_load_scores(spark, source), **label_exprs)
    return summarise(
        labelled_df,
        ["model_name", *label_exprs],
        records="count(*)",
        defaults="count_if(actual = 1)",
    )


def prediction_stability(spark: SparkSession, source: str) -> DataFrame:
    """Compute drift between the earlier and later halves of each logged model's scores."""
    return monitoring.compute_score_stability(
        _load_scores(spark, source), ["scored_at", "prediction_id"]
    )


def monthly_model_tracking(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly score drift and performance metrics for each logged model."""
    return monitoring.compute_monthly_metrics(_load_scores(spark, source))


def segment_performance_age(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each logged model by age segment."""
    labelled_scores = _load_labelled_scores_with_attribute(spark, source, "age")
    return monitoring.compute_segment_performance(
        labelled_scores, AGE_SEGMENT_RULES.of("age")
    )


def segment_performance_credit(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each logged model by credit limit segment."""
    labelled_scores = _load_labelled_scores_with_attribute(
        spark, source, "credit_limit"
    )
    return monitoring.compute_segment_performance(
        labelled_scores, CREDIT_SEGMENT_RULES.of("credit_limit")
    )


def fairness_by_gender(spark: SparkSession, source: str) -> DataFrame:
    """Compute actual and predicted default rates, mean risk and AUC by logged model and gender."""
    return monitoring.compute_fairness_metrics(
        _load_labelled_scores_with_gender(spark, source)
    )


def disparate_impact(spark: SparkSession, source: str) -> DataFrame:
    """Apply the four-fifths rule to each logged model's predicted default rates by gender."""
    return monitoring.check_four_fifths_rule(
        _load_labelled_scores_with_gender(spark, source)
    )


def _build_performance_record(dataset: Dataset, scored: DataFrame) -> DataFrame:
    return metrics.evaluate(scored, []).selectExpr(
        f"{literal(WEIGHTED_MODEL_TYPE)} AS model_type",
        f"bigint({dataset.train_rows}) AS train_size",
        "coalesce(records, 0) AS test_size",
        f"{round_aggregate(literal(dataset.train_default_rate), 4)} AS default_rate_train",
        *metrics.build_metric_exprs(default_rate_test="default_rate", decimals=4),
        f"{len(FEATURES)} AS n_features",
        *metrics.build_metric_exprs(*metrics.PERFORMANCE_METRICS, decimals=4),
    )


def _score_test_set(dataset: Dataset, model: Boosted) -> DataFrame:
    columns = ("id", "gender", "age", "credit_limit", "total_risk_score", "actual")
    return checkpoint_df(
        model.score(dataset.test).selectExpr(
            "'weighted' AS model_name", *columns, "score"
        )
    )


def _write_segment_metrics(store: TableStore, scored: DataFrame) -> DataFrame:
    metrics_df = checkpoint_df(monitoring.evaluate_segments(scored).coalesce(1))
    segments = store.replace(
        MODEL_SEGMENTS, metrics_df.filter("dimension <> 'gender'"), stamp=RUN_AT
    )
    fairness = store.replace(
        MODEL_FAIRNESS, metrics_df.filter("dimension = 'gender'"), stamp=RUN_AT
    )
    report("performance by age and credit limit", segments)
    report("fairness by gender", fairness)
    return segments.union(fairness)


def monitor_model(store: TableStore, dataset: Dataset, model: Boosted) -> DataFrame:
    """Write performance, segment, fairness and drift metrics, and return the dashboard summary."""
    scored = _score_test_set(dataset, model)
    performance_record = _build_performance_record(dataset, scored)
    performance, drift, stability, _ = run_concurrently(
        store.spark,
        lambda: store.replace(PERFORMANCE_LOG, performance_record, stamp=RUN_AT),
        lambda: write_holdout_drift(store, dataset.train, dataset.test),
        lambda: monitoring.compute_score_stability(scored, ["id"]),
        lambda: _write_segment_metrics(store, scored),
    )
    combined_metrics = combine_single_rows(
        performance.drop("model_type"),
        monitoring.recommend_retraining(drift),
        stability.selectExpr("psi AS prediction_psi"),
        monitoring.check_four_fifths_rule(scored).selectExpr(
            "impact_ratio AS disparate_impact_ratio"
        ),
    )
    dashboard = checkpoint_df(combined_metrics)
    report("monitoring dashboard", dashboard)
    return dashboard.selectExpr("* EXCEPT (recommendation, drifted)", "recommendation")


def model_monitoring_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Retrain the weighted model and summarise its performance, drift, stability and fairness."""
    dataset = Dataset.from_gold(load_gold(Inputs(spark, source)))
    return monitor_model(TableStore(spark, output), dataset, Boosted.fit(dataset))


def trained_model_segments(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Retrain the weighted model and compute test metrics by age, credit limit and gender."""
    dataset = Dataset.from_gold(load_gold(Inputs(spark, source)))
    return _write_segment_metrics(
        TableStore(spark, output), _score_test_set(dataset, Boosted.fit(dataset))
    )


JOBS = (
    model_performance_log,
    classification_report,
    roc_auc_approx,
    probability_labels,
    prediction_stability,
    monthly_model_tracking,
    segment_performance_age,
    segment_performance_credit,
    fairness_by_gender,
    disparate_impact,
    model_monitoring_run,
    trained_model_segments,
)
