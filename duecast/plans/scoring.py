"""Jobs that apply the serving model to the account portfolio and to scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duecast.functions.expressions import array_of, literal, struct_of
from duecast.functions.labels import PREDICTION_RULES, SERVICE_LABEL_RULES
from duecast.functions.rounding import round_per_row
from duecast.layers.gold import WAREHOUSE_DECIMALS
from duecast.layers.scorecard import PREDICTED_DEFAULT_RULES, score_expr
from duecast.layers.silver import REPORTABLE_CONDITION
from duecast.models.scoring import (
    top_features_by_contribution,
    reason_codes,
    summarise_contributions,
    with_contributions,
    with_probability,
)
from duecast.models.serving import answer_requests, aggregate_batch_predictions
from duecast.models.storage import serving_model
from duecast.models.trees import Tree
from duecast.operators import validation
from duecast.operators.frames import (
    extend,
    reindex_by_key,
    ensure_parallelism,
    filter_without_pushdown,
)
from duecast.operators.metrics import evaluate, build_metric_exprs
from duecast.plans.layers import gold_of
from duecast.schema import FEATURES, LABEL
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import checkpoint_df
from duecast.sources.store import TableStore

PORTFOLIO_PREDICTIONS = "portfolio_predictions"
REJECTED_REQUESTS = "refused_requests"


def _load_portfolio_and_model(
    spark: SparkSession, source: str, model: str | None
) -> tuple[DataFrame, list[Tree]]:
    inputs = Inputs(spark, source)
    return gold_of(ensure_parallelism(inputs.accounts())), serving_model(inputs, model)


def portfolio_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score every account in the portfolio and write the predictions."""
    predictions_df = with_probability(
        *_load_portfolio_and_model(spark, source, model)
    ).selectExpr(
        "id",
        f"{LABEL} AS actual",
        "total_risk_score",
        "score AS default_probability",
        f"{PREDICTION_RULES.of('score')} AS prediction",
        f"{SERVICE_LABEL_RULES.of('score')} AS risk_label",
    )
    return TableStore(spark, output).replace(PORTFOLIO_PREDICTIONS, predictions_df)


def scorecard_versus_model(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Evaluate the rule-based scorecard and serving model on the same labelled rows in one scan."""
    gold_df, trees = _load_portfolio_and_model(spark, source, model)
    scored_df = extend(
        with_probability(
            gold_df.filter(f"{REPORTABLE_CONDITION} AND {LABEL} IN (0, 1)"), trees
        ),
        points=score_expr(
            credit_utilization=round_per_row("credit_utilization", WAREHOUSE_DECIMALS)
        ),
    )
    scorers = {
        "scorecard": ("double(points)", PREDICTED_DEFAULT_RULES),
        "deployed_model": ("score", PREDICTION_RULES),
    }
    predictions_expr = array_of(
        struct_of(scorer=literal(name), score=score, verdict=rule.of(score))
        for name, (score, rule) in scorers.items()
    )
    predictions_df = scored_df.selectExpr(
        f"{LABEL} AS actual", f"inline({predictions_expr})"
    )
    counts_df = reindex_by_key(
        evaluate(predictions_df, ["scorer"], predicted="verdict = 1"), "scorer", scorers
    )
    return counts_df.fillna(0).selectExpr(
        "scorer",
        "records",
        "true_positives + false_positives AS predicted_defaults",
        "true_positives",
        *build_metric_exprs("auc", "accuracy", "precision", "recall", decimals=4),
    )


def tree_contributions(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Explain every account's log-odds as a base value plus one exact Shapley value per feature."""
    gold_df, trees = _load_portfolio_and_model(spark, source, model)
    contribution_exprs = (
        f"contributions[{i}] AS contrib_{feature}" for i, feature in enumerate(FEATURES)
    )
    contributions_df = with_contributions(with_probability(gold_df, trees), trees)
    return contributions_df.selectExpr(
        "id", "base_value", "margin", *contribution_exprs
    )


def contribution_importance(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return the top 15 features by mean absolute contribution across the portfolio."""
    return top_features_by_contribution(
        with_contributions(*_load_portfolio_and_model(spark, source, model))
    )


def contribution_summary(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Summarise each feature's contribution magnitude, range and direction across the portfolio."""
    return summarise_contributions(
        with_contributions(*_load_portfolio_and_model(spark, source, model))
    )


def customer_reason_codes(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return the top five risk-increasing features for each account predicted to default."""
    gold_df, trees = _load_portfolio_and_model(spark, source, model)
    flagged_df = filter_without_pushdown(
        with_probability(gold_df, trees), f"{PREDICTION_RULES.of('score')} = 1"
    )
    contributions_df = with_contributions(flagged_df, trees)
    return reason_codes(
        contributions_df, "id", f"{LABEL} AS actual", "score AS default_probability"
    )


def validate_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate scoring requests and write the rejected ones with their body and rejection reason."""
    validated_df = validation.validate_requests(
        ensure_parallelism(Inputs(spark, source).requests())
    )
    rejected_body = expr("IF(status = 'accepted', NULL, body)")
    results_df = checkpoint_df(
        validated_df.withColumn("body", rejected_body).drop("applications")
    )
    TableStore(spark, output).replace(
        REJECTED_REQUESTS, validation.get_rejected_requests(results_df)
    )
    return results_df.select(
        "request_id", "status", "application_count", "invalid_fields"
    )


def score_requests(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Score valid requests, returning probability, label, risk score and factors per application."""
    inputs = Inputs(spark, source)
    validated_df = validation.validate_requests(ensure_parallelism(inputs.requests()))
    return answer_requests(validated_df, serving_model(inputs, model)).filter(
        "position IS NOT NULL"
    )


def batch_responses(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Return the predictions for each accepted batch request, with their count and mean."""
    inputs = Inputs(spark, source)
    batch_requests_df = ensure_parallelism(
        inputs.requests().filter(f"endpoint = '{validation.BATCH_ENDPOINT}'")
    )
    accepted_df = filter_without_pushdown(
        validation.validate_requests(batch_requests_df), "status = 'accepted'"
    )
    return aggregate_batch_predictions(
        answer_requests(accepted_df, serving_model(inputs, model))
    )


JOBS = (
    portfolio_scoring,
    scorecard_versus_model,
    tree_contributions,
    contribution_importance,
    contribution_summary,
    customer_reason_codes,
    validate_requests,
    score_requests,
    batch_responses,
)
