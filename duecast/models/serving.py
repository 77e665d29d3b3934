"""Compute scoring service responses in bulk for any number of requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import array_of, literal, struct_of
from duecast.functions.labels import SERVICE_LABEL_RULES
from duecast.functions.rounding import round_per_row
from duecast.layers.features import with_gold_columns
from duecast.models.scoring import with_probability
from duecast.models.trees import Tree
from duecast.operators.frames import summarise
from duecast.operators.validation import explode_applications

# Risk factors included in every response, in output order.
RISK_FACTORS = {
    "Recent payment delay": "pay_status_1",
    "Credit utilization": round_per_row("credit_utilization", 2),
    "Months with delays": "months_delayed",
    "Total risk score": "total_risk_score",
    "Payment ratio": round_per_row("payment_ratio", 2),
}


def answer_requests(
    validated_df: DataFrame, model: Sequence[Tree], *keep_cols: str
) -> DataFrame:
    """Return one prediction per application in each accepted request, retaining ``keep_cols``.

    A request with nothing to score keeps one row with null ``position`` and prediction columns,
    so per-request aggregation does not have to parse the request bodies again.
    """
    applications_df = explode_applications(validated_df, "request_id", *keep_cols)
    scored_df = with_probability(with_gold_columns(applications_df), model)
    response_exprs = {
        "default_probability": round_per_row("score", 4),
        "risk_label": SERVICE_LABEL_RULES.of("score"),
        "risk_score": "total_risk_score",
        "top_risk_factors": array_of(
            struct_of(factor=literal(name), value=f"double({expr})")
            for name, expr in RISK_FACTORS.items()
        ),
    }
    return scored_df.selectExpr(
        "request_id",
        *keep_cols,
        "position",
        *(
            f"IF(position IS NULL, NULL, {expr}) AS {name}"
            for name, expr in response_exprs.items()
        ),
    )


def aggregate_batch_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return each request's ordered predictions, their count and their exact mean probability.

    Validation rejects batches of more than 1,000 applications, which bounds each collected list.
    """
    fields = ("default_probability", "risk_label", "risk_score")
    entry_expr = f"IF(position IS NULL, NULL, struct(position, struct({', '.join(fields)}) AS answer))"
    mean_expr = "avg(CAST(default_probability AS DECIMAL(5, 4)))"
    return summarise(
        predictions_df,
        ["request_id"],
        predictions=f"sort_array(collect_list({entry_expr})).answer",
        total_processed="int(count(position))",
        avg_default_probability=f"double(round({mean_expr}, 4))",
    )
