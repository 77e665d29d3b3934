"""Rule-based scorecard: 0 to 100 points from five risk factors that a credit officer can verify."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import ThresholdRules
from duecast.schema import LABEL

# Scoring rules, keyed by gold column.
POINTS_RULES = {
    "pay_status_1": ThresholdRules(">=", {2: 50, 1: 30, 0: 15}, 0),
    "months_delayed": ThresholdRules(">=", {4: 20, 2: 12, 1: 6}, 0),
    "credit_utilization": ThresholdRules(">", {0.8: 15, 0.6: 10, 0.4: 5}, 0),
    "max_delay_months": ThresholdRules(">=", {3: 10, 2: 6, 1: 3}, 0),
    "age": ThresholdRules("<", {25: 5, 30: 3}, 0),
}
RISK_CATEGORY_RULES = ThresholdRules(
    ">=", {50: "HIGH RISK", 25: "MEDIUM RISK"}, "LOW RISK"
)
PREDICTED_DEFAULT_RULES = ThresholdRules(">=", {40: 1}, 0)

_PASSTHROUGH_COLUMNS = (
    "id",
    "credit_limit",
    "age",
    "gender",
    "education",
    "marital_status",
    "credit_utilization",
    "months_delayed",
    "max_delay_months",
    "total_risk_score",
    LABEL,
)


def score_expr(**overrides: str) -> str:
    """Build the score expression. ``overrides`` maps gold columns to replacement expressions."""
    return " + ".join(
        rule.of(overrides.get(column, column)) for column, rule in POINTS_RULES.items()
    )


def scorecard(gold: DataFrame) -> DataFrame:
    """Score warehouse gold rows, assign a risk category and predict default."""
    return gold.selectExpr(
        *_PASSTHROUGH_COLUMNS, f"{score_expr()} AS weighted_risk_score"
    ).selectExpr(
        "*",
        f"{RISK_CATEGORY_RULES.of('weighted_risk_score')} AS risk_category",
        f"{PREDICTED_DEFAULT_RULES.of('weighted_risk_score')} AS predicted_default",
    )
