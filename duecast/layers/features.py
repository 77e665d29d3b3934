"""The 38 model features, derived the same way for stored accounts, requests and streams."""

import sys

from pyspark.sql import DataFrame

from duecast.functions.expressions import literal, to_select_exprs
from duecast.layers.gold import daily_gold
from duecast.layers.silver import with_silver_columns
from duecast.operators.frames import melt
from duecast.schema import FEATURES

# Sums and ratios that can overflow a double even when their inputs are finite.
_OVERFLOW_PRONE_FEATURES = {
    "avg_bill_amount",
    "avg_payment_amount",
    "credit_utilization",
    "payment_ratio",
    "total_bill_amt",
    "total_pay_amt",
}


def _model_input_expr(column: str, may_overflow: bool) -> str:
    value_expr = f"coalesce(CAST({column} AS DOUBLE), 0D)"
    max_double = literal(sys.float_info.max)
    return (
        f"greatest(least({value_expr}, {max_double}), -{max_double})"
        if may_overflow
        else value_expr
    )


# Expressions that convert each gold feature to a finite double, replacing null with 0.
MODEL_INPUTS = {
    feature: _model_input_expr(feature, feature in _OVERFLOW_PRONE_FEATURES)
    for feature in FEATURES
}


def with_gold_columns(accounts: DataFrame) -> DataFrame:
    """Add the daily silver and gold columns to any batch or stream with the account fields."""
    return daily_gold(with_silver_columns(accounts))


def select_model_features(gold: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` followed by the model inputs in feature vector order."""
    return gold.selectExpr(*keep_cols, *to_select_exprs(MODEL_INPUTS))


def unpivot_features(gold: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the model inputs to long format: ``keep_cols``, ``column_no`` and ``value``.

    Cleaning the values after unpivoting keeps the generated code small enough to be compiled,
    which makes downstream aggregations several times faster.
    """
    value_expr = _model_input_expr("value", may_overflow=True)
    return melt(gold, FEATURES, *keep_cols).selectExpr(
        *keep_cols, "column_no", f"{value_expr} AS value"
    )
