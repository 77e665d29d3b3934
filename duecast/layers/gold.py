"""Gold layer: credit ratios, customer segments and the additive risk score (0 to 17)."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import ThresholdRules, to_select_exprs
from duecast.functions.rounding import round_per_row
from duecast.schema import BILL_AMOUNTS, PAY_AMOUNTS

# Customer segments and points per risk factor. Unknown values get the maximum points.
AGE_GROUP_RULES = ThresholdRules(
    "<", {25: "young", 35: "young_adult", 50: "middle_aged", 65: "senior"}, "elderly"
)
CREDIT_BUCKET_RULES = ThresholdRules(
    "<", {50_000: "low", 150_000: "medium", 300_000: "high"}, "very_high"
)
DELAY_RISK_RULES = ThresholdRules("<=", {0: 0, 1: 1, 2: 2}, 3)
EDUCATION_RISK_RULES = ThresholdRules(
    "=", {"graduate_school": 0, "university": 1, "high_school": 2}, 3
)
MARITAL_RISK_RULES = ThresholdRules("=", {"married": 0, "single": 1}, 2)
UTILIZATION_RISK_RULES = ThresholdRules("<", {0.3: 0, 0.5: 1, 0.8: 2}, 3)

WAREHOUSE_DECIMALS = 4

_UTILIZATION = "IF(credit_limit > 0, bill_amt_1 / credit_limit, 0D)"
_PAYMENT_RATIO = "IF(bill_amt_1 > 0, pay_amt_1 / bill_amt_1, 1D)"


def _count_non_null_months(amount_cols: tuple[str, ...]) -> str:
    return " + ".join(f"int({column} IS NOT NULL)" for column in amount_cols)


def _build_gold(
    silver: DataFrame, education_column: str, ratio_exprs: dict[str, str]
) -> DataFrame:
    profile_exprs = {
        "avg_bill_amount": ratio_exprs["avg_bill_amount"],
        "avg_payment_amount": ratio_exprs["avg_payment_amount"],
        "credit_utilization": ratio_exprs["credit_utilization"],
        "log_credit_limit": "ln(credit_limit + 1)",
        "payment_ratio": ratio_exprs["payment_ratio"],
        "pays_full_balance": "IF(pay_amt_1 >= bill_amt_1, 1, 0)",
        "age_group": AGE_GROUP_RULES.of("age"),
        "is_young_borrower": "IF(age < 30, 1, 0)",
        "credit_bucket": CREDIT_BUCKET_RULES.of("credit_limit"),
    }
    risk_exprs = {
        **{
            f"delay_risk_{month}": DELAY_RISK_RULES.of(f"pay_status_{month}")
            for month in (1, 2, 3)
        },
        "education_risk": EDUCATION_RISK_RULES.of(education_column),
        "marital_risk": MARITAL_RISK_RULES.of("marital_status"),
        "utilization_risk": UTILIZATION_RISK_RULES.of(_UTILIZATION),
    }
    enriched_df = silver.selectExpr("*", *to_select_exprs(profile_exprs | risk_exprs))
    return enriched_df.selectExpr("*", f"{' + '.join(risk_exprs)} AS total_risk_score")


def daily_gold(silver: DataFrame) -> DataFrame:
    """Add the 16 gold columns to daily silver rows. Averages skip missing months."""
    ratio_exprs = {
        "avg_bill_amount": f"try_divide(total_bill_amt, {_count_non_null_months(BILL_AMOUNTS)})",
        "avg_payment_amount": f"try_divide(total_pay_amt, {_count_non_null_months(PAY_AMOUNTS)})",
        "credit_utilization": _UTILIZATION,
        "payment_ratio": _PAYMENT_RATIO,
    }
    return _build_gold(silver, "education_level", ratio_exprs)


def warehouse_gold(silver: DataFrame) -> DataFrame:
    """Add the 16 gold columns to warehouse silver rows.

    Both ratios are rounded to four decimal places; ``utilization_risk`` uses the unrounded value.
    """
    ratio_exprs = {
        "avg_bill_amount": f"total_bill_amt / {len(BILL_AMOUNTS)}",
        "avg_payment_amount": f"total_pay_amt / {len(PAY_AMOUNTS)}",
        "credit_utilization": round_per_row(_UTILIZATION, WAREHOUSE_DECIMALS),
        "payment_ratio": round_per_row(_PAYMENT_RATIO, WAREHOUSE_DECIMALS),
    }
    return _build_gold(silver, "education", ratio_exprs)
