"""Silver layer: decoded categories and six months of payment behaviour."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import ThresholdRules, to_select_exprs
from duecast.schema import (
    BILL_AMOUNTS,
    LABEL,
    MONTHLY_FIELDS,
    PAY_AMOUNTS,
    PAY_STATUSES,
)

# Mappings from demographic codes to labels.
GENDER_RULES = ThresholdRules("=", {1: "male", 2: "female"}, "unknown")
EDUCATION_RULES = ThresholdRules(
    "=", {1: "graduate_school", 2: "university", 3: "high_school"}, "other"
)
MARITAL_STATUS_RULES = ThresholdRules("=", {1: "married", 2: "single"}, "other")

REQUIRED_POSITIVE_COLUMNS = ("credit_limit", "age")
REPORTABLE_CONDITION = " AND ".join(
    f"{column} > 0" for column in REQUIRED_POSITIVE_COLUMNS
)


def _category_exprs(education_column: str) -> dict[str, str]:
    return {
        "gender": GENDER_RULES.of("sex"),
        education_column: EDUCATION_RULES.of("education"),
        "marital_status": MARITAL_STATUS_RULES.of("marriage"),
    }


def _payment_behaviour_exprs(skip_missing_months: bool) -> dict[str, str]:
    def sum_columns(amount_cols: tuple[str, ...]) -> str:
        return " + ".join(
            f"coalesce({column}, 0D)" if skip_missing_months else column
            for column in amount_cols
        )

    return {
        "months_delayed": " + ".join(
            f"IF({status} > 0, 1, 0)" for status in PAY_STATUSES
        ),
        "max_delay_months": f"greatest({', '.join(PAY_STATUSES)})",
        "total_bill_amt": sum_columns(BILL_AMOUNTS),
        "total_pay_amt": sum_columns(PAY_AMOUNTS),
    }


def _build_silver(
    bronze: DataFrame, education_column: str, skip_missing_months: bool
) -> DataFrame:
    return bronze.selectExpr(
        "id",
        "credit_limit",
        "age",
        *to_select_exprs(_category_exprs(education_column)),
        *MONTHLY_FIELDS,
        *to_select_exprs(_payment_behaviour_exprs(skip_missing_months)),
        LABEL,
    )


def daily_silver(bronze: DataFrame) -> DataFrame:
    """Build one silver row per bronze row. Totals skip missing months."""
    return _build_silver(bronze, "education_level", skip_missing_months=True)


def warehouse_silver(bronze: DataFrame) -> DataFrame:
    """Build silver rows for accounts with a positive limit and age. Totals propagate nulls."""
    return _build_silver(
        bronze.filter(REPORTABLE_CONDITION), "education", skip_missing_months=False
    )


def with_silver_columns(accounts: DataFrame) -> DataFrame:
    """Add the derived daily silver columns to any batch or stream with the account fields."""
    derived_exprs = _category_exprs("education_level") | _payment_behaviour_exprs(
        skip_missing_months=True
    )
    return accounts.selectExpr("*", *to_select_exprs(derived_exprs))
