"""Column names and types shared across jobs."""

from collections.abc import Mapping

# Month 1 is the latest statement.
MONTHS = range(1, 7)
PAY_STATUSES = tuple(f"pay_status_{month}" for month in MONTHS)
BILL_AMOUNTS = tuple(f"bill_amt_{month}" for month in MONTHS)
PAY_AMOUNTS = tuple(f"pay_amt_{month}" for month in MONTHS)
MONTHLY_FIELDS = PAY_STATUSES + BILL_AMOUNTS + PAY_AMOUNTS

# Daily pipeline tables, from the raw upload to the model features.
RAW = "raw"
BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

LABEL = "default_payment"

ACCOUNT_FIELDS = {
    "credit_limit": "double",
    "sex": "int",
    "education": "int",
    "marriage": "int",
    "age": "int",
    **dict.fromkeys(PAY_STATUSES, "int"),
    **dict.fromkeys(BILL_AMOUNTS + PAY_AMOUNTS, "double"),
}

BRONZE_COLUMNS = {"id": "bigint", **ACCOUNT_FIELDS, LABEL: "int"}

EVENT_COLUMNS = {
    "event_id": "bigint",
    "application_id": "bigint",
    "applied_at": "timestamp_ntz",
    "branch_id": "bigint",
    **ACCOUNT_FIELDS,
}

REQUEST_COLUMNS = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "endpoint": "string",
    "body": "string",
}

PREDICTION_LOG_COLUMNS = {
    "prediction_id": "bigint",
    "id": "bigint",
    "model_name": "string",
    "scored_at": "timestamp_ntz",
    "probability": "double",
    "actual": "int",
}

CSV_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

MODEL_NODE_COLUMNS = {
    "node_id": "bigint",
    "tree_no": "int",
    "depth": "int",
    "feature": "string",
    "threshold": "double",
    "yes_id": "bigint",
    "no_id": "bigint",
    "leaf_value": "double",
    "cover": "double",
}

# Input features for all models, in feature vector order. Sex is deliberately excluded.
FEATURES = (
    "credit_limit",
    "age",
    *BILL_AMOUNTS,
    *PAY_AMOUNTS,
    *PAY_STATUSES,
    "avg_bill_amount",
    "avg_payment_amount",
    "credit_utilization",
    "log_credit_limit",
    "payment_ratio",
    "pays_full_balance",
    "is_young_borrower",
    "delay_risk_1",
    "delay_risk_2",
    "delay_risk_3",
    "education_risk",
    "marital_risk",
    "utilization_risk",
    "total_risk_score",
    "months_delayed",
    "max_delay_months",
    "total_bill_amt",
    "total_pay_amt",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
