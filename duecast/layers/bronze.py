"""Bronze layer: standardize the column names and types of raw uploads."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duecast.functions.expressions import concat_matching_names
from duecast.functions.numbers import all_cast_safe, lenient_number, strict_number
from duecast.operators.frames import extend
from duecast.schema import ACCOUNT_FIELDS, BRONZE_COLUMNS, LABEL, MONTHS
from duecast.sources.scratch import materialize_as_parquet

# Column names used by exports with descriptive headers, in ACCOUNT_FIELDS order.
_DESCRIPTIVE_HEADERS = (
    "LIMIT_BAL",
    "SEX",
    "EDUCATION",
    "MARRIAGE",
    "AGE",
    "PAY_0",
    *(f"PAY_{month}" for month in MONTHS[1:]),
    *(f"BILL_AMT{month}" for month in MONTHS),
    *(f"PAY_AMT{month}" for month in MONTHS),
)

# Accepted source headers (descriptive or numbered) for each bronze column.
HEADER_ALIASES = {
    "id": ("ID", "_c0"),
    **{
        field: (header, f"X{position}")
        for position, (field, header) in enumerate(
            zip(ACCOUNT_FIELDS, _DESCRIPTIVE_HEADERS), 1
        )
    },
    LABEL: ("Y", "X24", "default.payment.next.month", "default payment next month"),
}

_TYPED_COLUMNS = [f"typed_{name} AS {name}" for name in BRONZE_COLUMNS]


class UnknownSchemaError(ValueError):
    """Raised when none of an upload's columns match the bronze schema."""


def standardize_columns(upload: DataFrame) -> DataFrame:
    """Select the upload's columns as strings with bronze names, filling missing columns with null.

    Matching is case-insensitive because catalogs change the case of column names.
    """
    source_cols = {}
    for name, aliases in HEADER_ALIASES.items():
        accepted_names = {alias.lower() for alias in (name, *aliases)}
        matches = [
            column for column in upload.columns if column.lower() in accepted_names
        ]
        if matches:
            source_cols[name] = f"`{matches[0]}`"
    if not source_cols:
        raise UnknownSchemaError(f"no account column among {upload.columns}")
    return upload.selectExpr(
        *(
            f"string({source_cols.get(name, 'NULL')}) AS {name}"
            for name in HEADER_ALIASES
        )
    )


def _with_typed_columns(
    raw_df: DataFrame, parse_number: Callable[[str, str], str]
) -> DataFrame:
    """Add a numeric ``typed_<name>`` column for each bronze column."""
    typed_exprs = {
        f"typed_{name}": f"IF(plain, try_cast({name} AS {sql_type}), {parse_number(name, sql_type)})"
        for name, sql_type in BRONZE_COLUMNS.items()
    }
    return extend(extend(raw_df, plain=all_cast_safe(BRONZE_COLUMNS)), **typed_exprs)


def cast_or_null(raw_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the bronze columns cast to numbers. Invalid values become null."""
    return _with_typed_columns(raw_df, lenient_number).selectExpr(
        *keep_cols, *_TYPED_COLUMNS
    )


def daily_bronze(upload: DataFrame) -> DataFrame:
    """Drop header rows embedded in the upload and cast the remaining rows leniently."""
    return cast_or_null(standardize_columns(upload).filter("id IS DISTINCT FROM 'ID'"))


def validate_bronze_rows(upload: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the upload into valid typed rows and rejected raw rows with a ``bad_cells`` column.

    Header rows and rows with a null id are excluded from both. The upload is parsed only once.
    """
    raw_df = standardize_columns(upload).filter("id <> 'ID'")
    cast_failures = {
        name: f"{name} IS NOT NULL AND typed_{name} IS NULL" for name in BRONZE_COLUMNS
    }
    flagged_df = extend(
        _with_typed_columns(raw_df, strict_number),
        bad_cells=concat_matching_names(cast_failures),
    )
    raw_values_expr = (
        f"IF(bad_cells <> '', struct({', '.join(BRONZE_COLUMNS)}), NULL) AS cells"
    )
    parsed_df = materialize_as_parquet(
        flagged_df.selectExpr(*_TYPED_COLUMNS, raw_values_expr, "bad_cells")
    )
    return (
        parsed_df.filter("bad_cells = ''").select(*BRONZE_COLUMNS),
        parsed_df.filter("bad_cells <> ''").select("cells.*", "bad_cells"),
    )
