"""Credit application validation for typed rows and JSON requests."""

from pyspark.sql import DataFrame

from duecast.functions.expressions import (
    array_of,
    to_select_exprs,
    concat_matching_names,
)
from duecast.functions.numbers import parse_double, finite_double
from duecast.operators.frames import extend, filter_without_pushdown
from duecast.schema import ACCOUNT_FIELDS, MONTHLY_FIELDS
from duecast.session import apply_query_settings

# Required fields and their valid ranges. Monthly fields have no range and default to 0.
REQUIRED_FIELDS = {
    "credit_limit": "> 0",
    "age": "BETWEEN 18 AND 100",
    "sex": "BETWEEN 1 AND 2",
    "education": "BETWEEN 1 AND 4",
    "marriage": "BETWEEN 1 AND 3",
}
SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict_batch"
MAX_BATCH_SIZE = 1_000

# Variant fields accept any JSON value and distinguish an explicit null from a missing field.
_APPLICATION_SCHEMA = (
    f"struct<{', '.join(f'{field}: variant' for field in ACCOUNT_FIELDS)}>"
)
_STRING_OR_BOOLEAN_PATTERN = r':\s*+["tf]'


def validate_applications(applications: DataFrame) -> DataFrame:
    """Add ``invalid_fields``, ``is_valid`` and the number of ``defaulted_fields`` to typed rows."""
    invalid_conditions = {
        field: f"({field} {rule}) IS NOT TRUE"
        for field, rule in REQUIRED_FIELDS.items()
    }
    validated_df = extend(
        applications,
        invalid_fields=concat_matching_names(invalid_conditions),
        defaulted_fields=" + ".join(
            f"int({field} IS NULL)" for field in MONTHLY_FIELDS
        ),
    )
    return extend(validated_df, is_valid="invalid_fields = ''")


def _parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Parse the applications in each body into ``objects``, which is null for a malformed body.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, the body is
    wrapped in an array and followed by its own hash as a sentinel. The sentinel is the second
    element only if the body was exactly one JSON value.
    """
    apply_query_settings(requests.sparkSession)
    sentinel_expr = "string(xxhash64(body))"
    parsed_df = extend(
        requests, sealed=f"try_parse_json(concat('[', body, ',', {sentinel_expr}, ']'))"
    )
    content_expr = f"""CASE endpoint
        WHEN '{SINGLE_ENDPOINT}' THEN array(try_variant_get(sealed, '$[0]', '{_APPLICATION_SCHEMA}'))
        WHEN '{BATCH_ENDPOINT}'
            THEN try_variant_get(sealed, '$[0].applications', 'array<{_APPLICATION_SCHEMA}>')
    END"""
    is_well_formed = f"""try_variant_get(sealed, '$[1]', 'string') = {sentinel_expr}
        AND forall(content, object -> object IS NOT NULL)"""
    return extend(
        extend(parsed_df, content=content_expr),
        objects=f"IF({is_well_formed}, content, NULL)",
    )


def _parse_application_fields(requests: DataFrame) -> DataFrame:
    """Add ``applications``: each object's fields as doubles, with null for non-numeric values.

    A plain cast accepts booleans and is too lenient with strings, so bodies that may contain
    either are parsed with the stricter rules for text values.
    """
    fields_expr = array_of(
        (
            f"sent.{field}"
            if field in REQUIRED_FIELDS
            else f"coalesce(sent.{field}, 0::VARIANT)"
        )
        for field in ACCOUNT_FIELDS
    )
    from_text_expr, from_numbers_expr = (
        f"transform(objects, sent -> transform({fields_expr}, cell -> {value_expr}))"
        for value_expr in (
            parse_double("try_cast(cell AS STRING)"),
            finite_double("cell"),
        )
    )
    applications = f"IF(body RLIKE r'{_STRING_OR_BOOLEAN_PATTERN}', {from_text_expr}, {from_numbers_expr})"
    return _parse_request_bodies(requests).selectExpr(
        *requests.columns, f"{applications} AS applications"
    )


def _build_valid_field_condition(field: str, value_expr: str) -> str:
    in_range = f"{value_expr} {REQUIRED_FIELDS.get(field, 'IS NOT NULL')}"
    return (
        in_range
        if ACCOUNT_FIELDS[field] == "double"
        else f"{in_range} AND {value_expr} % 1 = 0"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each request within its own row to avoid a shuffle.

    Adds ``status`` (malformed, invalid, too_large or accepted), ``application_count``,
    ``invalid_fields`` and the parsed ``applications``. A bad request body never fails the job.
    """
    parsed_df = _parse_application_fields(requests)
    invalid_conditions = {
        field: f"exists(applications, sent -> ({_build_valid_field_condition(field, f'sent[{i}]')}) IS NOT TRUE)"
        for i, field in enumerate(ACCOUNT_FIELDS)
    }
    validated_df = extend(
        parsed_df,
        application_count="array_size(applications)",
        invalid_fields=concat_matching_names(invalid_conditions),
    )
    status_expr = f"""CASE
        WHEN applications IS NULL THEN 'malformed'
        WHEN invalid_fields <> '' THEN 'invalid'
        WHEN application_count > {MAX_BATCH_SIZE} THEN 'too_large'
        ELSE 'accepted'
    END"""
    return extend(validated_df, status=status_expr)


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their body and rejection reason."""
    return filter_without_pushdown(validated_df, "status <> 'accepted'").drop(
        "applications"
    )


def explode_applications(
    validated_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode accepted requests into one row per application.

    Rows contain ``passthrough_columns``, ``position`` and the account fields. A rejected request
    or an empty batch yields one row that is null except for ``passthrough_columns``.
    """
    accepted_expr = "IF(status = 'accepted', applications, NULL)"
    exploded_df = validated_df.selectExpr(
        *passthrough_columns, f"posexplode_outer({accepted_expr}) AS (place, numbers)"
    )
    field_exprs = {field: f"numbers[{i}]" for i, field in enumerate(ACCOUNT_FIELDS)}
    return exploded_df.selectExpr(
        *passthrough_columns, "place + 1 AS position", *to_select_exprs(field_exprs)
    )
