"""Data quality checks, summaries and the quality gate for the account layers.

A check is a pair of aggregate expressions, so all checks on a table share one scan.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from duecast.functions.expressions import array_of, literal, sql_literals, struct_of
from duecast.functions.rounding import percent
from duecast.layers.silver import EDUCATION_RULES, GENDER_RULES
from duecast.operators.frames import extend, summarise
from duecast.schema import BRONZE_COLUMNS, LABEL, PAY_STATUSES

WARNING_THRESHOLD_PERCENT = 95
MINIMUM_GOLD_COLUMNS = 37

# A failed check blocks the gate if its name matches this pattern.
CRITICAL_CHECK_PATTERN = "record_count|binary_target|schema"

# Columns that must be non-null in bronze and in gold.
REQUIRED_IN_BRONZE = ("credit_limit", "age", "sex", "education", "marriage", LABEL)
REQUIRED_IN_GOLD = (
    "credit_limit",
    "age",
    "credit_utilization",
    "payment_ratio",
    "total_risk_score",
    "months_delayed",
    LABEL,
)

# Gold column -> (expected value range, expected range of the mean).
EXPECTED_DISTRIBUTIONS = {
    "credit_limit": ((0, 1_000_000), (100_000, 250_000)),
    "age": ((18, 100), (30, 45)),
    "total_risk_score": ((0, 18), (2, 8)),
}
_OBSERVED_AGGS = {"observed_min": "min", "observed_max": "max", "observed_mean": "avg"}


@dataclass(frozen=True)
class RowCountRange:
    """Inclusive bounds on the expected bronze row count."""

    at_least: int
    at_most: int = 2**63 - 1


DEFAULT_ROW_COUNT_RANGE = RowCountRange(25_000, 35_000)
NON_EMPTY_ROW_COUNT_RANGE = RowCountRange(1)


class QualityGateError(RuntimeError):
    """A critical quality check failed."""


@dataclass(frozen=True)
class Check:
    """A named check. The other fields are aggregate expressions over the checked table."""

    name: str
    checked: str
    passed: str
    details: str

    @classmethod
    def of_rows(cls, name: str, rule: str) -> "Check":
        """Build a row-level check. Rows fail if ``rule`` evaluates to false or null."""
        passed_expr = f"count_if({rule})"
        details_expr = f"concat(count(*) - {passed_expr}, {literal(f' rows break the rule {rule}')})"
        return cls(name, "count(*)", passed_expr, details_expr)

    @classmethod
    def of_table(
        cls, name: str, condition: str, details_format: str, *format_args: str
    ) -> "Check":
        """Build a table-level check of ``condition``, filling ``details_format`` with ``format_args``."""
        details_expr = (
            f"format_string({', '.join([literal(details_format), *format_args])})"
        )
        return cls(name, "1", f"IF({condition}, 1, 0)", details_expr)


def status(passed_expr: str, checked_expr: str) -> str:
    """Build a status expression: ``PASS`` if all passed, ``WARN`` if over 95% did, else ``FAIL``."""
    warn_condition = (
        f"100 * {passed_expr} > {WARNING_THRESHOLD_PERCENT} * {checked_expr}"
    )
    return f"IF({passed_expr} = {checked_expr}, 'PASS', IF({warn_condition}, 'WARN', 'FAIL'))"


def run_checks(
    df: DataFrame, layer: str, checks: Iterable[Check], **extra_aggs: str
) -> DataFrame:
    """Run ``checks`` in one scan and return one log row per check, including any ``extra_aggs``."""
    results_expr = array_of(
        struct_of(
            check_name=literal(check.name),
            records_checked=f"bigint({check.checked})",
            records_passed=f"bigint({check.passed})",
            details=check.details,
        )
        for check in checks
    )
    results_df = summarise(df, [], outcomes=results_expr, **extra_aggs)
    return results_df.selectExpr("inline(outcomes)", *extra_aggs).selectExpr(
        f"{literal(layer)} AS layer",
        "check_name",
        "records_checked",
        "records_passed",
        "records_checked - records_passed AS records_failed",
        f"coalesce({percent('records_passed', 'records_checked', 2)}, 0D) AS pass_rate",
        f"{status('records_passed', 'records_checked')} AS status",
        "details",
        *extra_aggs,
    )


def add_missing_columns(bronze_df: DataFrame) -> DataFrame:
    """Add missing bronze columns as nulls so that checks report failures instead of raising."""
    missing_columns = {
        name: dtype
        for name, dtype in BRONZE_COLUMNS.items()
        if name not in bronze_df.columns
    }
    return extend(
        bronze_df,
        **{name: f"CAST(NULL AS {dtype})" for name, dtype in missing_columns.items()},
    )


def _check_row_counts_match(
    upstream_df: DataFrame, df: DataFrame, layer: str
) -> DataFrame:
    combined_df = upstream_df.selectExpr("true AS upstream").union(
        df.selectExpr("false AS upstream")
    )
    count_exprs = ("count_if(NOT upstream)", "count_if(upstream)")
    details_format = "%s rows here, %s in the layer before"
    check = Check.of_table(
        "record_count_consistency",
        " = ".join(count_exprs),
        details_format,
        *count_exprs,
    )
    return run_checks(combined_df, layer, [check])


def _build_row_count_check(row_count_range: RowCountRange) -> Check:
    bounds = f"BETWEEN {row_count_range.at_least} AND {row_count_range.at_most}"
    details_format = f"%s rows, expected {bounds.lower()}"
    return Check.of_table(
        "record_count_range", f"count(*) {bounds}", details_format, "count(*)"
    )


def check_bronze(
    bronze_df: DataFrame, row_count_range: RowCountRange = DEFAULT_ROW_COUNT_RANGE
) -> DataFrame:
    """Run the nine bronze checks: six not-null checks, row count, schema and duplicate ids."""
    missing_columns = [name for name in BRONZE_COLUMNS if name not in bronze_df.columns]
    expected_column_count = len(BRONZE_COLUMNS)
    checks = [
        *(
            Check.of_rows(f"not_null_{name}", f"{name} IS NOT NULL")
            for name in REQUIRED_IN_BRONZE
        ),
        _build_row_count_check(row_count_range),
        Check(
            "schema_completeness",
            checked=str(expected_column_count),
            passed=str(expected_column_count - len(missing_columns)),
            details=literal(f"missing columns: {', '.join(missing_columns) or 'none'}"),
        ),
    ]
    # Run the distinct count separately to avoid shuffling all the other aggregates with each id.
    duplicate_check = Check(
        "no_duplicate_ids",
        checked="count(*)",
        passed="count(DISTINCT id)",
        details="concat(count(*) - count(DISTINCT id), ' rows repeat an id or have none')",
    )
    df = add_missing_columns(bronze_df)
    return run_checks(df, "Bronze", checks).union(
        run_checks(df, "Bronze", [duplicate_check])
    )


def check_silver(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Run the twelve silver checks: ranges, categories, binary label and row count against bronze."""
    rules = {
        "age_range_18_100": "age BETWEEN 18 AND 100",
        "credit_limit_positive": "credit_limit > 0",
        "valid_gender_values": f"gender IN ({sql_literals(GENDER_RULES.outcomes)})",
        "valid_education_values": f"education_level IN ({sql_literals(EDUCATION_RULES.outcomes)})",
        "binary_target_variable": f"{LABEL} IN (0, 1)",
        **{
            f"pay_status_range_{name}": f"{name} BETWEEN -2 AND 8"
            for name in PAY_STATUSES
        },
    }
    checks = [Check.of_rows(name, rule) for name, rule in rules.items()]
    return run_checks(silver_df, "Silver", checks).union(
        _check_row_counts_match(bronze_df, silver_df, "Silver")
    )


def check_gold(
    silver_df: DataFrame, gold_df: DataFrame, *extra_checks: Check
) -> DataFrame:
    """Run the thirteen gold training-readiness checks, with any ``extra_checks`` sharing the scan."""
    rules = {
        "credit_utilization_range": "credit_utilization BETWEEN -1 AND 10",
        "risk_score_range_0_18": "total_risk_score BETWEEN 0 AND 18",
        "payment_ratio_reasonable": "payment_ratio >= -100",
        **{
            f"ml_feature_no_nan_{name}": f"{name} IS NOT NULL AND NOT isnan({name})"
            for name in REQUIRED_IN_GOLD
        },
    }
    rate_expr = f"avg({LABEL})"
    column_count = len(gold_df.columns)
    checks = [
        *(Check.of_rows(name, rule) for name, rule in rules.items()),
        Check.of_table(
            "default_rate_expected_range",
            f"{rate_expr} BETWEEN 0.15D AND 0.30D",
            "rate %.4f",
            rate_expr,
        ),
        Check.of_table(
            "minimum_feature_count",
            f"{column_count} >= {MINIMUM_GOLD_COLUMNS}",
            f"{column_count} columns",
        ),
        *extra_checks,
    ]
    return run_checks(gold_df, "Gold", checks).union(
        _check_row_counts_match(silver_df, gold_df, "Gold")
    )


def _build_observed_aggs(column: str) -> dict[str, str]:
    return {
        name: f"double({agg_func}({column}))"
        for name, agg_func in _OBSERVED_AGGS.items()
    }


def _build_distribution_check(column: str) -> Check:
    (min_value, max_value), (min_mean, max_mean) = EXPECTED_DISTRIBUTIONS[column]
    min_expr, max_expr, mean_expr = _build_observed_aggs(column).values()
    in_range = f"{min_expr} >= {min_value} AND {max_expr} <= {max_value}"
    condition = f"{in_range} AND {mean_expr} BETWEEN {min_mean} AND {max_mean}"
    details_format = "from %s to %s, mean %.4f"
    return Check.of_table(
        f"distribution_{column}",
        condition,
        details_format,
        min_expr,
        max_expr,
        mean_expr,
    )


def check_distributions(gold_df: DataFrame) -> DataFrame:
    """Check the range and mean of three gold columns and include the observed statistics."""
    checks = {
        column: _build_distribution_check(column) for column in EXPECTED_DISTRIBUTIONS
    }
    map_entries = ", ".join(
        f"{literal(check.name)}, {struct_of(**_build_observed_aggs(name))}"
        for name, check in checks.items()
    )
    log_df = run_checks(
        gold_df, "Gold", checks.values(), observed=f"map({map_entries})"
    )
    stat_exprs = {name: f"observed[check_name].{name}" for name in _OBSERVED_AGGS}
    return extend(log_df, **stat_exprs).drop("observed")


def quality_log(
    bronze_df: DataFrame,
    silver_df: DataFrame,
    gold_df: DataFrame,
    row_count_range: RowCountRange = DEFAULT_ROW_COUNT_RANGE,
) -> DataFrame:
    """Run all 37 checks across the three layers and return the combined log."""
    log_dfs = [
        check_bronze(bronze_df, row_count_range),
        check_silver(bronze_df, silver_df),
        check_gold(
            silver_df, gold_df, *map(_build_distribution_check, EXPECTED_DISTRIBUTIONS)
        ),
    ]
    return reduce(DataFrame.union, log_dfs)


def recheck_row_count_ranges(
    log_df: DataFrame,
    bronze_df: DataFrame,
    row_count_ranges: Mapping[str, RowCountRange],
) -> DataFrame:
    """Copy the log for each named range (``row_window``), rerunning only the row count check."""
    other_checks_df = log_df.filter("check_name <> 'record_count_range'")
    replicated_df = extend(
        other_checks_df, row_window=f"explode(array({sql_literals(row_count_ranges)}))"
    )
    row_count_log_dfs = (
        extend(
            run_checks(bronze_df, "Bronze", [_build_row_count_check(row_count_range)]),
            row_window=literal(name),
        )
        for name, row_count_range in row_count_ranges.items()
    )
    return reduce(DataFrame.union, row_count_log_dfs, replicated_df)


def summarise_log(log_df: DataFrame) -> DataFrame:
    """Count checks by status and compute the pass rate, per layer and ``Overall``."""
    counts_df = summarise(
        log_df.selectExpr("explode(array(layer, 'Overall')) AS layer", "status"),
        ["layer"],
        total_checks="int(count(*))",
        passed="int(count_if(status = 'PASS'))",
        warned="int(count_if(status = 'WARN'))",
        failed="int(count_if(status = 'FAIL'))",
    )
    overall_pct, layer_pct = (
        percent("passed", "total_checks", decimals) for decimals in (1, 0)
    )
    return extend(
        counts_df, score_pct=f"IF(layer = 'Overall', {overall_pct}, {layer_pct})"
    )


def evaluate_quality_gate(log_df: DataFrame, *keys: str) -> DataFrame:
    """Return ``BLOCKED`` or ``PASSED`` with failures and warnings, optionally grouped by ``keys``."""
    is_critical_failure = (
        f"(status = 'FAIL' AND check_name RLIKE {literal(CRITICAL_CHECK_PATTERN)})"
    )
    failed_checks_expr = (
        f"collect_list(IF({is_critical_failure}, concat(layer, ':', check_name), NULL))"
    )
    return summarise(
        log_df,
        keys,
        gate=f"IF(count_if({is_critical_failure}) > 0, 'BLOCKED', 'PASSED')",
        critical_failures=f"int(count_if({is_critical_failure}))",
        failed_checks=f"array_join(sort_array({failed_checks_expr}), ',')",
        other_failures=f"int(count_if(status = 'FAIL' AND NOT {is_critical_failure}))",
        warnings="int(count_if(status = 'WARN'))",
    )


def enforce_quality_gate(decision_df: DataFrame) -> None:
    """Raise ``QualityGateError`` if any row returned by ``evaluate_quality_gate`` is blocked."""
    blocked_row = decision_df.filter("gate = 'BLOCKED'").first()
    if blocked_row:
        raise QualityGateError(
            f"critical quality checks failed: {blocked_row.failed_checks}"
        )


def audit_files(layouts_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Run the schema, duplicate and label checks and evaluate the gate for each input file."""
    id_counts_df = summarise(
        accounts_df,
        ["file_name", "id"],
        rows="count(*)",
        labelled=f"count_if({LABEL} IN (0, 1))",
    )
    headers_df = layouts_df.selectExpr(
        "file_name", "size(array_remove(places, -1)) AS columns_found"
    )
    file_counts_df = summarise(
        id_counts_df.unionByName(headers_df, allowMissingColumns=True),
        ["file_name"],
        records="coalesce(sum(rows), 0)",
        unique_ids="count(id)",
        binary_labels="coalesce(sum(labelled), 0)",
        columns_present="coalesce(max(columns_found), 0)",
    )
    status_df = extend(
        file_counts_df,
        schema_status=status("columns_present", str(len(BRONZE_COLUMNS))),
        duplicate_status=status("unique_ids", "records"),
        target_status=status("binary_labels", "records"),
    )
    return extend(
        status_df,
        gate="IF('FAIL' IN (schema_status, target_status), 'BLOCKED', 'PASSED')",
    )
