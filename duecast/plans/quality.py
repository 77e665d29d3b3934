"""Data quality jobs for the daily pipeline's layers."""

from pyspark.sql import DataFrame, SparkSession

from duecast.layers.gold import daily_gold
from duecast.layers.silver import daily_silver
from duecast.operators import quality
from duecast.operators.quality import (
    DEFAULT_ROW_COUNT_RANGE,
    NON_EMPTY_ROW_COUNT_RANGE,
    RowCountRange,
)
from duecast.plans.reporting import report
from duecast.schema import GOLD, SILVER
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import checkpoint_df
from duecast.sources.store import RUN_AT, TableStore

QUALITY_LOG = "data_quality_log"


def _load_layers(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read bronze, silver and gold as stored, deriving a missing layer from its upstream layer."""
    inputs = Inputs(spark, source)
    bronze = inputs.accounts_as_stored()
    silver = inputs.layer(SILVER)
    gold = inputs.layer(GOLD)
    if silver is None:
        silver = daily_silver(quality.add_missing_columns(bronze))
    return bronze, silver, daily_gold(silver) if gold is None else gold


def write_quality_log(store: TableStore, check_results: DataFrame) -> DataFrame:
    """Overwrite the quality log, then report its summary and the quality gate decision."""
    quality_log = store.replace(QUALITY_LOG, check_results.coalesce(1), stamp=RUN_AT)
    report("quality checks", quality.summarise_log(quality_log))
    report("quality gate", quality.evaluate_quality_gate(quality_log))
    return quality_log


def data_quality_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: RowCountRange = DEFAULT_ROW_COUNT_RANGE,
) -> DataFrame:
    """Run all 37 checks on bronze, silver and gold, and write the results to the quality log."""
    check_results = quality.quality_log(*_load_layers(spark, source), window)
    return write_quality_log(TableStore(spark, output), check_results)


def quality_checks_bronze(
    spark: SparkSession, source: str, window: RowCountRange = DEFAULT_ROW_COUNT_RANGE
) -> DataFrame:
    """Check bronze for completeness, row count, duplicate ids and schema."""
    return quality.check_bronze(Inputs(spark, source).accounts_as_stored(), window)


def quality_checks_silver(spark: SparkSession, source: str) -> DataFrame:
    """Check silver's value ranges, category domains, binary label and row count against bronze."""
    bronze, silver, _ = _load_layers(spark, source)
    return quality.check_silver(bronze, silver)


def quality_checks_gold(spark: SparkSession, source: str) -> DataFrame:
    """Check that gold is ready for model training."""
    _, silver, gold = _load_layers(spark, source)
    return quality.check_gold(silver, gold)


def quality_checks_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Check that credit limit, age and risk score have their expected ranges and means."""
    *_, gold = _load_layers(spark, source)
    return quality.check_distributions(gold)


def quality_summary(
    spark: SparkSession, source: str, window: RowCountRange = DEFAULT_ROW_COUNT_RANGE
) -> DataFrame:
    """Return check counts by status and a quality score, per layer and overall."""
    return quality.summarise_log(
        quality.quality_log(*_load_layers(spark, source), window)
    )


def quality_gate(
    spark: SparkSession,
    source: str,
    window: RowCountRange = DEFAULT_ROW_COUNT_RANGE,
    enforce: bool = False,
) -> DataFrame:
    """Decide whether downstream jobs may run under the ``default`` and ``open`` row count ranges.

    If ``enforce`` is set, raise ``QualityGateError`` when the gate fails for the ``window`` range.
    """
    bronze, silver, gold = _load_layers(spark, source)
    row_count_ranges = {"default": window, "open": NON_EMPTY_ROW_COUNT_RANGE}
    logs = quality.recheck_row_count_ranges(
        quality.quality_log(bronze, silver, gold), bronze, row_count_ranges
    )
    decisions = quality.evaluate_quality_gate(logs, "row_window")
    if enforce:
        decisions = checkpoint_df(decisions)
        quality.enforce_quality_gate(decisions.filter("row_window = 'default'"))
    return decisions


JOBS = (
    data_quality_run,
    quality_checks_bronze,
    quality_checks_silver,
    quality_checks_gold,
    quality_checks_distribution,
    quality_summary,
    quality_gate,
)
