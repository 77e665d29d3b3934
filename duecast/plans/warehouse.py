"""Warehouse pipeline: strictly typed bronze, silver and gold for reporting, and scorecard scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast.layers import gold, silver
from duecast.layers.bronze import validate_bronze_rows
from duecast.layers.scorecard import scorecard
from duecast.plans.reporting import log
from duecast.session import run_concurrently
from duecast.sources.inputs import Inputs
from duecast.sources.store import TableStore

BRONZE = "warehouse_bronze"
QUARANTINE = "warehouse_quarantine"
SILVER = "warehouse_silver"
GOLD = "warehouse_gold"
SCORES = "warehouse_scores"
LOADED_AT = "loaded_at"


def build_reporting_gold(spark: SparkSession, source: str) -> DataFrame:
    """Build warehouse gold directly from the accounts table; reports read only the columns needed."""
    return gold.warehouse_gold(
        silver.warehouse_silver(Inputs(spark, source).accounts())
    )


def _write_bronze(store: TableStore, upload_df: DataFrame) -> DataFrame:
    def write_table(table: str, rows: DataFrame) -> DataFrame:
        written_df = store.replace(table, rows)
        log.info("table %s holds %d rows", table, written_df.count())
        return written_df

    valid_df, rejected_df = validate_bronze_rows(upload_df)
    write_tasks = partial(write_table, BRONZE, valid_df), partial(
        write_table, QUARANTINE, rejected_df
    )
    return run_concurrently(store.spark, *write_tasks)[0]


def _write_layer(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    return store.replace(table, rows, stamp=LOADED_AT, verify=True)


def warehouse_bronze(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the upload into bronze, quarantining rows with a value that cannot be cast."""
    return _write_bronze(TableStore(spark, output), Inputs(spark, source).uploads())


def warehouse_silver(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build warehouse silver from accounts with a positive credit limit and age."""
    silver_df = silver.warehouse_silver(Inputs(spark, source).accounts())
    return _write_layer(TableStore(spark, output), SILVER, silver_df)


def warehouse_gold(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build warehouse gold. Ratios are rounded to four decimals; means are null if any month is."""
    return _write_layer(
        TableStore(spark, output), GOLD, build_reporting_gold(spark, source)
    )


def risk_scorecard(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute scorecard points, risk category and predicted default for each reportable account."""
    scores_df = scorecard(build_reporting_gold(spark, source))
    return TableStore(spark, output).replace(SCORES, scores_df, verify=True)


def warehouse_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline on the upload, building each table from the persisted upstream table."""
    store = TableStore(spark, output)
    bronze_df = _write_bronze(store, Inputs(spark, source).uploads())
    silver_df = _write_layer(store, SILVER, silver.warehouse_silver(bronze_df))
    gold_df = _write_layer(store, GOLD, gold.warehouse_gold(silver_df))
    return store.replace(SCORES, scorecard(gold_df), verify=True)


JOBS = (
    warehouse_bronze,
    warehouse_silver,
    warehouse_gold,
    risk_scorecard,
    warehouse_run,
)
