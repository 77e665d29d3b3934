"""Jobs that ingest uploads and CSV deliveries into bronze and audit the delivered files."""

from pyspark.sql import DataFrame, SparkSession

from duecast.layers.bronze import daily_bronze
from duecast.operators.frames import extend, summarise
from duecast.operators.quality import audit_files
from duecast.plans.reporting import report
from duecast.schema import BRONZE, LABEL
from duecast.sources.deliveries import Deliveries
from duecast.sources.inputs import Inputs, MissingInputError
from duecast.sources.store import TableStore

DELIVERY_AUDIT = "delivery_audit"


def write_bronze(store: TableStore, accounts: DataFrame) -> DataFrame:
    """Overwrite the bronze table and log its label distribution.

    Empty input is treated as a failed delivery and cannot overwrite a non-empty table.
    """
    if store.has(BRONZE) and accounts.isEmpty() and not store.read(BRONZE).isEmpty():
        raise MissingInputError(
            "the input has no accounts; the stored bronze table is kept"
        )
    bronze = store.replace(BRONZE, accounts, verify=True)
    label_stats = summarise(
        bronze,
        [],
        defaults=f"count_if({LABEL} = 1)",
        non_defaults=f"count_if({LABEL} = 0)",
        other_labels=f"count_if({LABEL} NOT IN (0, 1))",
        unlabelled=f"count_if({LABEL} IS NULL)",
        default_rate=f"avg({LABEL})",
    )
    report("labels in bronze", label_stats)
    return bronze


def _load_deliveries(spark: SparkSession, source: str) -> Deliveries:
    inputs = Inputs(spark, source)
    if inputs.has("csv_lines"):
        return Deliveries.from_lines(inputs.csv_lines())
    return Deliveries.from_folder(spark, inputs.folder)


def bronze_ingest_upload(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the bronze table with the uploaded spreadsheets. Unparseable cells become null."""
    return write_bronze(
        TableStore(spark, output), daily_bronze(Inputs(spark, source).uploads())
    )


def bronze_ingest_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Overwrite the bronze table with the delivered CSV files, parsing each with its own header.

    ``source`` contains either the ``csv_lines`` table or the raw CSV files.
    """
    return write_bronze(
        TableStore(spark, output), _load_deliveries(spark, source).accounts()
    )


def csv_delivery_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered file's schema, id uniqueness and labels.

    Results are upserted into the audit table, which keeps the latest result for each file.
    """
    store = TableStore(spark, output)
    deliveries = _load_deliveries(spark, source)
    audit_results = audit_files(deliveries.layouts(), deliveries.accounts())
    history = extend(
        audit_results, audited_at="current_timestamp()", in_latest_run="true"
    )
    if store.has(DELIVERY_AUDIT):
        previous_results = store.read(DELIVERY_AUDIT).join(
            deliveries.headers, "file_name", "anti"
        )
        history = history.unionByName(
            extend(previous_results.drop("in_latest_run"), in_latest_run="false")
        )
    return (
        store.replace(DELIVERY_AUDIT, history)
        .filter("in_latest_run")
        .select(*audit_results.columns)
    )


JOBS = (bronze_ingest_upload, bronze_ingest_csv, csv_delivery_audit)
