"""Jobs that build the daily pipeline's silver and gold tables and derive the model features."""

from pyspark.sql import DataFrame, SparkSession

from duecast.layers.bronze import daily_bronze
from duecast.layers.features import select_model_features, with_gold_columns
from duecast.layers.gold import daily_gold
from duecast.layers.merge import ROW_ACTION, merge_accounts, classify_uploaded_ids
from duecast.layers.silver import REQUIRED_POSITIVE_COLUMNS, daily_silver
from duecast.operators.frames import summarise
from duecast.operators.profiling import profile_nulls
from duecast.plans.reporting import report
from duecast.schema import GOLD, LABEL, SILVER
from duecast.session import run_concurrently
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import materialize_as_parquet
from duecast.sources.store import TableStore


def gold_of(bronze: DataFrame) -> DataFrame:
    """Derive daily gold directly from bronze as a single projection over the scan."""
    return daily_gold(daily_silver(bronze))


def load_silver(inputs: Inputs) -> DataFrame:
    """Read the source's silver table, or derive it from the accounts if it is missing."""
    silver = inputs.layer(SILVER)
    return daily_silver(inputs.accounts()) if silver is None else silver


def load_gold(inputs: Inputs) -> DataFrame:
    """Read the source's gold table, or derive it from silver if it is missing."""
    gold = inputs.layer(GOLD)
    return daily_gold(load_silver(inputs)) if gold is None else gold


def write_silver(store: TableStore, bronze: DataFrame) -> DataFrame:
    """Overwrite the silver table and log the counts of null and invalid values in bronze."""
    silver, _ = run_concurrently(
        store.spark,
        lambda: store.replace(SILVER, daily_silver(bronze), verify=True),
        lambda: report(
            "gaps in bronze", profile_nulls(bronze, REQUIRED_POSITIVE_COLUMNS)
        ),
    )
    return silver


def write_gold(store: TableStore, silver: DataFrame) -> DataFrame:
    """Overwrite the gold table."""
    return store.replace(GOLD, daily_gold(silver), verify=True)


def merge_upload(
    store: TableStore, upload: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Atomically upsert an upload into the stored gold table.

    Returns the merged table with each row's ``row_action`` relative to the existing ``accounts``.
    """
    updates = materialize_as_parquet(gold_of(daily_bronze(upload)))
    action_lookup = classify_uploaded_ids(updates, accounts)
    merge_accounts(store, GOLD, updates, action_lookup)
    actions = action_lookup.attach_to(updates.select("id")).fillna(
        {ROW_ACTION: "skipped"}
    )
    report("merged rows", summarise(actions, [ROW_ACTION], rows="count(*)"))
    return action_lookup.attach_to(store.read(GOLD)).fillna({ROW_ACTION: "kept"})


def silver_transform(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the silver table: decoded categories and payment behaviour for every bronze row."""
    return write_silver(TableStore(spark, output), Inputs(spark, source).accounts())


def gold_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the gold table: credit ratios, customer groups and risk scores for every silver row."""
    return write_gold(TableStore(spark, output), load_silver(Inputs(spark, source)))


def gold_upload_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the upload into the gold table, replacing existing accounts and inserting new ones.

    If ``output`` has no gold table yet, it is first built from the source accounts.
    """
    store = TableStore(spark, output)
    inputs = Inputs(spark, source)
    if not store.has(GOLD):
        write_gold(store, load_silver(inputs))
    return merge_upload(store, inputs.uploads(), inputs.accounts()).select(
        "id",
        "credit_limit",
        "age",
        "credit_utilization",
        "months_delayed",
        "total_risk_score",
        LABEL,
        ROW_ACTION,
    )


def feature_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the id, label and 38 model features for each account."""
    return select_model_features(load_gold(Inputs(spark, source)), "id", LABEL)


def application_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive the 38 model features for each application, using the same logic as for accounts."""
    return select_model_features(
        with_gold_columns(Inputs(spark, source).events()), "event_id"
    )


JOBS = (
    silver_transform,
    gold_features,
    gold_upload_merge,
    feature_matrix,
    application_features,
)
