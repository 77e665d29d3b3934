"""Exactly-once ingestion of CSV files through the quality gate into the medallion and score tables.

Files are identified by name. New files are first claimed as a numbered batch, which is then
appended once to each table, with the audit verdicts committed last. After a restart, a batch
without verdicts is resumed with the files it originally claimed, regardless of newer arrivals.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from duecast.functions.expressions import concat_matching_names
from duecast.functions.labels import PREDICTION_RULES, SERVICE_LABEL_RULES
from duecast.layers.features import with_gold_columns
from duecast.layers.gold import daily_gold
from duecast.layers.silver import daily_silver
from duecast.models.scoring import with_probability
from duecast.models.trees import Tree
from duecast.operators.joins import SkewAwareLookup
from duecast.operators.quality import audit_files
from duecast.schema import BRONZE, GOLD, LABEL, SILVER
from duecast.session import run_concurrently
from duecast.sources.deliveries import Deliveries
from duecast.sources.scratch import materialize_as_parquet
from duecast.sources.store import TableStore

CLAIMS = "delivery_claims"
VERDICTS = "delivery_verdicts"
SCORES = "delivery_scores"
QUARANTINED_LINES = "quarantined_lines"
QUARANTINED_ROWS = "quarantined_rows"

_OUTCOME_COLUMNS = (
    f"file_name string, id bigint, credit_limit double, {LABEL} int, outcome string, "
    "total_risk_score int, default_probability double, risk_label string"
)
_CHECKS = ("schema", "duplicate", "target")


def get_unprocessed_files(store: TableStore, files: DataFrame) -> DataFrame:
    """Return the ``file_name`` values that have no audit verdict yet."""
    names = files.select("file_name")
    return (
        names.join(store.read(VERDICTS), "file_name", "anti")
        if store.has(VERDICTS)
        else names
    )


def _score_accounts(bronze: DataFrame, model: Sequence[Tree]) -> DataFrame:
    return with_probability(with_gold_columns(bronze), model).selectExpr(
        "file_name",
        "id",
        "credit_limit",
        LABEL,
        "total_risk_score",
        "score AS default_probability",
        f"{PREDICTION_RULES.of('score')} AS prediction",
        f"{SERVICE_LABEL_RULES.of('score')} AS risk_label",
    )


def _load_batch(
    store: TableStore, deliveries: Deliveries, model: Sequence[Tree], batch_id: int
) -> None:
    def append(table: str, df: DataFrame) -> DataFrame:
        return store.append_batch(table, df, batch_id)

    claimed_files = deliveries.only(store.read_batch(CLAIMS, batch_id))
    accounts = materialize_as_parquet(claimed_files.accounts())
    audit_results = materialize_as_parquet(
        audit_files(claimed_files.layouts(), accounts)
    )
    failed_checks = concat_matching_names(
        {check: f"{check}_status = 'FAIL'" for check in _CHECKS}
    )
    gate_results = audit_results.selectExpr(
        "file_name", "gate", f"{failed_checks} AS failed_checks"
    )
    gate_lookup = SkewAwareLookup(gate_results, "file_name")

    def filter_by_gate(status: str, df: DataFrame) -> DataFrame:
        return gate_lookup.attach_to(df).filter(f"gate = '{status}'").drop("gate")

    bronze = append(BRONZE, filter_by_gate("PASSED", accounts).drop("failed_checks"))
    run_concurrently(
        store.spark,
        lambda: append(GOLD, daily_gold(append(SILVER, daily_silver(bronze)))),
        partial(append, SCORES, _score_accounts(bronze, model)),
        partial(append, QUARANTINED_ROWS, filter_by_gate("BLOCKED", accounts)),
        partial(
            append,
            QUARANTINED_LINES,
            filter_by_gate("BLOCKED", claimed_files.all_lines()),
        ),
    )
    append(VERDICTS, audit_results)


def ingest_new_files(
    store: TableStore, deliveries: Deliveries, model: Sequence[Tree]
) -> None:
    """Validate new files, load and score those that pass, and quarantine the rest."""
    batch_id = store.last_number(VERDICTS) + 1
    if store.has(CLAIMS, batch_id):
        _load_batch(store, deliveries, model, batch_id)
        batch_id += 1
    new_files = get_unprocessed_files(store, deliveries.headers)
    if not new_files.isEmpty():
        store.append_batch(CLAIMS, new_files.distinct(), batch_id)
        _load_batch(store, deliveries, model, batch_id)


def outcomes(store: TableStore) -> DataFrame:
    """Return every ingested row with its outcome: loaded (with its score) or quarantined."""
    result = store.spark.createDataFrame([], _OUTCOME_COLUMNS)
    for table, outcome in {SCORES: "loaded", QUARANTINED_ROWS: "quarantined"}.items():
        if store.has(table):
            outcome_df = store.read(table).selectExpr("*", f"'{outcome}' AS outcome")
            result = result.unionByName(outcome_df, allowMissingColumns=True).select(
                result.columns
            )
    return result
