"""The daily job: ingestion, layer builds, training, quality checks, monitoring and scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duecast import schema
from duecast.layers.bronze import daily_bronze
from duecast.models.dataset import Dataset
from duecast.models.families import Boosted
from duecast.operators.frames import create_literal_table
from duecast.operators.quality import (
    NON_EMPTY_ROW_COUNT_RANGE,
    RowCountRange,
    evaluate_quality_gate,
    quality_log,
)
from duecast.plans import drift, ingest, layers, monitoring, quality, training
from duecast.plans.reporting import log
from duecast.session import run_concurrently
from duecast.sources.inputs import Inputs
from duecast.sources.store import TableStore
from duecast.streaming import applications


class TaskFailedError(RuntimeError):
    """A task of the daily job exhausted its retries; downstream tasks were not run."""


@dataclass(frozen=True)
class Task:
    """A step of the daily job, with its output tables and retry limit."""

    name: str
    tables: tuple[str, ...]
    retries: int

    def run[T](self, func: Callable[[], T]) -> T:
        """Call ``func`` with retries. Tables are published atomically, so failures need no rollback."""
        for retries_left in range(self.retries, -1, -1):
            try:
                return func()
            except Exception as error:
                if not retries_left:
                    raise TaskFailedError(
                        f"task {self.name} failed: {error}"
                    ) from error
                log.warning("task %s failed and is tried again: %s", self.name, error)


INGEST_TASK = Task("ingest", (schema.BRONZE,), retries=2)
SILVER_TASK = Task("silver", (schema.SILVER,), retries=2)
GOLD_TASK = Task("gold", (schema.GOLD,), retries=2)
BASELINE_TASK = Task("baseline", (training.BASELINE_PREDICTIONS,), retries=1)
ADVANCED_TASK = Task("advanced", (training.BOOSTED_PREDICTIONS,), retries=1)
QUALITY_TASK = Task("quality", (quality.QUALITY_LOG,), retries=1)
MONITORING_TASK = Task(
    "monitoring", (monitoring.PERFORMANCE_LOG, drift.FEATURE_DRIFT_LOG), retries=1
)
STREAMING_TASK = Task(
    "streaming", (applications.SCORED, applications.BATCH_METRICS), retries=1
)

PRE_GATE_TASKS = (
    INGEST_TASK,
    SILVER_TASK,
    GOLD_TASK,
    BASELINE_TASK,
    ADVANCED_TASK,
    QUALITY_TASK,
)
POST_GATE_TASKS = (MONITORING_TASK, STREAMING_TASK)


def _build_gold(store: TableStore, silver: DataFrame) -> tuple[DataFrame, Dataset]:
    gold_df = layers.write_gold(store, silver)
    return gold_df, Dataset.from_gold(gold_df)


def _train_advanced(store: TableStore, dataset: Dataset) -> Boosted:
    model = Boosted.fit(dataset)
    training.explain_test_rows(store, dataset, model)
    return model


def _run_quality_gate(store: TableStore, quality_log_df: DataFrame) -> bool:
    return (
        evaluate_quality_gate(quality.write_quality_log(store, quality_log_df))
        .first()
        .gate
        == "PASSED"
    )


def _score_applications(store: TableStore, inputs: Inputs, model: Boosted) -> None:
    scored_df = applications.score_events(inputs.event_stream(), model.trees)
    applications.update_batch_metrics(scored_df, store)


def daily_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: RowCountRange = NON_EMPTY_ROW_COUNT_RANGE,
) -> DataFrame:
    """Run the daily job and return the status and row count of each of its ten tables.

    Monitoring and stream scoring run only if the quality gate passes. A task that exhausts its
    retries raises ``TaskFailedError``. After a blocked or failed run, rerun with the same ``output``.
    """
    inputs = Inputs(spark, source)
    store = TableStore(spark, output)
    bronze_df = INGEST_TASK.run(
        lambda: ingest.write_bronze(store, daily_bronze(inputs.uploads()))
    )
    silver_df = SILVER_TASK.run(lambda: layers.write_silver(store, bronze_df))
    gold_df, dataset = GOLD_TASK.run(lambda: _build_gold(store, silver_df))
    _, model = run_concurrently(
        spark,
        partial(BASELINE_TASK.run, lambda: training.train_baselines(store, dataset)),
        partial(ADVANCED_TASK.run, lambda: _train_advanced(store, dataset)),
    )
    gate_passed = QUALITY_TASK.run(
        lambda: _run_quality_gate(
            store, quality_log(bronze_df, silver_df, gold_df, window)
        )
    )
    if gate_passed:
        run_concurrently(
            spark,
            partial(
                MONITORING_TASK.run,
                lambda: monitoring.monitor_model(store, dataset, model),
            ),
            partial(
                STREAMING_TASK.run, lambda: _score_applications(store, inputs, model)
            ),
        )

    completed_tasks = PRE_GATE_TASKS + (POST_GATE_TASKS if gate_passed else ())
    written_tables = [table for task in completed_tasks for table in task.tables]
    row_counts = dict(
        zip(
            written_tables,
            run_concurrently(
                spark, *(store.read(table).count for table in written_tables)
            ),
        )
    )
    summary_rows = (
        (
            table,
            task.name,
            "DONE" if task in completed_tasks else "BLOCKED",
            row_counts.get(table),
        )
        for task in PRE_GATE_TASKS + POST_GATE_TASKS
        for table in task.tables
    )
    log.info(
        "the daily job %s",
        "succeeded" if gate_passed else "was stopped by the quality gate",
    )
    summary_df = create_literal_table(
        spark, summary_rows, "table_name", "task", "status", "row_count"
    )
    return summary_df.withColumn("row_count", summary_df.row_count.cast("bigint"))


JOBS = (daily_run,)
