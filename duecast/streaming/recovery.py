"""A recovery drill: proof, on the storage in use, that a crash loses and repeats no decision."""

import logging
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from duecast.models.trees import Tree
from duecast.operators.frames import summarise
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import create_scratch_folder
from duecast.sources.store import TableStore
from duecast.streaming.applications import (
    MICRO_BATCH_METRICS,
    write_scores,
    score_events,
)

log = logging.getLogger(__name__)


class PlannedCrash(RuntimeError):
    """The failure that the drill provokes."""


class _FaultInjectingStore(TableStore):
    """Fails at the worst moment: a batch's scores are stored, but the stream has not noted it."""

    def append_batch(self, table: str, frame: DataFrame, batch_id: int) -> DataFrame:
        if table == MICRO_BATCH_METRICS:
            raise PlannedCrash("the recovery drill stops the stream here on purpose")
        return super().append_batch(table, frame, batch_id)


def reconcile(scores: DataFrame) -> DataFrame:
    """Per branch, the stored rows beside their distinct events; they differ if any was doubled."""
    return summarise(
        scores,
        ["branch_id"],
        records="count(*)",
        distinct_events="count(DISTINCT event_id)",
        distinct_applications="count(DISTINCT application_id)",
        high_risk_count="count_if(risk_label = 'HIGH')",
        avg_probability="avg(default_probability)",
    )


def run_recovery_drill(
    before: DataFrame, after: DataFrame, model: Sequence[Tree]
) -> DataFrame:
    """Score two deliveries of events with a crash between them, and reconcile what was stored.

    The stream crashes on the first delivery, is restarted once the second has arrived, and is
    started a third time with nothing new. The drill works in a scratch folder of its own.
    """
    spark = before.sparkSession
    inbox = Inputs(spark, create_scratch_folder(spark))
    store = TableStore(spark)

    def deliver(events: DataFrame) -> None:
        events.write.mode("append").parquet(
            f"{inbox.folder}/application_events.parquet"
        )

    deliver(before)
    scored = score_events(inbox.event_stream(), model)
    try:
        write_scores(scored, _FaultInjectingStore(spark, store.root.path))
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
        log.info("the stream crashed as planned")
    deliver(after)
    write_scores(scored, store)
    return reconcile(write_scores(scored, store))
