"""Streaming validation of typed application events, and validation and scoring of JSON requests."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from duecast.models.serving import answer_requests
from duecast.models.trees import Tree
from duecast.operators import validation
from duecast.operators.frames import ensure_parallelism, summarise
from duecast.schema import MONTHLY_FIELDS
from duecast.session import run_concurrently
from duecast.sources.store import TableStore
from duecast.streaming.sinks import run_available_now

VALID_APPLICATIONS = "streaming_valid_applications"
QUARANTINE = "streaming_quarantine"
VERDICTS = "streaming_request_verdicts"
RESPONSES = "streaming_request_answers"
DEAD_LETTERS = "streaming_dead_letters"


def _fan_out_to_tables(
    stream: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    transform: Callable[[DataFrame], DataFrame],
    route_to_tables: Callable[[DataFrame], dict[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Transform each micro-batch once, append it to multiple tables and return those tables."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        transformed = transform(ensure_parallelism(batch_df)).persist()
        try:
            append_tasks = (
                partial(store.append_batch, table, df, batch_id)
                for table, df in route_to_tables(transformed).items()
            )
            run_concurrently(batch_df.sparkSession, *append_tasks)
        finally:
            transformed.unpersist()

    output_streams = route_to_tables(transform(stream))
    for table, df in output_streams.items():
        store.declare(table, df.schema)
    run_available_now(stream, store, checkpoint_name, write_batch)
    return {table: store.read(table) for table in output_streams}


def validate_application_events(events: DataFrame, store: TableStore) -> DataFrame:
    """Store valid events with null monthly fields set to 0, and quarantine invalid ones unchanged.

    Returns the validation result for every event in both tables.
    """

    def route_to_tables(validated: DataFrame) -> dict[str, DataFrame]:
        return {
            VALID_APPLICATIONS: validated.filter("is_valid").fillna(
                0, list(MONTHLY_FIELDS)
            ),
            QUARANTINE: validated.filter("NOT is_valid"),
        }

    tables = _fan_out_to_tables(
        events,
        store,
        VALID_APPLICATIONS,
        validation.validate_applications,
        route_to_tables,
    )
    result_columns = [
        "event_id",
        "application_id",
        "is_valid",
        "invalid_fields",
        "defaulted_fields",
    ]
    return (
        tables[VALID_APPLICATIONS]
        .unionByName(tables[QUARANTINE])
        .select(result_columns)
    )


def process_request_messages(
    messages: DataFrame, model: Sequence[Tree], store: TableStore
) -> DataFrame:
    """Store a response per accepted application and send rejected messages to a dead-letter table.

    Returns one row per message with its status, scored application count and risk metrics.
    """

    def route_to_tables(validated: DataFrame) -> dict[str, DataFrame]:
        return {
            VERDICTS: validated.select("request_id", "received_at", "status"),
            RESPONSES: answer_requests(validated, model).filter("position IS NOT NULL"),
            DEAD_LETTERS: validation.get_rejected_requests(validated),
        }

    tables = _fan_out_to_tables(
        messages, store, RESPONSES, validation.validate_requests, route_to_tables
    )
    risk_metrics = summarise(
        tables[RESPONSES],
        ["request_id"],
        scored="count(*)",
        high_risk_count="count_if(risk_label = 'HIGH')",
        max_probability="max(default_probability)",
    )
    summaries = tables[VERDICTS].join(risk_metrics, "request_id", "left")
    return summaries.fillna(0, ["scored", "high_risk_count"])
