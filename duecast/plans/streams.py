"""Incremental streaming jobs. Rerunning with the same ``output`` processes only new data."""

from pyspark.sql import DataFrame, SparkSession

from duecast.models.storage import serving_model
from duecast.plans.drift import split_gold
from duecast.sources.deliveries import Deliveries, list_csv_files, create_file_names_df
from duecast.sources.inputs import Inputs
from duecast.sources.scratch import checkpoint_df
from duecast.sources.store import TableStore
from duecast.streaming import admission, applications, drift, intake
from duecast.streaming.sinks import run_available_now


def _score_event_stream(
    spark: SparkSession, source: str, model: str | None
) -> DataFrame:
    inputs = Inputs(spark, source)
    return applications.score_events(
        inputs.event_stream(), serving_model(inputs, model)
    )


def stream_score_applications(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score incoming applications and write the decisions, with metrics per micro-batch."""
    scores_df = applications.write_scores(
        _score_event_stream(spark, source, model), TableStore(spark, output)
    )
    return scores_df.drop("branch_id")


def stream_batch_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute risk and approval rate for each consecutive batch of 100 scored applications."""
    return applications.update_batch_metrics(
        _score_event_stream(spark, source, model), TableStore(spark, output)
    )


def stream_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Update the stream's running totals: volume, mean risk, approval rate and label counts."""
    return applications.update_running_totals(
        _score_event_stream(spark, source, model), TableStore(spark, output)
    )


def stream_window_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Compute risk and approval rate per 200-second event-time window, including late events."""
    scored_df = _score_event_stream(spark, source, model)
    return applications.update_window_metrics(scored_df, TableStore(spark, output))


def stream_latest_decision(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Upsert the latest decision for each application, handling out-of-order updates."""
    return applications.upsert_decisions(
        _score_event_stream(spark, source, model), TableStore(spark, output)
    )


def stream_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Output valid streamed applications and quarantine invalid ones with their rejection reasons."""
    events_df = Inputs(spark, source).event_stream()
    return intake.validate_application_events(events_df, TableStore(spark, output))


def stream_score_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Parse, validate and score streamed JSON requests, quarantining rejected ones."""
    inputs = Inputs(spark, source)
    trees = serving_model(inputs, model)
    return intake.process_request_messages(
        inputs.request_stream(), trees, TableStore(spark, output)
    )


def stream_daily_drift(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each feature's drift from the training baseline by application date."""
    inputs = Inputs(spark, source)
    store = TableStore(spark, output)
    baseline = drift.get_or_create_baseline(store, lambda: split_gold(inputs)[0])
    return drift.update_daily_drift(inputs.event_stream(), baseline, store)


def gated_delivery_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Ingest new CSV files that pass the quality gate into bronze, silver, gold and scores.

    ``source`` contains either the ``csv_lines`` table or the raw CSV files. Rejected files are
    quarantined, and previously processed file names are skipped. Returns every row ingested so far
    with its outcome.
    """
    inputs = Inputs(spark, source)
    store = TableStore(spark, output)
    trees = serving_model(inputs, model)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = checkpoint_df(
            batch_df.dropDuplicates(["file_name", "line_no"])
        )
        admission.ingest_new_files(store, Deliveries.from_lines(deduplicated_df), trees)

    if inputs.has("csv_lines"):
        run_available_now(
            inputs.csv_line_stream(), store, admission.VERDICTS, ingest_batch
        )
    else:
        files_df = create_file_names_df(spark, list_csv_files(spark, inputs.folder))
        if new_files := [
            name
            for (name,) in admission.get_unprocessed_files(store, files_df).collect()
        ]:
            admission.ingest_new_files(
                store, Deliveries.from_folder(spark, inputs.folder, new_files), trees
            )
    return admission.outcomes(store)


JOBS = (
    stream_score_applications,
    stream_batch_metrics,
    stream_summary,
    stream_window_metrics,
    stream_latest_decision,
    stream_validation,
    stream_score_requests,
    stream_daily_drift,
    gated_delivery_run,
)
