"""Streams give the same result however they are cut, stopped and restarted."""

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from duecast.models.storage import serving_model
from duecast.plans import streams
from duecast.schema import MONTHLY_FIELDS
from duecast.sources.inputs import Inputs
from duecast.sources.store import TableStore
from duecast.streaming import applications, intake
from duecast.streaming.recovery import run_recovery_drill
from tests.support import assert_same_rows, write_input_file, run_in_duckdb, read_table

EVENT_JOBS = [job for job in streams.JOBS if job is not streams.gated_delivery_run]


@pytest.mark.parametrize("job", EVENT_JOBS)
def test_a_crash_between_deliveries_changes_nothing(
    spark, odd_tables, tmp_path, monkeypatch, job
):
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    for name in ("model_nodes", "bronze_accounts"):
        write_input_file(source, name, read_table(odd_tables, name))

    def deliver_third(third: int) -> None:
        for name in ("application_events", "scoring_requests"):
            table = read_table(odd_tables, name)
            write_input_file(
                source, name, table.take(list(range(third, len(table), 3)))
            )

    publish = TableStore._publish

    def publish_and_crash(store, folder) -> None:
        publish(store, folder)
        raise OSError("a crash made up for the test")

    deliver_third(0)
    job(spark, str(source), output)
    deliver_third(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(TableStore, "_publish", publish_and_crash)
        job(spark, str(source), output)
    deliver_third(2)
    assert_same_rows(
        job(spark, str(source), output), run_in_duckdb(odd_tables, job.__name__)
    )


def test_batches_are_cut_again_from_the_first_late_event(spark, small_tables, tmp_path):
    events = read_table(small_tables, "application_events").sort_by("event_id")
    source = write_input_file(
        tmp_path / "source", "model_nodes", read_table(small_tables, "model_nodes")
    )
    for delivery in (events[:250], events[251:730], events[250:251], events[:0]):
        write_input_file(tmp_path / "source", "application_events", delivery)
        found = streams.stream_batch_metrics(spark, source, str(tmp_path / "output"))
        assert_same_rows(found, run_in_duckdb(source, "stream_batch_metrics"))


@pytest.mark.parametrize("job", EVENT_JOBS)
def test_a_stream_may_start_before_its_first_delivery(
    spark, small_tables, tmp_path, job
):
    for name in ("model_nodes", "bronze_accounts"):
        write_input_file(tmp_path, name, read_table(small_tables, name))
    for name in ("application_events", "scoring_requests"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == (job is streams.stream_summary)


def test_each_micro_batch_gets_a_row_of_metrics(spark, odd_tables, tmp_path):
    inputs = Inputs(spark, odd_tables, files_per_batch=1)
    store = TableStore(spark, str(tmp_path))
    scored = applications.score_events(inputs.event_stream(), serving_model(inputs))
    scores = applications.write_scores(scored, store)
    metrics = store.read(applications.MICRO_BATCH_METRICS).toPandas()
    assert sorted(metrics.batch_id) == [0, 1, 2]
    assert metrics.records.sum() == scores.count() == inputs.events().count()
    assert metrics.high_risk_count.sum() == scores.where("risk_label = 'HIGH'").count()


@pytest.mark.parametrize("ids", [range(2**40, 2**40 + 10), range(0, 10 << 36, 1 << 36)])
def test_ten_events_write_ten_decisions(spark, small_tables, tmp_path, ids):
    events = read_table(small_tables, "application_events")
    output = tmp_path / "output"
    source = write_input_file(
        tmp_path / "source", "model_nodes", read_table(small_tables, "model_nodes")
    )
    for delivery in (
        events,
        events[:10].set_column(1, "application_id", pa.array(ids)),
    ):
        earlier = set(output.rglob("*.parquet"))
        write_input_file(tmp_path / "source", "application_events", delivery)
        streams.stream_latest_decision(spark, source, str(output))
    assert (
        spark.read.parquet(*map(str, set(output.rglob("*.parquet")) - earlier)).count()
        == 10
    )


def test_compacting_the_decisions_changes_none(spark, odd_tables, tmp_path):
    inputs = Inputs(spark, odd_tables, files_per_batch=1)
    store = TableStore(spark, str(tmp_path))
    scored = applications.score_events(inputs.event_stream(), serving_model(inputs))
    decisions = applications.upsert_decisions(scored, store, compact_every=2)
    assert_same_rows(decisions, run_in_duckdb(odd_tables, "stream_latest_decision"))
    assert len(store.superseded(applications.DECISIONS)) == 2


def test_valid_events_are_completed_and_invalid_ones_left_as_they_came(
    spark, odd_tables, tmp_path
):
    streams.stream_validation(spark, odd_tables, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    events = Inputs(spark, odd_tables).events()
    valid = store.read(intake.VALID_APPLICATIONS)
    quarantined = store.read(intake.QUARANTINE)
    completed = events.join(quarantined, "event_id", "anti").fillna(
        0, list(MONTHLY_FIELDS)
    )
    assert_same_rows(valid.select(events.columns), completed)
    assert_same_rows(
        quarantined.select(events.columns), events.join(valid, "event_id", "anti")
    )


def test_refused_messages_become_dead_letters(spark, odd_tables, tmp_path):
    verdicts = streams.stream_score_requests(spark, odd_tables, str(tmp_path))
    refused = verdicts.where("status <> 'accepted'").select("request_id", "status")
    expected = refused.join(Inputs(spark, odd_tables).requests(), "request_id")
    letters = TableStore(spark, str(tmp_path)).read(intake.DEAD_LETTERS)
    assert_same_rows(letters.select(expected.columns), expected)


def test_the_recovery_drill_finds_every_event_once(spark, odd_tables):
    inputs = Inputs(spark, odd_tables)
    before, after = (
        inputs.events().where(f"age < 35 IS {held}") for held in ("TRUE", "NOT TRUE")
    )
    found = run_recovery_drill(before, after, serving_model(inputs))
    assert_same_rows(found, run_in_duckdb(odd_tables, "branch_reconciliation"))
