"""Streaming scoring of credit applications, with aggregate metrics and current decisions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from duecast.functions.labels import (
    APPROVED_CONDITION,
    PREDICTION_RULES,
    STREAM_LABEL_RULES,
)
from duecast.functions.rounding import percent, round_aggregate
from duecast.layers.features import with_gold_columns
from duecast.models.scoring import with_probability
from duecast.models.trees import Tree
from duecast.operators.frames import extend, summarise
from duecast.operators.ranking import range_slices, with_positions
from duecast.sources.store import TableStore
from duecast.streaming.sinks import KeyedTable, run_available_now

SCORED = "streaming_scored_applications"
MICRO_BATCH_METRICS = "streaming_micro_batch_metrics"
BATCH_METRICS = "streaming_batch_metrics"
TOTALS = "streaming_totals"
DECISIONS = "streaming_decisions"

BATCH_SIZE = 100
WINDOW_DURATION = "200 seconds"

_RISK_LABEL_COUNTS = {
    label: f"count_if(risk_label = '{label}')" for label in ("HIGH", "MEDIUM", "LOW")
}
_EVENT_RANGE_AGGS = {
    "records": "count(*)",
    "first_event_id": "min(event_id)",
    "last_event_id": "max(event_id)",
}
_RISK_AGGS = {
    "avg_probability": round_aggregate("avg(default_probability)", 4),
    "high_risk_count": _RISK_LABEL_COUNTS["HIGH"],
    "low_risk_count": _RISK_LABEL_COUNTS["LOW"],
    "approval_rate": percent(f"count_if({APPROVED_CONDITION})", "count(*)", 1),
}
_DECISION_COLUMNS = ("branch_id", "credit_limit", "default_probability", "risk_label")


def score_events(events: DataFrame, model: Sequence[Tree]) -> DataFrame:
    """Score each event in a batch or streaming DataFrame."""
    return with_probability(with_gold_columns(events), model).selectExpr(
        "event_id",
        "application_id",
        "applied_at",
        "branch_id",
        "credit_limit",
        "age",
        "total_risk_score",
        "score AS default_probability",
        f"{PREDICTION_RULES.of('score')} AS prediction",
        f"{STREAM_LABEL_RULES.of('score')} AS risk_label",
    )


def write_scores(scored: DataFrame, store: TableStore) -> DataFrame:
    """Write scored events and per-micro-batch metrics exactly once, and return all scores."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = store.append_batch(SCORED, batch_df, batch_id)
        metrics = summarise(
            stored_df,
            [],
            batch_id=f"bigint({batch_id})",
            **_EVENT_RANGE_AGGS,
            **_RISK_AGGS,
        )
        store.append_batch(MICRO_BATCH_METRICS, metrics, batch_id)

    store.declare(SCORED, scored.schema)
    run_available_now(scored, store, SCORED, write_batch)
    return store.read(SCORED)


def compute_batch_metrics(scores: DataFrame, first_batch_id: int = 1) -> DataFrame:
    """Compute risk and approval metrics per full batch of 100 scores, ordered by event ID."""
    projected = scores.select("event_id", "default_probability", "risk_label")
    ranked = with_positions(range_slices(projected, ["event_id"]), [], ["event_id"])
    batched = extend(
        ranked, batch_id=f"rows_before DIV {BATCH_SIZE} + {first_batch_id}"
    )
    return summarise(batched, ["batch_id"], **_EVENT_RANGE_AGGS, **_RISK_AGGS).filter(
        f"records = {BATCH_SIZE}"
    )


def _recompute_batch_metrics(store: TableStore, scores: DataFrame) -> DataFrame:
    """Reuse stored batches that end before the lowest new event ID and recompute the rest."""
    batches = store.read(BATCH_METRICS)
    (last_processed_id,) = batches.selectExpr("coalesce(max(cut_after), -1)").first()
    new_micro_batches = store.read(MICRO_BATCH_METRICS).filter(
        f"batch_id > {last_processed_id}"
    )
    (min_event_id,) = new_micro_batches.selectExpr("min(first_event_id)").first()
    unchanged = (
        batches
        if min_event_id is None
        else batches.filter(f"last_event_id < {min_event_id}")
    )
    last_batch = unchanged.orderBy("batch_id", ascending=False).first()
    if last_batch is None:
        return compute_batch_metrics(scores)
    recomputed = compute_batch_metrics(
        scores.filter(f"event_id > {last_batch.last_event_id}"), last_batch.batch_id + 1
    )
    return unchanged.drop("cut_after").unionByName(recomputed)


def update_batch_metrics(scored: DataFrame, store: TableStore) -> DataFrame:
    """Write new scores, then refresh the batch metrics table.

    A late event shifts all subsequent batch boundaries, so batches are computed from the stored
    scores rather than from micro-batches. ``cut_after`` records the last micro-batch included.
    """
    scores = write_scores(scored, store)
    if not store.has(MICRO_BATCH_METRICS):
        return compute_batch_metrics(scores)
    metrics = (
        _recompute_batch_metrics(store, scores)
        if store.has(BATCH_METRICS)
        else compute_batch_metrics(scores)
    )
    (latest_batch_id,) = (
        store.read(MICRO_BATCH_METRICS).selectExpr("max(batch_id)").first()
    )
    return store.replace(
        BATCH_METRICS, extend(metrics, cut_after=str(latest_batch_id))
    ).drop("cut_after")


def _compute_totals(scored: DataFrame) -> DataFrame:
    return summarise(
        scored,
        [],
        total_applications="count(*)",
        total_batches=f"count(*) DIV {BATCH_SIZE}",
        avg_probability=_RISK_AGGS["avg_probability"],
        approval_rate=_RISK_AGGS["approval_rate"],
        **{
            f"{label.lower()}_risk_count": count_expr
            for label, count_expr in _RISK_LABEL_COUNTS.items()
        },
    )


def update_running_totals(scored: DataFrame, store: TableStore) -> DataFrame:
    """Update the single-row table of running totals on every micro-batch."""
    run_available_now(
        _compute_totals(scored),
        store,
        TOTALS,
        lambda df, _: store.replace(TOTALS, df),
        "complete",
    )
    if not store.has(TOTALS):
        return _compute_totals(store.spark.createDataFrame([], scored.schema))
    return store.read(TOTALS)


_WINDOW_METRICS = KeyedTable(
    "streaming_window_metrics",
    ["window_start"],
    shard="unix_date(date(window_start)) DIV 32",
)


def update_window_metrics(scored: DataFrame, store: TableStore) -> DataFrame:
    """Upsert risk and approval metrics per 200-second tumbling window on ``applied_at``."""
    windowed = extend(
        scored.filter("applied_at IS NOT NULL"),
        period=f"window(applied_at, '{WINDOW_DURATION}')",
    )
    aggregated = summarise(windowed, ["period"], records="count(*)", **_RISK_AGGS)
    metrics = aggregated.selectExpr(
        "period.start AS window_start", "records", *_RISK_AGGS
    )
    store.declare(_WINDOW_METRICS.name, metrics.schema)
    run_available_now(
        metrics,
        store,
        _WINDOW_METRICS.name,
        partial(_WINDOW_METRICS.upsert, store),
        "update",
    )
    return store.read(_WINDOW_METRICS.name)


def get_latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each application, with ``events_seen`` summed.

    Structs compare field by field with nulls first, so ``max`` orders by timestamp, then event ID.
    """
    latest = summarise(
        decisions,
        ["application_id"],
        latest=f"max(struct(applied_at, event_id, {', '.join(_DECISION_COLUMNS)}))",
        events_seen="sum(events_seen)",
    )
    return latest.selectExpr(
        "application_id",
        *(
            f"latest.{column}"
            for column in ("event_id", "applied_at", *_DECISION_COLUMNS)
        ),
        f"latest.{APPROVED_CONDITION} AS approved",
        "events_seen",
    )


def read_current_decisions(store: TableStore) -> DataFrame:
    """Merge the stored decisions and their appended changes into one row per application."""
    return get_latest_decisions(store.read(DECISIONS))


def upsert_decisions(
    scored: DataFrame, store: TableStore, compact_every: int = 100
) -> DataFrame:
    """Upsert the latest decision per application, using the stored table as the only state.

    Each micro-batch appends one row per application in it, regardless of how the IDs are
    distributed, and ``read_current_decisions`` merges on read. The table is compacted every
    ``compact_every`` batches.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append_batch(DECISIONS, get_latest_decisions(batch_df), batch_id)
        if (batch_id + 1) % compact_every == 0:
            store.compact(DECISIONS, read_current_decisions(store))

    decisions = extend(scored, events_seen="1L")
    store.declare(DECISIONS, get_latest_decisions(decisions).schema)
    run_available_now(decisions, store, DECISIONS, write_batch)
    return read_current_decisions(store)
