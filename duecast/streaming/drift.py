"""Daily feature drift monitoring for the application stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duecast.layers.features import unpivot_features, with_gold_columns
from duecast.operators.frames import extend
from duecast.operators.monitoring import FEATURE_NAME_EXPR, build_feature_baseline
from duecast.operators.psi import FEATURE_STATUS_BANDS, Baseline
from duecast.sources.store import TableStore
from duecast.streaming.sinks import KeyedTable, run_available_now

BASELINE = "streaming_drift_baseline"
_DAILY_DRIFT = KeyedTable(
    "streaming_daily_drift", ["applied_day", "feature"], shard="year(applied_day)"
)


def get_or_create_baseline(
    store: TableStore, load_training_data: Callable[[], DataFrame]
) -> Baseline:
    """Load the baseline, building it only once because the running counts depend on its bins."""
    if not store.has(BASELINE):
        store.replace(BASELINE, build_feature_baseline(load_training_data()).table)
    return Baseline(store.read(BASELINE), ["column_no"])


def update_daily_drift(
    events: DataFrame, baseline: Baseline, store: TableStore
) -> DataFrame:
    """Upsert the PSI per application date and feature. The state holds ten bin counts per key."""

    def compute_drift(bin_counts: DataFrame) -> DataFrame:
        return baseline.index(bin_counts).selectExpr(
            "applied_day",
            FEATURE_NAME_EXPR,
            "records",
            "psi",
            f"{FEATURE_STATUS_BANDS.of('psi')} AS status",
        )

    def write_batch(bin_counts: DataFrame, batch_id: int) -> None:
        _DAILY_DRIFT.upsert(store, compute_drift(bin_counts), batch_id)

    gold = with_gold_columns(events.filter("applied_at IS NOT NULL"))
    feature_values = unpivot_features(
        extend(gold, applied_day="date(applied_at)"), "applied_day"
    )
    running_counts = baseline.tally(feature_values, ["applied_day"])
    store.declare(_DAILY_DRIFT.name, compute_drift(running_counts).schema)
    run_available_now(running_counts, store, _DAILY_DRIFT.name, write_batch, "update")
    return store.read(_DAILY_DRIFT.name)
