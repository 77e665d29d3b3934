"""Mix data sources into a curriculum whose weights change during training.

Integrating a source's weight schedule gives its cumulative demand: the number of its words consumed
by each point in training. Each source's documents are ordered by a seeded hash, and that order
repeats every epoch. Inverting the cumulative demand at a document's offset within its source gives
its position in the training stream. A range sort by position then produces the stream.

Offsets are computed per hash slice, so no task holds an entire source. Only one row per source is
collected to the driver.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    expr,
    floor,
    get,
    greatest,
    lit,
    regexp_count,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from duecast.functions.expressions import preceding_sum
from duecast.llm.columns import let, pack_row, unpack_row
from duecast.sources.scratch import materialize_as_parquet

# Maps a source's rank and name to its weights at evenly spaced points from the start of training
# to the end. Weights are linearly interpolated; a single weight is held constant.
Schedule = Callable[[int, str | None], Sequence[float]]

MAX_SOURCES = 200_000
_SLICES_PER_PARTITION = 8


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate a budget by weight, redistributing the excess until no allocation is over its cap."""
    targets = np.zeros(len(weights))
    has_capacity = weights > 0
    while has_capacity.any():
        remaining = budget - targets[~has_capacity].sum()
        targets[has_capacity] = (
            remaining * weights[has_capacity] / weights[has_capacity].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        has_capacity &= ~over_cap
    return targets


def _cumulative_integral(rates: np.ndarray) -> np.ndarray:
    """Compute the cumulative trapezoidal integral of each row, with unit spacing."""
    return np.cumulative_sum(
        (rates[:, 1:] + rates[:, :-1]) / 2, axis=1, include_initial=True
    )


def _evaluate_schedule(
    schedule: Schedule, source_names: Sequence[str | None]
) -> np.ndarray:
    rows = [
        np.asarray(schedule(rank, name), float)
        for rank, name in enumerate(source_names)
    ]
    num_points = max([2, *map(len, rows)])
    weights = np.array([np.broadcast_to(row, num_points) for row in rows]).reshape(
        -1, num_points
    )
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    return weights


def _stream_position(offset: Column, combined_rates: np.ndarray) -> Column:
    """Convert a word ``offset`` within one source to a word position in the mixed stream."""
    total_rates = lit(combined_rates.tolist())
    total_demand = lit(_cumulative_integral(combined_rates[None])[0].tolist())

    def get_rate_and_slope(
        rates: Column | str, segment: Column
    ) -> tuple[Column, Column]:
        return get(rates, segment), get(rates, segment + 1) - get(rates, segment)

    def interpolate(segment: Column) -> Column:
        rate, slope = get_rate_and_slope("rates", segment)
        residual = offset - get("demand", segment)
        # Solve rate * t + slope * t**2 / 2 = residual, in a form that is also valid for zero slope.
        sqrt_discriminant = sqrt(greatest(rate * rate + 2 * slope * residual, lit(0.0)))
        elapsed = zeroifnull(try_divide(2 * residual, rate + sqrt_discriminant))
        total_rate, total_slope = get_rate_and_slope(total_rates, segment)
        segment_demand = let(elapsed, lambda t: (total_rate + total_slope * t / 2) * t)
        return get(total_demand, segment) + segment_demand

    return floor(
        let(
            F.size(F.filter("demand", lambda demand: demand <= offset)) - 1, interpolate
        )
    )


def plan_curriculum(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``positions`` in the training stream, one for each time it is sampled.

    ``docs`` needs ``doc_id``, ``source`` and, unless ``size`` is given, ``text`` for word counts.
    Up to ``MAX_SOURCES`` sources are supported, ranked by code point with nulls last. A total of
    ``budget`` times the corpus size is allocated by mean weight, with each source capped at
    ``max_epochs`` times its own size. Also adds ``size``, ``source_size`` and the source's
    ``target``. Existing columns with these four names are overwritten.

    A document is included in full if its midpoint falls within the target, so each source is within
    half a document of its target. All rows are preserved and scheduled independently, including
    duplicates. A null or negative size counts as 0, and such documents are never sampled. The plan
    is deterministic.
    """
    spark = docs.sparkSession
    num_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    sliced_docs = (
        pack_row(
            docs, source=struct(col("source").cast("string").alias("name")), size=size
        )
        .withColumn(
            "draw", shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "size"), 1)
        )
        .withColumn("slice", expr(f"draw DIV {2**63 // num_slices}"))
    )
    slice_sizes = materialize_as_parquet(
        sliced_docs.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    )

    sources = slice_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = (
        sources.orderBy(asc_nulls_last("source.name")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    weights = _evaluate_schedule(
        schedule, [source["name"] for source in sources["source"].to_pylist()]
    )
    sizes = sources["source_size"].to_numpy()
    weight_integrals = _cumulative_integral(weights)[:, -1]
    targets = allocate_capped_budget(
        weight_integrals, max_epochs * sizes, budget * sizes.sum()
    )
    rates = (
        weights
        * (targets / np.where(weight_integrals > 0, weight_integrals, 1))[:, None]
    )
    demands = (
        sources.append_column("target", pa.array(targets))
        .append_column("rates", pa.array(rates.tolist(), pa.list_(pa.float64())))
        .append_column(
            "demand",
            pa.array(_cumulative_integral(rates).tolist(), pa.list_(pa.float64())),
        )
    )

    slice_starts = slice_sizes.selectExpr(
        "source",
        "slice",
        f"{preceding_sum('words', ['source'], ['slice'])} AS slice_start",
    )
    offset_in_slice = preceding_sum(
        "size", ["source", "slice"], ["draw", "row.doc_id", "size"]
    )
    docs_with_offsets = (
        sliced_docs.join(slice_starts, ["source", "slice"])
        .withColumn("middle", expr(f"slice_start + {offset_in_slice} + size / 2"))
        .join(broadcast(spark.createDataFrame(demands)), "source")
    )
    epochs = f"sequence(0, {max(0, math.ceil(max_epochs) - 1)})"
    offsets = f"transform({epochs}, epoch -> epoch * source_size + middle)"
    sampled = expr(
        f"filter({offsets}, due -> size > 0 AND due < element_at(demand, -1))"
    )
    positions = transform(
        sampled, lambda offset: _stream_position(offset, rates.sum(axis=0))
    )
    plan = docs_with_offsets.withColumn("positions", positions)
    return unpack_row(plan, "size", "source_size", "target", "positions")


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per document occurrence, range-sorted by ``position``.

    Adds a zero-based ``epoch`` and ``position``, overwriting existing columns with those names.
    Ties are broken by ascending ``doc_id``, then epoch.
    """
    exploded = pack_row(plan).selectExpr(
        "row", "posexplode(row.positions) AS (epoch, position)"
    )
    stream = unpack_row(exploded, "epoch", "position").drop("positions")
    return stream.orderBy("position", "doc_id", "epoch")
