"""Population stability index (PSI), a measure of how far a sample has drifted from a baseline.

Bin edges are the distinct deciles of the baseline. Each bin includes its lower edge, and the last
also includes its upper edge. Out-of-range values count only towards the sample size. A baseline
with just two distinct deciles, such as a 0/1 flag, has a single bin and so cannot show drift.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from duecast.functions.expressions import ThresholdRules, array_of
from duecast.functions.rounding import round_aggregate
from duecast.operators.frames import summarise
from duecast.operators.joins import broadcast_if_small
from duecast.operators.quantiles import (
    compute_exact_quantiles,
    compute_approx_quantiles,
)
from duecast.sources.scratch import checkpoint_df

NUM_BINS = 10
SMOOTHING = 0.001

# PSI status thresholds for features and for model scores.
FEATURE_STATUS_BANDS = ThresholdRules("<", {0.10: "STABLE", 0.25: "MONITOR"}, "DRIFT")
SCORE_STATUS_BANDS = ThresholdRules("<", {0.10: "STABLE", 0.25: "MONITOR"}, "ALERT")


class Baseline:
    """The binned distribution of a ``value`` column, one row per group of ``keys``.

    The checkpointed or stored table has ``edges``, ``baseline_records``, ``baseline_mean`` and
    ``baseline_tails``: for each bin, the number of values in it or in a higher bin.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self._join_side = broadcast_if_small(table)

    @classmethod
    def exact(
        cls, values_df: DataFrame, keys: Sequence[str], weight: str = "1L"
    ) -> "Baseline":
        """Build a baseline from exact deciles. Computing them also yields the bin counts."""
        deciles_df = compute_exact_quantiles(values_df, keys, NUM_BINS, weight)
        tail_count_expr = (
            "total - element_at(below, int(array_position(quantiles, edge)))"
        )
        baseline_df = deciles_df.selectExpr(
            *keys,
            "array_distinct(quantiles) AS edges",
            "total AS baseline_records",
            "mean AS baseline_mean",
            f"transform(array_distinct(quantiles), edge -> {tail_count_expr}) AS baseline_tails",
        )
        return cls(checkpoint_df(baseline_df), keys)

    @classmethod
    def approximate(cls, values_df: DataFrame, keys: Sequence[str]) -> "Baseline":
        """Build a baseline from approximate deciles. The min, max and bin counts are exact."""
        deciles_df = compute_approx_quantiles(values_df, keys, NUM_BINS)
        bins = cls(
            checkpoint_df(
                deciles_df.selectExpr(*keys, "array_distinct(quantiles) AS edges")
            ),
            keys,
        )
        baseline_df = bins._attach(bins.tally(values_df)).selectExpr(
            *keys,
            "edges",
            "records AS baseline_records",
            "mean AS baseline_mean",
            "tails AS baseline_tails",
        )
        return cls(checkpoint_df(baseline_df), keys)

    def tally(
        self, values_df: DataFrame, group_by: Sequence[str] = (), weight: str = "1L"
    ) -> DataFrame:
        """Compute reverse cumulative bin counts, grouped by the baseline keys and ``group_by``.

        This is a single aggregation, so ``values_df`` may be a streaming DataFrame.
        """
        joined_df = self._attach(values_df).selectExpr(
            "*", f"IF(value <= element_at(edges, -1), {weight}, 0) AS binned"
        )
        tail_counts_expr = array_of(
            f"sum(IF(value >= get(edges, {i}), binned, 0))" for i in range(NUM_BINS)
        )
        return summarise(
            joined_df,
            [*self.keys, *group_by],
            records=f"sum({weight})",
            mean=f"sum(value * {weight}) / sum({weight})",
            tails=tail_counts_expr,
        )

    def index(self, counts_df: DataFrame) -> DataFrame:
        """Add the baseline columns and ``psi``, rounded to four places, to the result of ``tally``."""

        def build_proportion_expr(tails_column: str, records_column: str) -> str:
            count_expr = f"{tails_column}[bin] - IF(bin + 2 < size(edges), {tails_column}[bin + 1], 0)"
            return f"(({count_expr} + {SMOOTHING}D) / {records_column})"

        actual = build_proportion_expr("tails", "records")
        expected = build_proportion_expr("baseline_tails", "baseline_records")
        term_expr = f"({actual} - {expected}) * ln({actual} / {expected})"
        terms_expr = (
            f"transform(slice(edges, 1, size(edges) - 1), (edge, bin) -> {term_expr})"
        )
        psi_expr = round_aggregate(
            f"aggregate({terms_expr}, 0D, (sum, term) -> sum + term)", 4
        )
        return self._attach(counts_df).selectExpr("*", f"{psi_expr} AS psi")

    def compare(
        self, values_df: DataFrame, group_by: Sequence[str] = (), weight: str = "1L"
    ) -> DataFrame:
        """Return ``records``, ``mean`` and ``psi`` per sample, along with the baseline columns."""
        return self.index(self.tally(values_df, group_by, weight))

    def _attach(self, df: DataFrame) -> DataFrame:
        return df.join(self._join_side, self.keys)
