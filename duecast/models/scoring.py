"""Score and explain gold rows with a tree model, in batch or streaming queries.

Features are derived in the JVM, and only they are sent to the Python workers, as Arrow batches.
No shuffle is needed: the model is serialized with the tasks, and its size is checked at load time.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from duecast.functions.expressions import array_of, literal, struct_of
from duecast.layers.features import MODEL_INPUTS
from duecast.models import shapley, trees
from duecast.models.trees import Tree
from duecast.operators.frames import column_name, extend, summarise
from duecast.schema import FEATURES

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(trees)
cloudpickle.register_pickle_by_value(shapley)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROBABILITY_EXPR = "1 / (1 + exp(-margin))"
TOP_FEATURES = 15
REASONS_PER_ACCOUNT = 5
# Batch size for computing Shapley values. Each row needs about 2 KB of working memory.
_ROWS_PER_EXPLANATION = 10_000
# Per-task cache limit for contribution tables. Above it, they are rebuilt for each (larger) batch.
_TABLE_BYTES = 128 << 20
_ROWS_PER_REBUILD = 200_000

EvaluationFn = Callable[[np.ndarray], Sequence[np.ndarray]]


def _evaluate_to_arrow(evaluate: EvaluationFn, features: pa.Array) -> pa.Array:
    """Apply ``evaluate`` to the feature matrix and transpose the result to one list per record."""
    results = evaluate(np.stack([column.to_numpy() for column in features.flatten()]))
    offsets = np.arange(len(features) + 1, dtype=np.int32) * len(results)
    return pa.ListArray.from_arrays(offsets, np.ravel(results, order="F"))


def evaluation_column(evaluate: EvaluationFn) -> Column:
    """Return an array column that applies ``evaluate`` to the gold features in an Arrow UDF."""

    @arrow_udf("array<double>")
    def tree_margins(features: pa.Array) -> pa.Array:
        return _evaluate_to_arrow(evaluate, features)

    return tree_margins(expr(struct_of(**MODEL_INPUTS)))


def margins_column(models: Sequence[Sequence[Tree]]) -> Column:
    """Return an array column with each model's log-odds of default for a gold row."""
    return evaluation_column(
        lambda batch: [trees.margins(model, batch) for model in models]
    )


def with_probability(gold: DataFrame, model: Sequence[Tree]) -> DataFrame:
    """Add ``margin`` (the log-odds of default) and ``score`` (the probability of default)."""
    return extend(
        gold.withColumn("margin", margins_column([model])[0]), score=PROBABILITY_EXPR
    )


def iter_contribution_batches(
    model: Sequence[Tree], batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Yield contributions for a task's feature batches, buffering a bounded number of rows."""
    get_tables = cache(partial(shapley.tables_within, model, _TABLE_BYTES))
    explain = partial(
        _evaluate_to_arrow,
        lambda batch: shapley.contributions(model, batch, get_tables()),
    )
    buffer = []
    for features in batches:
        buffer.append(features)
        flush_threshold = (
            _ROWS_PER_REBUILD if get_tables() is None else _ROWS_PER_EXPLANATION
        )
        if sum(map(len, buffer)) >= flush_threshold:
            yield explain(pa.concat_arrays(buffer))
            buffer = []
    if buffer:
        yield explain(pa.concat_arrays(buffer))


def with_contributions(gold: DataFrame, model: Sequence[Tree]) -> DataFrame:
    """Add ``base_value`` and the exact Shapley ``contributions``, in feature order.

    The base value and contributions sum to the row's margin.
    """

    @arrow_udf("array<double>")
    def tree_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_contribution_batches(model, batches)

    contributions = tree_contributions(expr(struct_of(**MODEL_INPUTS)))
    explained_df = extend(gold, base_value=literal(shapley.base_value(model)))
    return explained_df.withColumn("contributions", contributions)


def top_features(importances_df: DataFrame) -> DataFrame:
    """Return the top 15 ``feature`` rows by ``importance``, with their rank."""
    rank_expr = (
        "row_number() OVER (ORDER BY importance DESC, feature) AS importance_rank"
    )
    return importances_df.selectExpr(rank_expr, "*").filter(
        f"importance_rank <= {TOP_FEATURES}"
    )


def top_features_by_contribution(explained_df: DataFrame) -> DataFrame:
    """Return the features with the largest mean absolute contribution."""
    exploded_df = explained_df.selectExpr(
        "posexplode(contributions) AS (column_no, contribution)"
    )
    importances_df = summarise(
        exploded_df, ["column_no"], importance="avg(abs(contribution))"
    )
    return top_features(
        importances_df.selectExpr(f"{column_name(FEATURES)} AS feature", "importance")
    )


def summarise_contributions(explained_df: DataFrame) -> DataFrame:
    """Summarise the magnitude and direction of each feature's effect on the log-odds.

    ``direction`` is the correlation of value and contribution, or null if either is constant.
    """
    pairs_expr = f"arrays_zip({array_of(MODEL_INPUTS.values())}, contributions)"
    exploded_df = explained_df.selectExpr(
        f"posexplode({pairs_expr}) AS (column_no, pair)"
    )
    exploded_df = exploded_df.select("column_no", "pair.*").toDF(
        "column_no", "value", "contribution"
    )
    stddev_product = "stddev_pop(value) * stddev_pop(contribution)"
    agg_exprs = {
        "importance": "avg(abs(contribution))",
        "min_contribution": "min(contribution)",
        "max_contribution": "max(contribution)",
        "share_raising_risk": "avg(int(contribution > 0))",
        "direction": f"try_divide(covar_pop(value, contribution), {stddev_product})",
    }
    summary_df = summarise(exploded_df, ["column_no"], **agg_exprs)
    return summary_df.selectExpr(f"{column_name(FEATURES)} AS feature", *agg_exprs)


def reason_codes(explained_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each row into up to five risk-increasing features, ranked by contribution."""
    candidates_expr = array_of(
        struct_of(
            relief=f"-contributions[{index}]",
            feature=literal(name),
            feature_value=value,
        )
        for index, (name, value) in enumerate(MODEL_INPUTS.items())
    )
    top_reasons_expr = f"slice(sort_array({candidates_expr}), 1, {REASONS_PER_ACCOUNT})"
    reasons_df = explained_df.selectExpr(
        *keep_cols, f"posexplode({top_reasons_expr}) AS (place, reason)"
    )
    return extend(
        reasons_df.filter("reason.relief < 0"),
        reason_rank="place + 1",
        feature="reason.feature",
        feature_value="reason.feature_value",
        contribution="-reason.relief",
    ).drop("place", "reason")
