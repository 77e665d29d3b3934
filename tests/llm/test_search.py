"""Test pruned top-k search against brute-force inner product search."""

import numpy as np
import pytest

from duecast.llm import norm_buckets
from duecast.llm.norm_buckets import Vectors, build_norm_buckets, search
from duecast.llm.search import top_k


def make_clustered_vectors(seed: int, n_rows: int, dim: int = 12) -> np.ndarray:
    """Return tightly clustered integer vectors with widely varying norms; a third are identical."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, dim))[rng.integers(6, size=n_rows)]
    values = (centroids + 0.2 * rng.normal(size=centroids.shape)) * rng.lognormal(
        2, 1, (n_rows, 1)
    )
    values[::3], values[7] = values[1], 0
    return np.rint(values).astype(np.int64)


def brute_force_knn(values: np.ndarray, queries, k: int) -> list[tuple]:
    neighbors = []
    for query in queries:
        scores = (values * values[query]).sum(axis=1).tolist()
        ranked = sorted(
            (-score, id_) for id_, score in enumerate(scores) if id_ != query
        )
        neighbors += [
            (query, rank, id_, -score)
            for rank, (score, id_) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize(("number", "scale"), [("long", 1), ("double", 0.25)])
def test_top_k_is_exact_across_blocks_and_shards(spark, number, scale):
    values = make_clustered_vectors(1, 1_500) * scale
    vectors = table(spark, enumerate(values.tolist()), number)
    actual = top_k(
        vectors.filter("vec_id % 7 = 0"), vectors, 4, block_bytes=12_000
    ).collect()
    assert sorted(actual) == brute_force_knn(values, range(0, 1_500, 7), 4)


@pytest.mark.parametrize("seed", range(5))
def test_both_pruning_strategies_run_without_losing_recall(monkeypatch, seed):
    keep_masks = {"_prune_by_length": [], "_prune_by_coordinates": []}

    def make_spy(name):
        prune = getattr(norm_buckets, name)
        return (
            lambda *args: keep_masks[name].append(prune(*args)) or keep_masks[name][-1]
        )

    for name in keep_masks:
        monkeypatch.setattr(norm_buckets, name, make_spy(name))
    values = make_clustered_vectors(seed, 900)
    vectors = Vectors(np.arange(900), values, np.linalg.norm(values, axis=1))
    hits = search(
        vectors.take(slice(300)),
        build_norm_buckets(vectors, 9),
        9,
        np.full(300, -np.inf),
    )
    assert list(zip(*hits)) == [
        (q, id_, s) for q, _, id_, s in brute_force_knn(values, range(300), 9)
    ]
    assert all(keep_masks.values())
    assert (
        sum(mask.sum() for masks in keep_masks.values() for mask in masks)
        < 300 * 900 / 10
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    big = 2**30
    vectors = table(
        spark, [(0, [big, 1]), (1, [big, 1]), (2, [big, 2]), (3, [-big, 0])]
    )
    actual = top_k(vectors.filter("vec_id = 0"), vectors, 1).collect()
    assert actual == [(0, 1, 2, big**2 + 2)]


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid = [
        (7, None),
        (8, [None, 1.0]),
        (9, [np.nan]),
        (10, [-np.inf]),
        (None, [9.0]),
    ]
    valid = [(1, [1.0, 2.0]), (2, [-3.0]), (2, [-3.0]), (3, []), (4, [0.0, 0.0, 5.0])]
    vectors = table(spark, invalid + valid, "float").selectExpr(
        "*", "1 AS norm", "2 AS score"
    )
    actual = top_k(vectors.filter("vec_id IN (1, 8)"), vectors, 5).collect()
    assert sorted(actual) == [(1, 1, 3, 0), (1, 2, 4, 0), (1, 3, 2, -3)]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    for queries, candidates in (
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ):
        result = top_k(queries, candidates, 3)
        assert (result.columns, result.count()) == (
            ["query_id", "rank", "vec_id", "score"],
            0,
        )
