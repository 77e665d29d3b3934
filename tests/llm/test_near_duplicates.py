"""Test near-duplicate grouping against an all-pairs comparison of synthetic documents."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from duecast.llm import near_duplicates
from duecast.llm.chosen_path import Similarity
from duecast.llm.components import connected_components
from duecast.llm.minhash import ShingleSets
from duecast.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, make_text, words

BIGRAM_SIMILARITY = Similarity(shingle_words=2)


def make_shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(1, len(tokens) - width + 1))
        if tokens
    }


def brute_force_duplicate_groups(texts, width: int) -> list[tuple]:
    sets, groups = [make_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group_id == high else group_id for group_id in groups]
    return [
        (i, len(sets[i]), group_id, i == group_id, 1)
        for i, group_id in enumerate(groups)
    ]


def make_near_duplicates(
    seed: int, count: int, edit_counts: range, length: int = 100
) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = words(seed, length)
        for i in rng.sample(range(length), rng.choice(edit_counts)):
            tokens[i] = f"edit{rng.random()}"
        texts.append(" ".join(tokens))
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return edge cases, a transitive chain, near-threshold clusters, duplicates and singletons."""
    chain_words = words(5, 400)
    corpus = [
        *EDGE_CASE_TEXTS,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *make_near_duplicates(6, 250, range(9)),
        *make_near_duplicates(7, 60, range(4, 6)),
        *[make_text(8, 50), make_text(8, 50).upper().replace(" ", "\n ")] * 40,
        *(make_text(seed, 30) for seed in range(10, 90)),
        *["ONE", "É", "é", "a b c d e", "a b c d e f", "k l m n", "k l m n o"],
    ]
    random.Random(9).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        BIGRAM_SIMILARITY,
        replace(BIGRAM_SIMILARITY, leaf_rows=4, task_rows=25),
    ],
    ids=["five words", "two words", "crowds larger than a task"],
)
def test_groups_match_brute_force(spark, texts, similarity):
    actual = find_duplicate_groups(
        make_documents_df(spark, texts), similarity
    ).collect()
    assert sorted(actual) == brute_force_duplicate_groups(
        texts, similarity.shingle_words
    )


def test_pairs_at_threshold_meet_recall_target(spark):
    sizes = [1 + seed % 20 for seed in range(1_000)]
    texts = [
        make_text(seed, factor * size + 1)
        for seed, size in enumerate(sizes)
        for factor in (4, 5)
    ]
    duplicates = (
        find_duplicate_groups(make_documents_df(spark, texts), BIGRAM_SIMILARITY)
        .filter("NOT kept")
        .collect()
    )
    assert all(row.component_id == row.doc_id - 1 for row in duplicates)
    assert len(duplicates) >= 997


def test_large_cluster_is_verified_in_small_cells_with_linear_work(spark, monkeypatch):
    original_fn = near_duplicates._confirmed_links
    cell_sizes = []

    def record_cell_sizes(cells, *args):
        cell_sizes.extend(
            row["count"] for row in cells.groupBy("cell").count().collect()
        )
        return original_fn(cells, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", record_cell_sizes)
    groups = find_duplicate_groups(
        make_documents_df(spark, make_near_duplicates(1, 3_000, range(1, 3))),
        BIGRAM_SIMILARITY,
    )
    assert groups.select("component_id").distinct().collect() == [(0,)]
    assert max(cell_sizes) < 300 and sum(cell_sizes) < 4 * 3_000


def test_minhash_agreement_estimates_jaccard_similarity():
    texts = [make_text(seed, size) for seed in range(300) for size in (61, 101)]
    signatures, _ = ShingleSets.of(pa.array(texts), 2).minwise(seed=0)
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.6, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.6 * 0.4 / 128), rel=0.2)


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(1).sample(range(-50, 250), 300)
    edges = [
        *zip(path, path[1:]),
        (900, 901),
        (901, 900),
        (7_000, 7_000),
        (8_000, None),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == [*((node, -50) for node in range(-49, 250)), (901, 900)]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_text(1, 80)
    ids = [5, 3, 3, 9, None, 1, 2]
    texts = [text, text, text, f"{text} more", text, None, None]
    docs = make_documents_df(spark, texts, ids).selectExpr(
        "*", "'x' AS kept", "'y' AS row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        2,
        3,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
