"""Test mixing targets against hand-computed values, and positions against numerical integration."""

import random

import numpy as np
import pytest

from duecast.llm import mixing
from duecast.llm.mixing import (
    allocate_capped_budget,
    plan_curriculum,
    build_training_order,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_text,
)

SCHEDULES = {"books": (0, 0, 4), "code": (1,), "web": (4, 1, 0)}


def scheduled(rank, source):
    return SCHEDULES[source]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    texts = [make_text(seed, rng.randint(1, 20)) for seed in range(900)]
    return make_documents_df(spark, texts, sources=rng.choices(list(SCHEDULES), k=900))


@pytest.fixture(scope="module")
def stream(corpus):
    return build_training_order(
        plan_curriculum(corpus, scheduled, 1.2, max_epochs=3)
    ).toPandas()


def test_budget_above_cap_is_redistributed():
    weights = np.array([3.0, 1, 2, 0])
    caps = np.array([10.0, 100, 50, 7])
    assert allocate_capped_budget(weights, caps, 90).tolist() == [10, 30, 50, 0]
    assert allocate_capped_budget(weights, caps, 900).tolist() == [10, 100, 50, 0]


def test_positions_match_inverse_of_cumulative_weights(stream):
    times = np.linspace(0, 1, 100_001)
    demand = {}
    for source, weights in SCHEDULES.items():
        integral = np.cumsum(np.interp(times, np.linspace(0, 1, len(weights)), weights))
        demand[source] = (
            integral / integral[-1] * stream.target[stream.source == source].iloc[0]
        )
    for source, rows in stream.groupby("source"):
        midpoints = rows["size"].cumsum() - rows["size"] / 2
        expected = sum(demand.values())[np.searchsorted(demand[source], midpoints)]
        assert rows.position.tolist() == pytest.approx(expected.tolist(), abs=2)
        assert abs(rows["size"].sum() - rows.target.iloc[0]) <= 10


def test_stream_is_sorted_and_follows_schedule(stream):
    assert stream.position.is_monotonic_increasing
    assert (stream["size"].cumsum() - stream.position).abs().max() <= 3 * 20
    assert stream.position[stream.source == "books"].min() > stream.position.max() / 2
    targets = stream.groupby("source").target.first()
    assert (targets / targets["code"]).tolist() == pytest.approx([1, 1, 1.5])
    assert stream.groupby("source").epoch.is_monotonic_increasing.all()


def test_plan_is_independent_of_partitioning(corpus, stream, setting):
    setting("spark.sql.shuffle.partitions", 3)
    rerun_df = build_training_order(
        plan_curriculum(corpus.coalesce(1), scheduled, 1.2, max_epochs=3)
    )
    assert rerun_df.toPandas().equals(stream)


def test_sources_are_ranked_by_code_point_with_nulls_last(spark):
    names = [None, "b", "", "B", "\uff21", "😀"]
    ranked = []
    docs = make_documents_df(spark, ["x"] * 6, sources=names)
    plan_curriculum(docs, lambda *args: ranked.append(args) or [1])
    assert ranked == list(enumerate(["", "B", "b", "\uff21", "😀", None]))


def test_handles_edge_cases_and_column_conflicts(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS, [*range(10), 9], [None] * 11)
    docs = docs.selectExpr("*", "'x' AS size", "'y' AS slice")
    plan = plan_curriculum(docs, lambda *_: [1], 9, 2)
    assert collect_by_doc_id(plan, "size") == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]
    assert list(map(len, collect_by_doc_id(plan, "positions"))) == [0] * 4 + [2] * 7
    assert plan.columns[5:] == ["slice", "size", "source_size", "target", "positions"]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_stream(spark, texts):
    plan = plan_curriculum(
        make_documents_df(spark, texts, [None] * len(texts)), lambda *_: [1]
    )
    assert (plan.count(), build_training_order(plan).count()) == (len(texts), 0)


def test_rejects_negative_weights_and_too_many_sources(corpus, monkeypatch):
    with pytest.raises(ValueError, match="negative"):
        plan_curriculum(corpus, lambda *_: [1, -1])
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        plan_curriculum(corpus, scheduled)
