"""Test the classifier chain on held-out rows. Abusive texts and labels are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from duecast.llm import toxicity
from duecast.llm.classifier_chain import Features, fit_chain, predict_chain
from duecast.llm.jobs import read_table
from duecast.llm.toxicity import drop_toxic, train, with_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark, large_tables):
    labels = read_table(spark, large_tables, "labels").filter("doc_id % 4 > 0")
    return train(read_table(spark, large_tables, "documents"), labels)


def test_high_recall_and_low_false_positive_rate_on_held_out_data(
    spark, large_tables, model
):
    held_out_labels = read_table(spark, large_tables, "labels").filter("doc_id % 4 = 0")
    docs = read_table(spark, large_tables, "documents").join(
        held_out_labels.selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    rates_df = (
        with_toxicity(docs, model).groupBy("truth").agg(avg(col("toxic").cast("int")))
    )
    rates = dict(rates_df.collect())
    assert rates[True] > 0.95 and rates[False] < 0.005


def test_flags_abuse_at_end_of_long_text_but_not_edge_cases(spark, model):
    texts = [*EDGE_CASE_TEXTS, "plain " * 5_000 + "you stupid idiot " * 60]
    docs = make_documents_df(spark, texts).selectExpr(
        "*", "'x' AS toxic", "'y' AS toxicity"
    )
    assert collect_by_doc_id(with_toxicity(docs, model), "toxic") == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True]
    assert collect_by_doc_id(drop_toxic(docs, model), "toxic") == ["x"] * len(
        EDGE_CASE_TEXTS
    )
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()


def test_later_classifiers_train_on_out_of_fold_probabilities():
    rng = np.random.default_rng(1)
    # Each group of three consecutive texts shares a word and a randomly assigned label.
    noise = np.repeat(rng.random(300) < 0.1, 3)
    toxic = rng.random(900) < 0.3
    texts = [
        f"{make_text(i // 3, 1)}{i // 3} {'grr' * int(flag)}"
        for i, flag in enumerate(toxic)
    ]
    features = Features.of(pa.array(texts))
    labels = np.column_stack([noise, toxic, ~toxic, noise])
    classifiers, oof_probs = fit_chain(features, labels, np.arange(900) % 4)
    train_probs = predict_chain(classifiers, features)

    # The first classifier overfits its random labels, but this must not leak into the last one.
    assert train_probs[noise, 0].mean() > 0.9 and oof_probs[noise, 0].mean() < 0.3
    assert abs(classifiers[3].chain_weights[1]) < 1
    # No word indicates the third category, so it must be inferred from the second's probability.
    unseen_probs = predict_chain(classifiers, Features.of(pa.array(["grr", "hello"])))
    assert unseen_probs[:, 1:3].round().tolist() == [[1, 0], [0, 1]]


@pytest.mark.parametrize(
    ("bound", "rows"), [({"max_rows": 7}, 7), ({"max_characters": 55}, 5)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, rows):
    sample_sizes = []
    monkeypatch.setattr(
        toxicity, "fit_chain", lambda sample, *_: (sample_sizes.append(sample.count), 0)
    )
    train(
        make_documents_df(spark, ["ten chars!"] * 50),
        make_labels_df(spark, enumerate([0, 1] * 25)),
        **bound,
    )
    assert sample_sizes == [rows]


def test_handles_custom_categories_and_edge_case_labels(spark):
    docs = make_documents_df(spark, ["grr grr", "calm words", None] * 10).selectExpr(
        "*", "1 AS draw"
    )
    rows = [*enumerate([1, 0, None] * 10), (0, 0), (None, 1), (99, 1)]
    model = train(docs, make_labels_df(spark, rows), {"growl": col("toxic")})
    scored = with_toxicity(docs, model)
    assert collect_by_doc_id(scored, "toxic") == [True, False, False] * 10
    assert scored.select("toxicity.*").columns == ["growl"]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = make_documents_df(spark, ["you idiot"])
    assert with_toxicity(docs, train(docs, make_labels_df(spark, []))).first()[-2:] == (
        (0,) * 4,
        False,
    )
