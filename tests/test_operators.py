"""Tests for distributed operators against brute-force references, on skewed and edge-case data."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from duecast.operators import joins
from duecast.operators.metrics import approximate_auc, evaluate, build_metric_exprs
from duecast.operators.psi import Baseline
from duecast.operators.quantiles import (
    compute_exact_quantiles,
    compute_approx_quantiles,
)
from duecast.plans.catalog import JOBS
from tests.support import pairwise_auc

RNG = np.random.default_rng(3)
SAMPLES = {
    "single": np.array([4.5]),
    "pair": np.array([-1.0, 1.0]),
    "constant": np.full(40, 7.0),
    "flag": RNG.integers(0, 2, 301).astype(float),
    "both zeros": np.array([-0.0, 0.0, -0.0, 1.0]),
    "heavy tails": RNG.standard_cauchy(2_000) ** 3,
    "hot value": np.where(RNG.random(1_500) < 0.34, 1000.0, RNG.normal(1000, 1, 1_500)),
    "crowded": 4e9 + RNG.permutation(5_000) * 1e-3,
    "crowded at two scales": np.append(1 + np.arange(900) * 2.0**-52, 1.001),
    "beyond the cells": RNG.normal(size=200) * 1e300,
    "tiny": np.arange(-30, 30) * 5e-324,
}


def make_values_df(spark, samples):
    names = [name for name, values in samples.items() for _ in values]
    table = pa.table({"name": names, "value": np.concatenate(list(samples.values()))})
    return spark.createDataFrame(table).repartition(3)


def quantiles_by_sorting(values, num_bins) -> list[float]:
    sorted_values = [Fraction(value) for value in sorted(values)]
    positions = (
        divmod(Fraction(k * (len(values) - 1), num_bins), 1)
        for k in range(num_bins + 1)
    )
    return [
        float(
            sorted_values[i] + (sorted_values[i + 1] - sorted_values[i]) * frac
            if frac
            else sorted_values[i]
        )
        for i, frac in positions
    ]


def psi_by_histogram(baseline, current, edges) -> float:
    if len(edges) == 1:
        return 0.0
    baseline_freq, current_freq = (
        (np.histogram(v, edges)[0] + 0.001) / len(v) for v in (baseline, current)
    )
    return float(
        np.sum((current_freq - baseline_freq) * np.log(current_freq / baseline_freq))
    )


@pytest.mark.parametrize("sortable_rows", [10**6, 5])
def test_exact_quantiles(spark, sortable_rows):
    result_df = compute_exact_quantiles(
        make_values_df(spark, SAMPLES), ["name"], 10, sortable_rows=sortable_rows
    )
    rows_by_name = {row.name: row for row in result_df.collect()}
    for name, values in SAMPLES.items():
        row = rows_by_name[name]
        assert row.quantiles == pytest.approx(
            quantiles_by_sorting(values, 10), rel=1e-14
        ), name
        assert row.below == [
            (values < quantile).sum() for quantile in row.quantiles
        ], name
        assert (row.total, row.mean) == (
            len(values),
            pytest.approx(values.mean()),
        ), name


def test_weighted_quantiles_treat_weights_as_frequencies(spark):
    rows = [(1.0, 3), (2.0, 0), (None, 9), (5.0, 1), (9.0, 2)]
    values_df = spark.createDataFrame(rows, "value double, copies long").selectExpr(
        "*", "0 AS key"
    )
    result = compute_exact_quantiles(values_df, ["key"], 4, weight="copies").first()
    assert result.quantiles == quantiles_by_sorting([1, 1, 1, 5, 9, 9], 4)


def test_approximate_quantiles_stay_within_rank_error_bound(spark):
    row_count = 1_000_003
    permuted_df = spark.range(row_count).selectExpr(
        "0 AS key", f"double(id * 7919 % {row_count}) AS value"
    )
    result = compute_approx_quantiles(permuted_df, ["key"], 10).first()
    assert (result.total, result.quantiles[0], result.quantiles[-1]) == (
        row_count,
        0,
        row_count - 1,
    )
    assert result.quantiles == pytest.approx(
        np.linspace(0, row_count, 11), abs=row_count / 1000
    )


@pytest.mark.parametrize("binning", [Baseline.exact, Baseline.approximate])
def test_psi_matches_reference(spark, binning):
    drifted = {
        name: np.append(values[::2], values[:9] * 1.5)
        for name, values in SAMPLES.items()
    }
    baseline = binning(make_values_df(spark, SAMPLES), ["name"])
    rows = baseline.compare(make_values_df(spark, drifted)).collect()
    assert len(rows) == len(SAMPLES)
    for row in rows:
        assert row.edges == sorted(set(row.edges)), row.name
        expected = psi_by_histogram(SAMPLES[row.name], drifted[row.name], row.edges)
        assert row.psi == pytest.approx(expected, abs=0.00005001), row.name


@pytest.fixture(scope="module")
def outcomes():
    labels = RNG.integers(0, 2, 900)
    signal = np.clip(0.4 + 0.2 * labels + RNG.normal(0, 0.25, 900), 0, 1)
    scores = {
        "spread": signal,
        "coarse": signal.round(1),
        "all tied": np.full(900, 0.5),
        "crowded": 0.5 + signal * 1e-7,
        "crowded further": 0.5 + signal * 1e-13,
    }
    return labels, scores


@pytest.fixture(scope="module")
def scored(spark, outcomes):
    labels, scores = outcomes
    rows = [
        (name, int(label), float(score))
        for name in scores
        for label, score in zip(labels, scores[name])
    ]
    return spark.createDataFrame(
        [*rows, ("one class", 1, 0.2)], ["name", "actual", "score"]
    )


def test_exact_auc(scored, outcomes):
    labels, scores = outcomes
    auc_by_name = dict(
        evaluate(scored, ["name"])
        .selectExpr("name", *build_metric_exprs("auc"))
        .collect()
    )
    assert auc_by_name.pop("one class") is None
    assert auc_by_name == pytest.approx(
        {name: pairwise_auc(labels, s) for name, s in scores.items()}
    )


def test_approximate_auc_stays_within_tolerance_for_clustered_scores(scored, outcomes):
    labels, scores = outcomes
    auc_by_name = dict(
        approximate_auc(scored, ["name"], 0.001).select("name", "auc").collect()
    )
    assert auc_by_name.pop("one class") is None
    expected = {name: pairwise_auc(labels, values) for name, values in scores.items()}
    assert auc_by_name == pytest.approx(expected, abs=0.001)


@pytest.fixture
def as_if_large(monkeypatch, setting):
    """Force the code paths for tables too large to broadcast or fit in a single task."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "HOT_KEYS", 4)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_large_lookup_join_avoids_hot_key_partition_skew(spark, as_if_large):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    lookup = joins.SkewAwareLookup(
        spark.range(4_500).selectExpr("id AS key", "-id AS name"), "key"
    )
    joined_df = lookup.attach_to(
        spark.range(9_000, numPartitions=8).selectExpr(key_expr)
    )
    assert joined_df.selectExpr("count(*)", "count_if(name = -key)").first() == (
        9_000,
        4_500,
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 1_000
