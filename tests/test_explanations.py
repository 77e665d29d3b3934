"""Tests for margins and Shapley values against brute-force reference implementations."""

from itertools import combinations
from math import comb

import numpy as np
import pytest

from duecast.models import shapley, storage, trees
from duecast.models.trees import LEAF, Tree
from duecast.plans import scoring
from duecast.schema import BRONZE_COLUMNS, FEATURES
from duecast.sources.inputs import Inputs
from tests.odd_tables import EDGE_CASE_ACCOUNTS
from tests.support import (
    make_arrow_table,
    assert_loads_without_the_package,
    write_input_file,
    run_in_duckdb,
    read_table,
)


def compute_coalition_value(tree: Tree, record, coalition, node=0) -> float:
    if tree.feature[node] == LEAF:
        return tree.value[node]
    yes, no = tree.yes[node], tree.no[node]
    if tree.feature[node] in coalition:
        below_threshold = record[tree.feature[node]] < tree.threshold[node]
        return compute_coalition_value(
            tree, record, coalition, yes if below_threshold else no
        )
    weighted_values = (
        tree.cover[child] * compute_coalition_value(tree, record, coalition, child)
        for child in (yes, no)
    )
    return sum(weighted_values) / tree.cover[node]


def brute_force_shapley(model, record) -> np.ndarray:
    shapley_values = np.zeros(len(record))
    for tree in model:
        features = set(tree.feature) - {LEAF}
        sizes = range(len(features) + 1)
        subsets = (
            frozenset(subset)
            for size in sizes
            for subset in combinations(features, size)
        )
        coalition_values = {
            subset: compute_coalition_value(tree, record, subset) for subset in subsets
        }
        for subset, subset_value in coalition_values.items():
            for feature in features - subset:
                normalizer = len(features) * comb(len(features) - 1, len(subset))
                shapley_values[feature] += (
                    coalition_values[subset | {feature}] - subset_value
                ) / normalizer
    return shapley_values


def make_random_tree(rng, depth: int, branching: float) -> Tree:
    """Build a random tree with few features and thresholds, so splits repeat or conflict on a path."""
    nodes = []

    def build_subtree(remaining_depth: int, cover: float) -> int:
        node = len(nodes)
        nodes.append((LEAF, 0.0, node, node, rng.normal(), cover))
        if remaining_depth and rng.random() < branching:
            yes_fraction = rng.uniform(0.05, 0.95)
            children = [
                build_subtree(remaining_depth - 1, cover * fraction)
                for fraction in (yes_fraction, 1 - yes_fraction)
            ]
            nodes[node] = (
                rng.integers(5),
                float(rng.integers(1, 4)),
                *children,
                0.0,
                cover,
            )
        return node

    build_subtree(depth, 100.0)
    return Tree(*map(np.array, zip(*nodes)))


@pytest.mark.parametrize(
    ("depth", "branching"), [(0, 1), (1, 1), (4, 0.7), (6, 0.9), (9, 0.97)]
)
def test_random_models_match_brute_force(depth, branching):
    rng = np.random.default_rng(depth)
    model = [make_random_tree(rng, depth, branching) for _ in range(3)]
    batch = rng.integers(0, 5, (6, 8)).astype(float)
    margins = [
        sum(compute_coalition_value(tree, record, range(6)) for tree in model)
        for record in batch.T
    ]
    assert trees.margins(model, batch) == pytest.approx(margins, abs=1e-12)
    assert shapley.base_value(model) == pytest.approx(
        sum(compute_coalition_value(tree, None, ()) for tree in model)
    )
    actual = shapley.contributions(model, batch)
    expected = np.array([brute_force_shapley(model, record) for record in batch.T])
    assert actual.T == pytest.approx(expected, abs=1e-12)


def test_contributions_sum_to_margin_for_200_full_trees_of_depth_8():
    rng = np.random.default_rng(8)
    model = [make_random_tree(rng, 8, branching=1) for _ in range(200)]
    batch = rng.integers(0, 5, (6, 3)).astype(float)
    reconstructed_margins = shapley.base_value(model) + shapley.contributions(
        model, batch
    ).sum(axis=0)
    assert reconstructed_margins == pytest.approx(trees.margins(model, batch), abs=1e-9)


def test_shapley_code_unpickles_without_package_installed():
    assert_loads_without_the_package(shapley.contributions)


@pytest.fixture(scope="module")
def book(small_tables, tmp_path_factory):
    """Write typical and edge-case accounts with unique IDs, plus the smallest deployed trees."""
    data_dir = tmp_path_factory.mktemp("book")
    accounts = (
        read_table(small_tables, "bronze_accounts").slice(0, 30).to_pylist()
        + EDGE_CASE_ACCOUNTS
    )
    reindexed = ({**row, "id": i} for i, row in enumerate(accounts))
    write_input_file(
        data_dir, "bronze_accounts", make_arrow_table(reindexed, BRONZE_COLUMNS)
    )
    nodes = read_table(small_tables, "model_nodes")
    tree_numbers = nodes["tree_no"].to_numpy()
    tree_sizes = np.bincount(tree_numbers)[tree_numbers]
    return write_input_file(data_dir, "model_nodes", nodes.filter(tree_sizes <= 9))


@pytest.fixture(scope="module")
def explained(spark, book):
    """Return each account's features and brute-force contributions, ordered by ID."""
    model = storage.serving_model(Inputs(spark, book))
    records = (
        run_in_duckdb(book, "feature_matrix")
        .sort_by("id")
        .select(FEATURES)
        .to_pandas()
        .values
    )
    return records, np.array([brute_force_shapley(model, record) for record in records])


def test_portfolio_contributions_match_brute_force(spark, book, explained):
    rows = scoring.tree_contributions(spark, book).orderBy("id").collect()
    actual = np.array(
        [[row[f"contrib_{feature}"] for feature in FEATURES] for row in rows]
    )
    assert actual == pytest.approx(explained[1], abs=1e-12)


def test_importance_is_mean_absolute_contribution(spark, book, explained):
    ranked = sorted(zip(-np.abs(explained[1]).mean(axis=0), FEATURES))[:15]
    expected = [
        (rank, name, pytest.approx(-value))
        for rank, (value, name) in enumerate(ranked, 1)
    ]
    assert sorted(scoring.contribution_importance(spark, book).collect()) == expected


def test_summary_reports_contribution_range_and_direction(spark, book, explained):
    summary = {
        row.feature: row for row in scoring.contribution_summary(spark, book).collect()
    }
    for feature, values, contributions in zip(FEATURES, explained[0].T, explained[1].T):
        min_max = (summary[feature].min_contribution, summary[feature].max_contribution)
        assert min_max == pytest.approx((contributions.min(), contributions.max()))
        if contributions.std() > 1e-9:
            correlation = np.corrcoef(values, contributions)[0, 1]
            assert summary[feature].direction == pytest.approx(correlation)


def test_reason_codes_are_largest_positive_contributions(spark, book, explained):
    expected = []
    for account in run_in_duckdb(book, "portfolio_scoring").sort_by("id").to_pylist():
        record, contributions = (matrix[account["id"]] for matrix in explained)
        top_features = sorted(zip(-contributions, FEATURES, record))[:5]
        expected += [
            (
                account["id"],
                rank,
                name,
                pytest.approx(value),
                pytest.approx(-negated_contribution),
            )
            for rank, (negated_contribution, name, value) in enumerate(top_features, 1)
            if account["prediction"] == 1 and negated_contribution < 0
        ]
    reasons_df = scoring.customer_reason_codes(spark, book).drop(
        "actual", "default_probability"
    )
    assert expected and sorted(reasons_df.collect()) == expected


def test_contributions_sum_to_margin_for_full_deployed_model(spark, odd_tables):
    result_pdf = scoring.tree_contributions(spark, odd_tables).toPandas()
    reconstructed_margins = result_pdf.base_value + result_pdf.filter(
        like="contrib_"
    ).sum(axis=1)
    assert reconstructed_margins.to_numpy() == pytest.approx(
        result_pdf.margin.to_numpy(), abs=1e-9
    )
    expected = run_in_duckdb(odd_tables, "portfolio_scoring")[
        "default_probability"
    ].to_numpy()
    assert np.sort(1 / (1 + np.exp(-result_pdf.margin))) == pytest.approx(
        np.sort(expected)
    )


def test_missing_or_invalid_model_raises_model_error(
    spark, small_tables, tmp_path, monkeypatch
):
    nodes_df = Inputs(spark, small_tables).model_nodes()
    with pytest.raises(storage.ModelError, match="no model is deployed"):
        storage.serving_model(Inputs(spark, str(tmp_path)))
    with pytest.raises(storage.ModelError, match="no model has been exported"):
        scoring.portfolio_scoring(spark, small_tables, model=str(tmp_path))
    with pytest.raises(storage.ModelError, match="shoe_size"):
        storage.nodes_to_trees(nodes_df.replace("age", "shoe_size"))
    monkeypatch.setattr(storage, "MAX_NODES", 100)
    with pytest.raises(storage.ModelError, match="between 1 and 100 nodes"):
        storage.nodes_to_trees(nodes_df)
