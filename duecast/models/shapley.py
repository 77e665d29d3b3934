"""Exact Shapley values for a tree ensemble, using precomputed lookup tables.

A leaf's share of a record's contributions depends only on the split outcomes on the path to that
leaf (Lundberg et al. 2018; Yang 2021). Adjacent leaves are grouped until they depend on eight
splits, and contributions are precomputed for all 256 outcome combinations. A task then needs one
byte per record and group. It caches the tables if they fit, and otherwise holds one at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from duecast.models.trees import LEAF, Tree

SPLITS_PER_TABLE = 8

Split = tuple[int, float]


class _PathStep(NamedTuple):
    split: Split
    answer: bool
    share: float


class _Leaf(NamedTuple):
    value: float
    path: tuple[_PathStep, ...]


class _ContributionTable(NamedTuple):
    """Lookup table where ``values[i, bitmask]`` is the contribution of ``features[i]``.

    Bit j of the bitmask is the outcome of ``splits[j]``.
    """

    splits: list[Split]
    features: list[int]
    values: np.ndarray


def _iter_leaves(
    tree: Tree, node: int = 0, path: tuple[_PathStep, ...] = ()
) -> Iterator[_Leaf]:
    if tree.feature[node] == LEAF:
        yield _Leaf(float(tree.value[node]), path)
        return
    split = (int(tree.feature[node]), float(tree.threshold[node]))
    cover = tree.cover[tree.yes[node]] + tree.cover[tree.no[node]]
    for child, outcome in ((tree.yes[node], True), (tree.no[node], False)):
        yield from _iter_leaves(
            tree, child, (*path, _PathStep(split, outcome, tree.cover[child] / cover))
        )


def _iter_leaf_groups(
    trees: Iterable[Tree],
) -> Iterator[tuple[list[Split], list[_Leaf]]]:
    splits: set[Split] = set()
    leaves: list[_Leaf] = []
    for leaf in (leaf for tree in trees for leaf in _iter_leaves(tree) if leaf.path):
        path_splits = {step.split for step in leaf.path}
        if leaves and len(splits | path_splits) > max(SPLITS_PER_TABLE, len(splits)):
            yield sorted(splits), leaves
            splits, leaves = set(), []
        splits |= path_splits
        leaves.append(leaf)
    if leaves:
        yield sorted(splits), leaves


def _quadrature(players: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for degree < ``players``."""
    points, weights = np.polynomial.legendre.leggauss((players + 1) // 2)
    return (points + 1) / 2, weights / 2


def _tabulate(
    splits: list[Split], leaves: list[_Leaf], quadrature: Callable
) -> _ContributionTable:
    """Compute a leaf group's Shapley values for every combination of split outcomes.

    The probability of reaching a leaf is a product of one factor per feature: 0 or 1 if the
    feature is known, and its cover fraction otherwise. A Shapley value is the expected marginal
    gain from knowing a feature while each other feature is known with probability t, integrated
    over t (Owen 1972).
    """
    features = sorted({feature for feature, _ in splits})
    bitmasks = np.arange(2 ** len(splits))
    outcomes = {
        split: (bitmasks >> bit & 1).astype(bool) for bit, split in enumerate(splits)
    }
    known_factors = np.ones((len(leaves), len(features), len(bitmasks)))
    unknown_factors = np.ones((len(leaves), len(features), 1))
    for leaf_index, leaf in enumerate(leaves):
        for step in leaf.path:
            feature_index = features.index(step.split[0])
            known_factors[leaf_index, feature_index] *= (
                outcomes[step.split] == step.answer
            )
            unknown_factors[leaf_index, feature_index] *= step.share

    gain = known_factors - unknown_factors
    path_weights = np.zeros_like(known_factors)
    for point, weight in zip(*quadrature(len(features))):
        factors = unknown_factors + point * gain
        path_weights += weight * factors.prod(axis=1, keepdims=True) / factors
    leaf_values = np.array([leaf.value for leaf in leaves])
    return _ContributionTable(
        splits, features, np.einsum("l,lfp,lfp->fp", leaf_values, gain, path_weights)
    )


def base_value(trees: Iterable[Tree]) -> float:
    """Return the expected log-odds: the cover-weighted mean leaf value, summed over trees."""
    leaf_masks = ((tree, tree.feature == LEAF) for tree in trees)
    return float(
        sum(
            np.average(tree.value[mask], weights=tree.cover[mask])
            for tree, mask in leaf_masks
        )
    )


def _build_contribution_tables(trees: Iterable[Tree]) -> Iterator[_ContributionTable]:
    # Cache locally, because a module-level cached function cannot be pickled by value for tasks.
    quadrature = cache(_quadrature)
    return (
        _tabulate(splits, leaves, quadrature)
        for splits, leaves in _iter_leaf_groups(trees)
    )


def tables_within(
    trees: Iterable[Tree], max_bytes: int
) -> list[_ContributionTable] | None:
    """Return contribution tables for reuse across batches, or None if they exceed ``max_bytes``."""
    tables, total_bytes = [], 0
    for table in _build_contribution_tables(trees):
        total_bytes += table.values.nbytes
        if total_bytes > max_bytes:
            return None
        tables.append(table)
    return tables


def contributions(
    trees: Iterable[Tree],
    batch: np.ndarray,
    tables: list[_ContributionTable] | None = None,
) -> np.ndarray:
    """Return each feature's contribution to each record's log-odds, in the shape of ``batch``."""
    totals = np.zeros(batch.shape)
    for table in _build_contribution_tables(trees) if tables is None else tables:
        bitmasks = np.zeros(
            batch.shape[1], np.min_scalar_type(table.values.shape[1] - 1)
        )
        for feature, threshold in reversed(table.splits):
            bitmasks += bitmasks
            bitmasks += (batch[feature] < threshold).view(np.uint8)
        bitmasks = bitmasks.astype(np.intp)
        for feature, values in zip(table.features, table.values):
            totals[feature] += values.take(bitmasks)
    return totals
