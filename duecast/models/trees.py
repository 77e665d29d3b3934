"""Array-based decision trees with vectorized batch evaluation inside a task.

A batch is a matrix with one row per feature and one column per record, so that every comparison
runs over contiguous memory.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

LEAF = -1


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays with one entry per node; node 0 is the root.

    A record goes to ``yes`` if its ``feature`` is below ``threshold``, else to ``no``. A leaf has
    the feature ``LEAF`` and adds its ``value`` to the log-odds of default. ``cover`` is the weight
    of the training rows that reached a node.
    """

    feature: np.ndarray
    threshold: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def leaves_of(
        self, batch: np.ndarray, labels: Sequence[int] | None = None
    ) -> np.ndarray:
        """Return each record's leaf index, or that leaf's entry in the per-node ``labels``.

        Every split is evaluated for all records and selects between its subtrees' results with
        bitwise arithmetic. This is several times faster than traversing the tree per record.
        """
        labels = labels or range(len(self.feature))
        label_type = np.min_scalar_type(max(labels)).type
        feature, threshold, yes, no = (array.tolist() for array in self[:4])

        def evaluate_subtree(node: int) -> np.ndarray:
            if feature[node] == LEAF:
                return label_type(labels[node])
            yes_leaves = evaluate_subtree(yes[node])
            no_leaves = evaluate_subtree(no[node])
            below_threshold = (batch[feature[node]] < threshold[node]).view(np.uint8)
            return no_leaves ^ ((yes_leaves ^ no_leaves) * below_threshold)

        leaves = np.broadcast_to(evaluate_subtree(0), batch.shape[1])
        # Break the closure's reference cycle, which would keep the batch alive until the next GC.
        evaluate_subtree = None
        return leaves


def margins(
    trees: Iterable[Tree], batch: np.ndarray, start: np.ndarray | int = 0
) -> np.ndarray:
    """Return the log-odds of default: ``start`` plus the record's leaf value from each tree."""
    total = np.zeros(batch.shape[1]) + start
    for tree in trees:
        total += tree.value.take(tree.leaves_of(batch))
    return total


def constant(value: float) -> Tree:
    """Build a single-leaf tree that predicts the same log-odds for every record."""
    return Tree(*(np.array([entry]) for entry in (LEAF, 0.0, 0, 0, value, 1.0)))
