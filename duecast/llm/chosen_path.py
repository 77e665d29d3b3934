"""Candidate generation for a set similarity join using chosen-path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree
node picks one MinHash function and splits its documents by their token for that hash. Two sets with
similarity J land in the same child with probability J at each level, so multiple independent trees
are built to reach the target recall. Small nodes become leaves, whose sketches are compared pairwise.

Spark splits the nodes that are too large for one task; the rest are split within a task. A node that
is still too large at the maximum depth is flagged ``crowded``. Such oversized nodes mostly hold near
duplicates of a single text, which no token separates.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, xxhash64

from duecast.llm.batches import (
    frugal,
    to_bytes_and_offsets,
    run_start_mask,
    rebatch_by_key,
)
from duecast.llm.joins import broadcast_if_fits
from duecast.llm.minhash import (
    SKETCH_BITS,
    NUM_MINHASH_TOKENS,
    label_components,
    hamming_distance,
)
from duecast.sources.scratch import materialize_as_parquet


def _binomial_pmf(trials: int, probability: float) -> np.ndarray:
    successes = np.arange(trials + 1)
    coefficients = np.array([math.comb(trials, k) for k in successes], float)
    return (
        coefficients
        * probability**successes
        * (1 - probability) ** (trials - successes)
    )


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets
    (``shingle_words`` consecutive words per shingle) is at least ``threshold``. ``recall`` is the
    probability of finding a worst-case pair: one exactly at the threshold whose nodes are split at
    all ``depth`` levels. Nodes with at most ``leaf_rows`` documents are leaves, and nodes with at
    most ``task_rows`` fit in a single task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    depth: int = 5
    leaf_rows: int = 64
    task_rows: int = 20_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        if min(self.shingle_words, self.depth, self.leaf_rows) < 1:
            raise ValueError("shingle_words, depth and leaf_rows must be at least 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold's decimal value as an exact fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def trees(self) -> int:
        """The number of trees needed to keep their miss rate within half of ``1 - recall``."""
        match_pmf = _binomial_pmf(NUM_MINHASH_TOKENS, self.threshold)
        miss_per_tree = (
            1 - (np.arange(NUM_MINHASH_TOKENS + 1) / NUM_MINHASH_TOKENS) ** self.depth
        )
        max_miss_rate = (1 - self.recall) / 2
        if match_pmf[0] >= max_miss_rate:
            raise ValueError(
                "no number of trees reaches this recall at so low a threshold"
            )
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf @ miss_per_tree**num_trees <= max_miss_rate
        )

    @property
    def sketch_radius(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair.

        The miss rate of this filter stays within the other half of ``1 - recall``.
        """
        distance_cdf = np.cumsum(_binomial_pmf(SKETCH_BITS, (1 - self.threshold) / 2))
        return int(np.searchsorted(distance_cdf, (1 + self.recall) / 2))


def to_sketch_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the ``sketch`` column as a uint64 matrix with one row per sketch."""
    return (
        to_bytes_and_offsets(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1)
    )


def _build_tree_paths(signatures: DataFrame, config: Similarity) -> DataFrame:
    """Return one row per document and tree, with the root ``node`` and the token ``path`` from it."""
    root_exprs = [f"xxhash64({config.seed}, {tree})" for tree in range(config.trees)]
    df = signatures.selectExpr("*", f"explode(array({', '.join(root_exprs)})) AS node")
    df = df.withColumn("reached", col("node"))
    token_cols = [f"token_{level}" for level in range(config.depth)]
    for token_col in token_cols:
        df = df.withColumn(
            token_col, expr(f"tokens[int(pmod(reached, {NUM_MINHASH_TOKENS}))]")
        )
        df = df.withColumn("reached", xxhash64("reached", token_col))
    return df.select("node", "doc_id", "sketch", array(*token_cols).alias("path"))


def _assign_leaves(nodes: np.ndarray, paths: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Return each row's terminal node id, splitting nodes larger than ``leaf_rows`` at each level.

    Rows must be sorted by node and path.
    """
    is_node_start = run_start_mask(nodes)
    for tokens in paths.T:
        node_ids = np.cumsum(is_node_start)
        is_node_start |= (np.bincount(node_ids)[node_ids] > leaf_rows) & run_start_mask(
            tokens
        )
    return np.cumsum(is_node_start)


def _cluster_leaves(
    leaf_ids: np.ndarray, sketches: np.ndarray, radius: int
) -> np.ndarray:
    """Compare sketches pairwise within each leaf and label each row with its component's first row."""
    rows = np.arange(len(leaf_ids))
    left_rows = []
    right_rows = []
    for offset in count(1):
        rows = rows[rows + offset < len(leaf_ids)]
        rows = rows[leaf_ids[rows] == leaf_ids[rows + offset]]
        left_rows.append(
            rows[hamming_distance(sketches[rows], sketches[rows + offset]) <= radius]
        )
        right_rows.append(left_rows[-1] + offset)
        if not len(rows):
            return label_components(
                len(leaf_ids), np.concatenate(left_rows), np.concatenate(right_rows)
            )


def _resolve_candidate_groups(
    batch: pa.RecordBatch, leaf_rows: int, radius: int
) -> pa.RecordBatch:
    """Return the leaf clusters and oversized groups in a batch of complete nodes."""
    nodes = batch["node"].to_numpy()
    paths = batch["path"].flatten().to_numpy().reshape(len(batch), -1)
    order = np.lexsort((*paths.T[::-1], nodes))
    doc_ids = batch["doc_id"].to_numpy()[order]
    nodes = nodes[order]
    terminal_ids = _assign_leaves(nodes, paths[order], leaf_rows)
    is_oversized = np.bincount(terminal_ids)[terminal_ids] > leaf_rows

    labels = np.searchsorted(terminal_ids, terminal_ids)
    leaf_indices = np.flatnonzero(~is_oversized)
    sketches = to_sketch_matrix(batch)[order[leaf_indices]]
    labels[leaf_indices] = leaf_indices[
        _cluster_leaves(terminal_ids[leaf_indices], sketches, radius)
    ]
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, labels, doc_ids)
    group_ids = np.where(is_oversized, min_doc_ids[labels] ^ nodes, min_doc_ids[labels])
    candidates = pa.record_batch(
        {"crowded": is_oversized, "group": group_ids, "doc_id": doc_ids}
    )
    return candidates.filter(np.bincount(labels)[labels] > 1)


def find_candidate_groups(signatures: DataFrame, config: Similarity) -> DataFrame:
    """Return near-duplicate candidates as rows of ``crowded``, ``group`` and ``doc_id``.

    When ``crowded`` is false, a group holds documents connected by similar sketches within a leaf.
    Its id is its smallest ``doc_id``, so results from different trees merge, and it has at most
    ``trees * leaf_rows`` members. The size of a ``crowded`` group is unbounded.
    """
    pending_df = _build_tree_paths(signatures, config)
    task_sized_dfs = []
    for level in range(config.depth):
        pending_df = pending_df.withColumn("node", xxhash64("node", col("path")[level]))
        node_sizes = pending_df.groupBy("node").count()
        large_nodes = materialize_as_parquet(
            node_sizes.filter(col("count") > config.task_rows).select("node")
        )
        if large_nodes.isEmpty():
            task_sized_dfs.append(pending_df)
            pending_df = pending_df.limit(0)
            break
        large_nodes = broadcast_if_fits(large_nodes)
        task_sized_dfs.append(pending_df.join(large_nodes, "node", "left_anti"))
        pending_df = materialize_as_parquet(
            pending_df.join(large_nodes, "node", "left_semi")
        )

    leaf_rows = config.leaf_rows
    radius = config.sketch_radius

    @frugal
    def resolve_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _resolve_candidate_groups(batch, leaf_rows, radius)
            for batch in rebatch_by_key(batches, "node")
        )

    partitioned_df = (
        reduce(DataFrame.union, task_sized_dfs)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    resolved_df = partitioned_df.mapInArrow(
        resolve_partition, "crowded boolean, group long, doc_id long"
    )
    return resolved_df.union(pending_df.select(lit(True), "node", "doc_id")).distinct()
