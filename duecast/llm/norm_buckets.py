"""Task-local exact inner-product search over buckets of vectors with similar norms.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP" (2015). An inner product is two norms times a
cosine, so dividing a query's score threshold by its norm and a bucket's maximum norm gives the
minimum cosine required in that bucket. Above 1, the bucket is skipped. A high minimum uses
coordinate-based pruning and a low one uses norm-based pruning. The remaining candidates are
verified with the full inner product.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BUCKET_ROWS = 1024
_BUCKET_MIN_ROWS = 32
_BUCKET_LENGTH_RATIO = 0.9
_QUERY_ROWS = 256
_COORD_PRUNING_MIN_COSINE = 0.8
_FOCUS_COORDINATES = 8
# Relax bounds by this fraction of the maximum possible score so rounding cannot prune a valid hit.
_TOLERANCE = 1e-6
_VERIFY_CHUNK_CELLS = 1 << 21


class Vectors(NamedTuple):
    """A matrix of row vectors with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dim: int) -> "Vectors":
        """Build from columns ``id``, ``vector`` and ``norm``, zero-padding vectors to ``dim``."""
        lists = rows["vector"].combine_chunks()
        components = lists.flatten().to_numpy()
        values = np.zeros((len(lists), dim), components.dtype)
        values[np.arange(dim) < lists.value_lengths().to_numpy()[:, None]] = components
        return cls(rows["id"].to_numpy(), values, rows["norm"].to_numpy())

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        """Select the given rows."""
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def directions(self) -> np.ndarray:
        """Return the rows normalized to unit length, leaving zero vectors unchanged."""
        return self.values / np.where(self.norms > 0, self.norms, 1)[:, None]


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, candidate ids and scores."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _rank_in_run(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def build_norm_buckets(candidates: Vectors, k: int) -> list[Vectors]:
    """Sort candidates by descending norm and split them into buckets of similar norm.

    Among identical vectors only the ``k + 1`` smallest ids are kept, since no others can win a tie.
    The extra one allows for excluding the query's own id.
    """
    _, group_ids = np.unique(candidates.values, axis=0, return_inverse=True)
    order = np.lexsort((candidates.ids, group_ids))
    order = order[_rank_in_run(group_ids[order]) <= k]
    candidates = candidates.take(
        order[np.argsort(-candidates.norms[order], kind="stable")]
    )

    buckets = []
    start = 0
    neg_norms = -candidates.norms
    while start < len(neg_norms):
        size = (
            np.searchsorted(neg_norms, _BUCKET_LENGTH_RATIO * neg_norms[start], "right")
            - start
        )
        end = start + np.clip(size, _BUCKET_MIN_ROWS, BUCKET_ROWS)
        buckets.append(candidates.take(slice(start, end)))
        start = end
    return buckets


def _prune_by_length(
    queries: Vectors, bucket: Vectors, min_scores: np.ndarray, k: int
) -> np.ndarray:
    """Score the candidates with a large enough norm and return a mask of possible top-k hits."""
    num_eligible = (
        (np.outer(queries.norms, bucket.norms) >= min_scores[:, None]).any(axis=0).sum()
    )
    scores = queries.values.astype(float) @ bucket.values[:num_eligible].astype(float).T
    if num_eligible > k:
        tolerance = _TOLERANCE * queries.norms * bucket.norms[0]
        min_scores = np.maximum(
            min_scores, np.partition(scores, -k - 1)[:, -k - 1] - tolerance
        )
    return scores >= min_scores[:, None]


def _prune_by_coordinates(
    queries: Vectors, bucket: Vectors, min_scores: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose score upper bound is at least ``min_scores``.

    The cosine bound is exact on each query's largest coordinates and uses Cauchy-Schwarz elsewhere.
    """
    directions = queries.directions()
    focus_indices = np.argsort(-np.abs(directions))[:, :_FOCUS_COORDINATES]
    query_coords = np.take_along_axis(directions, focus_indices, axis=1)
    bucket_coords = bucket.directions().T[focus_indices]
    query_residual = np.maximum(
        1 - np.einsum("qf,qf->q", query_coords, query_coords), 0
    )
    bucket_residual = np.maximum(
        1 - np.einsum("qfc,qfc->qc", bucket_coords, bucket_coords), 0
    )
    max_cosines = np.einsum("qf,qfc->qc", query_coords, bucket_coords) + np.sqrt(
        query_residual[:, None] * bucket_residual
    )
    return max_cosines * np.outer(queries.norms, bucket.norms) >= min_scores[:, None]


def _score_candidates(
    queries: Vectors, rows: np.ndarray, bucket: Vectors, mask: np.ndarray
) -> Iterator[Hits]:
    """Yield full inner products, in the vectors' dtype, for the pairs in ``mask`` for ``rows``."""
    mask_rows, columns = np.nonzero(mask)
    is_not_self = queries.ids[rows[mask_rows]] != bucket.ids[columns]
    rows = rows[mask_rows][is_not_self]
    columns = columns[is_not_self]
    chunk_size = max(1, _VERIFY_CHUNK_CELLS // queries.values.shape[1])
    for start in range(0, len(rows), chunk_size):
        left = rows[start : start + chunk_size]
        right = columns[start : start + chunk_size]
        yield Hits(
            left,
            bucket.ids[right],
            (queries.values[left] * bucket.values[right]).sum(1),
        )


def _search(
    queries: Vectors, buckets: Sequence[Vectors], k: int, thresholds: np.ndarray
) -> Hits:
    top_hits = Hits(
        np.empty(0, int), np.empty(0, np.int64), np.empty(0, queries.values.dtype)
    )
    for bucket in buckets:
        max_scores = queries.norms * bucket.norms[0]
        min_scores = thresholds - _TOLERANCE * max_scores
        is_feasible = min_scores <= max_scores
        if not is_feasible.any():
            break
        use_coord_pruning = min_scores > _COORD_PRUNING_MIN_COSINE * max_scores
        hit_batches = [top_hits]
        if len(rows := np.flatnonzero(is_feasible & use_coord_pruning)):
            mask = _prune_by_coordinates(queries.take(rows), bucket, min_scores[rows])
            hit_batches += _score_candidates(queries, rows, bucket, mask)
        if len(rows := np.flatnonzero(~use_coord_pruning)):
            mask = _prune_by_length(queries.take(rows), bucket, min_scores[rows], k)
            hit_batches += _score_candidates(queries, rows, bucket, mask)

        hits = Hits(*map(np.concatenate, zip(*hit_batches)))
        order = np.lexsort((hits.ids, -hits.scores, hits.rows))
        ranks = _rank_in_run(hits.rows[order])
        top_hits = Hits(*(column[order[ranks < k]] for column in hits))
        kth_indices = order[ranks == k - 1]
        np.maximum.at(
            thresholds, hits.rows[kth_indices], hits.scores[kth_indices].astype(float)
        )
    return top_hits


def search(
    queries: Vectors, buckets: Sequence[Vectors], k: int, thresholds: np.ndarray
) -> Hits:
    """Return each query's top ``k`` hits that meet its threshold, excluding self-matches.

    Each entry of ``thresholds`` is raised in place to the query's k-th best score.
    """
    hit_batches = []
    for start in range(0, len(queries.ids), _QUERY_ROWS):
        chunk = slice(start, start + _QUERY_ROWS)
        hits = _search(queries.take(chunk), buckets, k, thresholds[chunk])
        hit_batches.append(hits._replace(rows=hits.rows + start))
    return Hits(*map(np.concatenate, zip(*hit_batches)))
