"""Task-local shingle set operations: MinHash, sketch comparison and exact Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from duecast.llm.batches import run_start_mask
from duecast.llm.words import WHITESPACE_SPLIT_RULE, hash_words, split_words

NUM_MINHASH_TOKENS = 128
SKETCH_BITS = 256

# 2**64 and 2**32 divided by the golden ratio: odd multipliers that mix low bits into high bits.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """Sorted shingle hashes per text. Text ``i`` has ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Hash each text's distinct word shingles to 64 bits.

        A text with fewer than ``shingle_size`` words is treated as a single shingle.
        """
        words = split_words(texts, WHITESPACE_SPLIT_RULE)
        word_counts = np.diff(words.bounds)
        text_starts = words.bounds[:-1][word_counts > 0]
        word_hashes = hash_words(words.spellings())[words.codes]
        remaining_words = np.repeat(words.bounds[1:], word_counts) - np.arange(
            len(word_hashes)
        )
        ngram_hashes = word_hashes.copy()
        for offset in range(1, shingle_size):
            ngram_hashes = (ngram_hashes ^ (ngram_hashes >> 29)) * _HASH_MULTIPLIER_64
            ngram_hashes[:-offset] += word_hashes[offset:] * (
                remaining_words[:-offset] > offset
            )

        is_shingle = remaining_words >= shingle_size
        is_shingle[text_starts] = True
        shingles = cls(ngram_hashes, words.bounds)._where(is_shingle)
        for shingle_set in shingles.split():
            shingle_set.sort()
        is_first = run_start_mask(shingles.hashes)
        is_first[shingles.bounds[:-1][word_counts > 0]] = True
        return shingles._where(is_first)

    def _where(self, mask: np.ndarray) -> "ShingleSets":
        indices = np.flatnonzero(mask)
        return ShingleSets(self.hashes[indices], np.searchsorted(indices, self.bounds))

    def split(self) -> list[np.ndarray]:
        """Return one array view per set."""
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        return [xxhash.xxh3_128_digest(shingle_set) for shingle_set in self.split()]

    def minwise(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``NUM_MINHASH_TOKENS`` 16-bit tokens and a 1-bit MinHash sketch for each set."""
        multipliers = np.random.default_rng(seed).integers(
            2**32, size=SKETCH_BITS, dtype=np.uint32
        )
        non_empty = np.flatnonzero(np.diff(self.bounds))
        keys = (self.hashes >> 32).astype(np.uint32)
        starts = self.bounds[non_empty]
        min_hashes = np.zeros((len(self.bounds) - 1, SKETCH_BITS), np.uint32)
        permuted = np.empty_like(keys)
        for column, multiplier in enumerate(multipliers | 1):
            np.multiply(keys, multiplier, out=permuted)
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        min_hashes *= _HASH_MULTIPLIER_32
        tokens = (min_hashes[:, :NUM_MINHASH_TOKENS] >> 16).astype(np.int16)
        return tokens, np.packbits(min_hashes >= 2**31, axis=1)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between sketches stored as rows of 64-bit words."""
    word_indices = range(left.shape[-1])
    return sum(
        np.bitwise_count(left[..., i] ^ right[..., i]).astype(np.int16)
        for i in word_indices
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, given edges (left, right)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose exact Jaccard similarity is at least ``threshold``.

    Compares all pairs, so it is intended for a small number of sets.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = _MATRIX_CELLS // len(sets)
    num_columns = columns.max(initial=-1) + 1
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    meets_threshold = (
        threshold.denominator * intersection >= threshold.numerator * union
    )
    return np.nonzero(np.triu(meets_threshold & (intersection > 0), 1))
