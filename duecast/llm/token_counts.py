"""Count tokens under a unigram model, using a trie to score shared prefixes only once.

A unigram tokenizer segments a pre-token (a word and its leading spaces) into the pieces with the
highest total score. The best score of a prefix, its Viterbi forward score, does not depend on what
follows. Each task therefore inserts its distinct pre-tokens into a trie, computes one forward score
per node, and stores the token count at each pre-token's terminal node for all occurrences to reuse.
No shuffle is required.
"""

import math
import re
from collections import deque
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from duecast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    chunk_slices,
    to_bytes_and_offsets,
)
from duecast.llm.columns import sanitize_text
from duecast.llm.words import EncodedWords

_SPACE_MARK = "▁".encode()
_PRE_TOKEN = re.compile("▁*[^▁]+|▁+")
_UNKNOWN_PENALTY = 10.0
_CODE_POINTS = 0x110000
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
# Longer pre-tokens are rare and share few prefixes, so they are scored individually.
_TRIE_DEPTH = 64
# Piece-matching states: no input consumed yet, and input that is not a prefix of any piece.
_START, _DEAD = 0, -1


class UnigramModel:
    """The pieces of a SentencePiece model with their log-probabilities.

    Unigram model files provide the log-probabilities, so counts match SentencePiece exactly. BPE
    model files only rank their pieces, so probabilities are assigned using Zipf's law. Counts from
    the resulting unigram model approximate the BPE counts but may differ from them.
    """

    def __init__(self, model_file: bytes):
        self.processor = model = SentencePieceProcessor(model_proto=model_file)
        ids = list(range(len(model)))
        is_byte = model.is_byte(ids)
        special_flags = zip(
            is_byte, model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)
        )
        normal_ids = [id_ for id_, flags in zip(ids, special_flags) if not any(flags)]
        pieces, scores = model.id_to_piece(normal_ids), model.get_score(normal_ids)
        if not all(map(_PRE_TOKEN.fullmatch, pieces)):
            raise ValueError("the model has pieces that span words")
        if all(score.is_integer() for score in scores):
            ranks = np.arange(1, len(pieces) + 1)
            scores = (-np.log(ranks * np.sum(1 / ranks))).tolist()

        self.byte_fallback = any(is_byte)
        self.unknown_score = min(scores) - _UNKNOWN_PENALTY
        self.longest_piece = max(map(len, pieces))
        # Every prefix of a piece is a state. Prefixes that are not themselves pieces score -inf.
        self.scores = {
            piece[:end]: -math.inf for piece in pieces for end in range(len(piece))
        }
        self.scores.update(zip(pieces, scores))
        prefixes = sorted(self.scores, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.state_scores = np.array([*map(self.scores.get, prefixes), -math.inf])
        # This ordering keeps the transitions into states 1, 2, ... sorted for binary search.
        self._moves = np.array(
            [states[p[:-1]] * _CODE_POINTS + ord(p[-1]) for p in prefixes[1:]]
        )

    def advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next states after each row of ``states`` consumes its code point."""
        active = np.nonzero(states != _DEAD)
        transitions = states[active] * _CODE_POINTS + code_points[active[0]]
        indices = np.searchsorted(self._moves, transitions)
        next_states = np.full(states.shape, _DEAD)
        next_states[active] = np.where(
            self._moves.take(indices, mode="clip") == transitions, indices + 1, _DEAD
        )
        return next_states

    def unknown_tokens(
        self, code_points: np.ndarray, after_unknown: np.ndarray
    ) -> np.ndarray:
        """Count tokens for unknown characters: one per byte with byte fallback, else one per run."""
        if self.byte_fallback:
            return 1 + np.searchsorted(_UTF8_LENGTH_BOUNDARIES, code_points, "right")
        return np.where(after_unknown, 0, 1)

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        """Normalise the texts and split them into pre-tokens, whose boundaries no piece crosses."""
        normalised = [self.processor.normalize(text) for text in texts.to_pylist()]
        data, text_offsets = to_bytes_and_offsets(pa.array(normalised, pa.string()))
        marks = np.flatnonzero(data == _SPACE_MARK[0])
        marks = marks[
            (data[marks + 1] == _SPACE_MARK[1]) & (data[marks + 2] == _SPACE_MARK[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marks] = True
        is_boundary[marks + len(_SPACE_MARK)] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        return EncodedWords(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )


class TrieLevel(NamedTuple):
    """The nodes at one depth of the trie, with one row per node.

    Columns correspond to a node's nearest ancestors, followed by the node itself. For each, the
    arrays hold the forward score, the token count of the best segmentation, and the matching state
    of a piece that starts after that node.
    """

    forward: np.ndarray
    tokens: np.ndarray
    states: np.ndarray
    ends_unknown: np.ndarray

    @classmethod
    def root(cls) -> "TrieLevel":
        """Return the root level, which represents the empty prefix."""
        return cls(
            np.zeros((1, 1)),
            np.zeros((1, 1), int),
            np.array([[_START]]),
            np.array([False]),
        )

    def children(self, model: UnigramModel, edges: np.ndarray) -> "TrieLevel":
        """Build the next level. Each edge packs a parent row and a code point into one integer."""
        parents, code_points = np.divmod(edges, _CODE_POINTS)
        forward, token_counts, states = (
            array[parents, -model.longest_piece :] for array in self[:3]
        )
        states = model.advance(states, code_points)
        piece_scores = model.state_scores[states]
        is_unknown = piece_scores[:, -1] == -math.inf
        piece_scores[is_unknown, -1] = model.unknown_score

        total_scores = forward + piece_scores
        best = np.arange(len(edges)), total_scores.argmax(axis=1)
        is_unknown &= best[1] == total_scores.shape[1] - 1
        unknown_counts = model.unknown_tokens(code_points, self.ends_unknown[parents])
        added_tokens = np.where(is_unknown, unknown_counts, 1)
        return TrieLevel(
            np.column_stack([forward, total_scores[best]]),
            np.column_stack([token_counts, token_counts[best] + added_tokens]),
            np.column_stack([states, np.full(len(edges), _START)]),
            is_unknown,
        )


def _count_long_pre_token(model: UnigramModel, word: str) -> int:
    """Count the tokens in one long pre-token using the Viterbi recurrence in constant memory."""
    unreached = (-math.inf, 0, False)
    window = deque([(0.0, 0, False), *[unreached] * model.longest_piece])
    for start, character in enumerate(word):
        forward, token_count, after_unknown = window.popleft()
        window.append(unreached)
        for offset in range(min(model.longest_piece, len(word) - start)):
            score = model.scores.get(word[start : start + offset + 1])
            if score is None:
                break
            if forward + score > window[offset][0]:
                window[offset] = (forward + score, token_count + 1, False)
        is_unknown = model.scores.get(character, -math.inf) == -math.inf
        if is_unknown and forward + model.unknown_score > window[0][0]:
            added_tokens = model.unknown_tokens(ord(character), after_unknown)
            window[0] = (
                forward + model.unknown_score,
                token_count + int(added_tokens),
                True,
            )
    return window[0][1]


def count_tokens_with_trie(model: UnigramModel, pre_tokens: pa.Array) -> np.ndarray:
    """Count the tokens in each distinct pre-token by building a shared trie level by level."""
    pre_tokens = pre_tokens.cast(pa.string())
    lengths = pc.utf8_length(pre_tokens).to_numpy()
    concatenated = to_bytes_and_offsets(pre_tokens)[0].tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    starts = lengths_to_offsets(lengths)
    counts = np.zeros(len(lengths), np.int64)
    for word_id in np.flatnonzero(lengths > _TRIE_DEPTH):
        counts[word_id] = _count_long_pre_token(model, pre_tokens[word_id].as_py())

    word_ids = np.flatnonzero(lengths <= _TRIE_DEPTH)
    level = TrieLevel.root()
    nodes = np.zeros(len(word_ids), np.int64)
    depth = 0
    while len(word_ids):
        transitions = nodes * _CODE_POINTS + code_points[starts[word_ids] + depth]
        edges, nodes = np.unique(transitions, return_inverse=True)
        level = level.children(model, edges)
        depth = depth + 1
        is_terminal = lengths[word_ids] == depth
        counts[word_ids[is_terminal]] = level.tokens[nodes[is_terminal], -1]
        word_ids = word_ids[~is_terminal]
        nodes = nodes[~is_terminal]
    return counts


def count_tokens(model: UnigramModel, texts: pa.Array) -> np.ndarray:
    """Count the tokens in each text, using a single trie for all texts."""
    words = model.pre_tokens(texts)
    return np.diff(
        lengths_to_offsets(count_tokens_with_trie(model, words.distinct)[words.codes])[
            words.bounds
        ]
    )


def with_token_counts(
    docs: DataFrame, model_path: str, trie_bytes: int = 8 << 20
) -> DataFrame:
    """Add or replace the ``n_tokens`` column with the number of tokens in ``text``.

    ``model_path`` is a SentencePiece model file. One trie is built per ``trie_bytes`` of text, which
    limits task memory without affecting the counts. All rows are preserved, including duplicates.
    Null or empty text has 0 tokens, and long texts and words are never truncated. Ties between
    segmentations are broken in favour of the longest final piece.
    """
    model_file = Path(model_path).read_bytes()

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = UnigramModel(model_file)
        for texts in batches:
            counts = [
                count_tokens(model, texts[chunk])
                for chunk in chunk_slices(texts, trie_bytes)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", token_count(sanitize_text()))
