"""A chain of linear text classifiers, each using word features and earlier models' probabilities.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2011). Later models are
trained on out-of-fold predictions for the earlier categories, rather than on true labels or
overconfident in-sample probabilities, so that their training inputs match what they receive at
inference time.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecast.llm.words import PUNCTUATION_SPLIT_RULE, hash_words, split_words

NUM_HASHED_FEATURES = 1 << 22
# Word prefixes of these lengths are also features, to generalise to unseen inflections.
_STEM_LENGTHS = (4, 6)
# Shorter texts are normalised as if they had this length, which caps the weight of a single word.
_SHORT_TEXT_WORDS = 100
# A word feature is selected if it is this many times as frequent in its category as in other texts.
_MIN_LIFT = 6.0
_REG_PARAM = 0.1
_STEPS, _MEMORY = 200, 10
_ENTRIES_PER_CHUNK = 1 << 18


class Features(NamedTuple):
    """A sparse feature matrix for ``count`` texts, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, column_mask: np.ndarray | None = None) -> "Features":
        """Hash the words and stems of complete texts; ``column_mask`` selects the columns to compute."""
        words = split_words(texts, PUNCTUATION_SPLIT_RULE)
        lengths = np.diff(words.bounds)
        row_keys = np.repeat(np.arange(len(texts)) * NUM_HASHED_FEATURES, lengths)
        vocabulary = pc.utf8_lower(words.distinct.cast(pa.string()))
        stems = (
            pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS
        )
        keys = []
        for hash_offset, terms in enumerate([vocabulary, *stems]):
            terms = terms.cast(pa.binary()).dictionary_encode()
            columns = (
                hash_words(terms.dictionary.to_numpy(zero_copy_only=False))
                + hash_offset
            ) % NUM_HASHED_FEATURES
            columns = columns.astype(np.int32)[terms.indices.to_numpy()]
            selected = (
                slice(None)
                if column_mask is None
                else column_mask[columns][words.codes]
            )
            keys.append(row_keys[selected] + columns[words.codes[selected]])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows, columns = (
            indices.astype(np.int32) for indices in np.divmod(keys, NUM_HASHED_FEATURES)
        )
        values = counts / np.maximum(lengths / _SHORT_TEXT_WORDS, 1)[rows]
        return cls(len(texts), rows, columns, np.log1p(values, dtype=np.float32))

    def occurrences(self, columns: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each column over the texts selected by ``row_mask``."""
        counts = np.zeros(NUM_HASHED_FEATURES, np.min_scalar_type(self.count))
        for start in range(0, len(self.rows), _ENTRIES_PER_CHUNK):
            chunk = slice(start, start + _ENTRIES_PER_CHUNK)
            np.add.at(
                counts,
                self.columns[chunk][row_mask[self.rows[chunk]]],
                counts.dtype.type(1),
            )
        return counts[columns]

    def project(self, columns: np.ndarray) -> "Features":
        """Select the given columns and reindex them in the given order."""
        column_map = np.zeros(NUM_HASHED_FEATURES, np.min_scalar_type(len(columns)))
        column_map[columns] = np.arange(1, len(columns) + 1)
        selected = np.flatnonzero((column_map > 0)[self.columns])
        reindexed = column_map[self.columns[selected]].astype(np.int32) - 1
        return Features(
            self.count, self.rows[selected], reindexed, self.values[selected]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class ChainLink(NamedTuple):
    """A logistic model over selected word ``columns``, an intercept and earlier links' outputs."""

    columns: np.ndarray
    word_weights: np.ndarray
    chain_weights: np.ndarray

    def predict(self, features: Features, chain_inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of this link's category for each text."""
        word_margins = features.project(self.columns).times(self.word_weights)
        return _sigmoid(word_margins + chain_inputs @ self.chain_weights)


def _minimise(objective: Callable, point: np.ndarray) -> np.ndarray:
    """Minimise a convex objective using L-BFGS with a backtracking line search.

    ``objective`` must return the loss and its gradient.
    """
    history: deque = deque(maxlen=_MEMORY)
    loss, gradient = objective(point)
    for _ in range(_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (trial := objective(point + direction))[
            0
        ] > loss + gradient @ direction / 1e4:
            direction /= 2
        if loss - trial[0] <= 1e-7 * loss:
            break
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point


def _fit_link(
    features: Features,
    chain_inputs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> ChainLink:
    """Fit logistic regression on the ``train_mask`` rows, scaling each word by its log-count ratio."""
    if not (train_mask & labels).any():
        always_negative_weights = np.append(
            -np.inf, np.zeros(chain_inputs.shape[1] - 1)
        )
        return ChainLink(np.empty(0, np.int32), np.empty(0), always_negative_weights)
    columns, pos_counts = np.unique(
        features.columns[(train_mask & labels)[features.rows]], return_counts=True
    )
    neg_counts = features.occurrences(columns, train_mask & ~labels)
    prior_odds = ((train_mask & labels).sum() + 1) / ((train_mask & ~labels).sum() + 1)
    lift = (pos_counts + 0.5) / (neg_counts * prior_odds + 0.5)
    columns = columns[lift >= _MIN_LIFT]
    scales = np.log(lift[lift >= _MIN_LIFT])
    word_matrix = features.project(columns)
    num_cols = len(columns)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            word_matrix.times(scales * weights[:num_cols])
            + chain_inputs @ weights[num_cols:]
        )
        loss = train_mask @ (np.logaddexp(0, margins) - labels * margins)
        errors = train_mask * (_sigmoid(margins) - labels)
        word_grad = scales * np.bincount(
            word_matrix.columns, word_matrix.values * errors[word_matrix.rows], num_cols
        )
        gradient = np.concatenate([word_grad, errors @ chain_inputs])
        return (
            loss + _REG_PARAM * weights @ weights / 2,
            gradient + _REG_PARAM * weights,
        )

    weights = _minimise(loss_and_gradient, np.zeros(num_cols + chain_inputs.shape[1]))
    return ChainLink(columns, scales * weights[:num_cols], weights[num_cols:])


def fit_chain(
    features: Features, labels: np.ndarray, folds: np.ndarray
) -> tuple[list[ChainLink], np.ndarray]:
    """Fit one link per boolean ``labels`` column; return the links and out-of-fold probabilities."""
    links = []
    chain_inputs = np.ones((features.count, 1))
    for target in labels.T:
        oof_probs = np.zeros(features.count)
        for fold in np.unique(folds):
            fold_model = _fit_link(features, chain_inputs, target, folds != fold)
            oof_probs[folds == fold] = fold_model.predict(features, chain_inputs)[
                folds == fold
            ]
        links.append(
            _fit_link(features, chain_inputs, target, np.ones(features.count, bool))
        )
        chain_inputs = np.column_stack([chain_inputs, oof_probs])
    return links, chain_inputs[:, 1:]


def predict_chain(links: Sequence[ChainLink], features: Features) -> np.ndarray:
    """Predict the probability of each link's category for each text."""
    chain_inputs = np.ones((features.count, 1))
    for link in links:
        chain_inputs = np.column_stack(
            [chain_inputs, link.predict(features, chain_inputs)]
        )
    return chain_inputs[:, 1:]
