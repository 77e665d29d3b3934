"""Vectorized word tokenization that avoids creating a Python object per word."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from duecast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Split on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_SPLIT_RULE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_SPLIT_RULE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class EncodedWords(NamedTuple):
    """The words of text ``i`` are ``distinct[codes[bounds[i] : bounds[i + 1]]]``, in UTF-8."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> np.ndarray:
        """Return the distinct words as ``bytes``."""
        return self.distinct.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array, split_rule: bytes) -> EncodedWords:
    """Tokenize non-null texts into dictionary-encoded words, lowercasing A-Z."""
    data, offsets = to_bytes_and_offsets(texts)
    normalized = np.frombuffer(data.tobytes().translate(split_rule), np.uint8)
    in_word = normalized != _SPACE
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = to_binary_array(
        normalized[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def hash_words(words: Iterable[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word, stable across processes."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
