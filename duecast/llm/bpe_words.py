"""Split texts into words that a byte-level BPE tokenizer encodes independently of each other.

Texts are split only at boundaries that the tokenizer's own pre-tokenizer is guaranteed to use in
any Unicode version: at the start of whitespace, and between a letter and punctuation. The tokenizer
applies any finer splits itself, so skipping an ambiguous boundary only yields a longer word and
never changes a token id.
"""

import string

import numpy as np
import pyarrow as pa

from duecast.llm.batches import to_binary_array, chunk_slices, to_bytes_and_offsets

_LETTER, _SPACE, _PUNCTUATION = 1, 2, 3
_CHAR_CLASS_MEMBERS = {
    _LETTER: string.ascii_letters,
    _SPACE: string.whitespace,
    _PUNCTUATION: '!"#$%&()*,.:;?',
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, members in _CHAR_CLASS_MEMBERS.items()
            if chr(byte) in members
        ),
        0,
    )
    for byte in range(256)
)
# UTF-8 byte values: the second-to-last bytes of all non-ASCII whitespace; the lead byte of U+00C0 to
# U+00FF; and the second bytes of U+00D7 and U+00F7, the only non-letters in that range.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_ACCENTED_LEAD_BYTE = 0xC3
_MATH_OPERATOR_BYTES = (0x97, 0xB7)
# Boundary detection needs about ten times the text size in memory, so it runs in chunks.
_PRE_TOKENIZE_CHUNK_BYTES = 256 << 10


def split_bpe_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words whose concatenation reproduces the original text."""
    chunks = [
        texts[chunk_slice]
        for chunk_slice in chunk_slices(texts, _PRE_TOKENIZE_CHUNK_BYTES)
    ] or [texts]
    return pa.concat_arrays(list(map(_pre_tokenize_chunk, chunks)))


def _pre_tokenize_chunk(texts: pa.Array) -> pa.ListArray:
    data, text_offsets = to_bytes_and_offsets(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    candidates = (
        np.flatnonzero((char_classes[1:] >= _SPACE) & (char_classes[:-1] != _SPACE)) + 1
    )
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    maybe_after_space = (prev_byte >= 0x80) & np.isin(
        prev2_byte, _MULTIBYTE_SPACE_BYTES
    )
    after_accented = (prev2_byte == _ACCENTED_LEAD_BYTE) & ~np.isin(
        prev_byte, _MATH_OPERATOR_BYTES
    )
    after_letter = (char_classes[candidates - 1] == _LETTER) | after_accented

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        char_classes[candidates] == _SPACE, ~maybe_after_space, after_letter
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).view(pa.string())
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)
