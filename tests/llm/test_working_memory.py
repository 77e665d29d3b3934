"""Test the memory overhead of encoding and training beyond their input. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duecast.llm import bpe, sequence_join
from duecast.llm.bpe_words import split_bpe_words
from duecast.llm.classifier_chain import Features, fit_chain

TEXTS = pa.array(
    [f"text {number}, " + "of a few short words " * 100 for number in range(2_000)]
)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_word_splitting_uses_less_memory_than_input_batch():
    words, peak = measure_peak_memory(lambda: split_bpe_words(TEXTS))
    assert pc.binary_join(words, "") == TEXTS and peak < TEXTS.nbytes
    assert len(split_bpe_words(TEXTS[:0])) == 0


def test_batch_passes_through_sequence_join_in_small_blocks():
    batch = pa.record_batch({"row": range(len(TEXTS)), "text": TEXTS})
    output_batches = sequence_join._distinct_items(bpe._pre_tokenize_batches([batch]))
    blocks = [output_batch["block"][0].as_py() for output_batch in output_batches]
    row_ids = [pa.ipc.open_stream(block).read_next_batch()["row"] for block in blocks]
    assert pa.concat_arrays(row_ids).to_pylist() == list(range(len(TEXTS)))
    assert max(map(len, blocks)) < TEXTS.nbytes / 8


def test_fit_chain_does_not_copy_features():
    rows, columns = (
        part.astype(np.int32) for part in np.divmod(np.arange(6_000_000), 2_000)
    )
    labels = np.arange(3_000) % 50 == 0
    columns[np.flatnonzero(labels) * 2_000] = 5_000
    features = Features(3_000, rows, columns, np.ones(len(rows), np.float32))
    folds = np.arange(3_000) % 3
    (_, oof_probs), peak = measure_peak_memory(
        lambda: fit_chain(features, labels[:, None], folds)
    )
    assert np.array_equal(oof_probs[:, 0] > 0.5, labels) and peak < columns.nbytes
