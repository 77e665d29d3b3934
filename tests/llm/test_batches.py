"""Tests for worker memory cleanup after a task. All texts are synthetic."""

import weakref

import numpy as np
import pyarrow as pa

from duecast.llm import batches, toxicity


def test_releases_memory_after_generator_locals_are_freed(monkeypatch):
    weak_refs, alive_at_release = [], []
    monkeypatch.setattr(
        batches,
        "release_memory",
        lambda: alive_at_release.append(weak_refs[0]() is not None),
    )

    @batches.frugal
    def lookup_values(indices):
        table = np.arange(10)
        weak_refs.append(weakref.ref(table))
        for index in indices:
            yield int(table[index])

    assert list(lookup_values([2, 5])) == [2, 5] and alive_at_release == [False]


def test_toxicity_feature_extraction_releases_memory(monkeypatch):
    release_calls = []
    monkeypatch.setattr(batches, "release_memory", lambda: release_calls.append(1))
    (batch,) = toxicity._extract_feature_batches(
        [pa.record_batch({"draw": [1], "text": ["a few words"]})]
    )
    assert len(batch) == 1 and release_calls == [1]
