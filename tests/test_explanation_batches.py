"""Tests for batching and lookup table caching when computing Shapley values on synthetic data."""

import numpy as np
import pyarrow as pa

from duecast.models import scoring, shapley
from tests.test_explanations import make_random_tree


def test_batches_are_processed_lazily_with_cached_lookup_tables(monkeypatch):
    rng = np.random.default_rng(3)
    model = [make_random_tree(rng, 4, branching=1) for _ in range(3)]
    batch = rng.integers(0, 5, (6, 10_000)).astype(float)
    features = pa.StructArray.from_arrays(list(batch), list("abcdef"))
    expected = shapley.contributions(model, batch).T.tolist()

    input_batches = iter([features] * 3)
    output_batches = scoring.iter_contribution_batches(model, input_batches)
    assert next(output_batches).to_pylist() == expected
    with monkeypatch.context() as patch:
        patch.setattr(shapley, "_tabulate", None)
        assert next(output_batches).to_pylist() == expected
    assert len(list(input_batches)) == 1

    monkeypatch.setattr(scoring, "_TABLE_BYTES", 100)
    (combined_batch,) = scoring.iter_contribution_batches(model, iter([features] * 3))
    assert combined_batch.to_pylist() == expected * 3
