"""Arrow utilities for Spark tasks: raw buffer access, chunking by size and rebatching by key."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    mask = np.ones(len(keys), bool)
    mask[1:] = keys[1:] != keys[:-1]
    return mask


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_by_size(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group the runs defined by ``offsets`` into slices with a total length of about ``size``."""
    starts = np.flatnonzero(run_start_mask(offsets[:-1] // size)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(offsets) - 1]))


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about ``size`` bytes each, to limit intermediate array size."""
    return slice_by_size(to_bytes_and_offsets(texts)[1], size)


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def iter_with_memory_release[T](batches: Iterable[T]) -> Iterator[T]:
    """Yield the batches unchanged, releasing unused memory after each one.

    Spark reuses Python workers in rotation, so each would otherwise retain the peak memory of
    every step.
    """
    for batch in batches:
        yield batch
        release_memory()


def frugal[T, U](
    step: Callable[[Iterable[T]], Iterator[U]],
) -> Callable[[Iterable[T]], Iterator[U]]:
    """Decorate a batch function to release unused memory once its locals go out of scope.

    Idle workers stay alive and count toward executor memory during all later steps.
    """

    @wraps(step)
    def wrapper(batches: Iterable[T]) -> Iterator[U]:
        yield from step(batches)
        release_memory()

    return wrapper


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    find_group_starts: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to a small multiple of ``CHUNK_BYTES`` without splitting contiguous groups.

    ``find_group_starts`` returns the indices of the rows in a batch known to start a group.
    """
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= CHUNK_BYTES and len(starts := find_group_starts(batch)):
            if (
                complete_groups := pa.concat_batches([*buffered, batch[: starts[-1]]])
            ).num_rows:
                yield complete_groups
            buffered = [batch[starts[-1] :]]
            buffered_bytes = 0
        elif batch.num_rows:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. Input must be sorted by ``key``."""

    def find_key_boundaries(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(run_start_mask(batch[key].to_numpy()))[1:]

    return rebatch_by_group(batches, find_key_boundaries)
