"""Join the items of long sequences to a small lookup table without shuffling or exploding them.

Each block of sequences is dictionary-encoded, and Spark joins its distinct items to the broadcast
table. The block passes through the join as a single row holding a slot (dictionary index) for each
position. The slots are then used to look up the joined values.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from duecast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    frugal,
    iter_with_memory_release,
    to_bytes_and_offsets,
    slice_by_size,
    rebatch_by_group,
)
from duecast.session import apply_query_settings

# Keep blocks small: for every core, two Python workers and the JVM each hold several copies.
_BLOCK_ITEMS = 250_000
_BLOCK_SLOT = -1

BatchTransform = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _distinct_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block: a row with the serialized block, then a row per distinct item."""
    for batch in batches:
        lengths = batch["items"].value_lengths().fill_null(0).to_numpy()
        for chunk in slice_by_size(lengths_to_offsets(lengths), _BLOCK_ITEMS):
            items = (
                batch["items"][chunk]
                .flatten()
                .dictionary_encode(null_encoding="encode")
            )
            slot_type = pa.from_numpy_dtype(np.min_scalar_type(len(items.dictionary)))
            slots = items.indices.cast(slot_type)
            slots = pa.ListArray.from_arrays(lengths_to_offsets(lengths[chunk]), slots)
            block = pa.record_batch({"row": batch["row"][chunk], "slots": slots})
            block = pa.array([b"".join([block.schema.serialize(), block.serialize()])])
            distinct = items.dictionary
            columns = {
                "item": pa.concat_arrays([pa.nulls(1, distinct.type), distinct]),
                "slot": np.arange(_BLOCK_SLOT, len(distinct), dtype=np.int32),
                "block": pa.concat_arrays([block, pa.nulls(len(distinct), block.type)]),
            }
            yield pa.record_batch(columns)


def _block_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(batch["slot"].to_numpy() == _BLOCK_SLOT)


def _assemble_block(rows: pa.RecordBatch, compress: bool) -> pa.RecordBatch:
    if not np.array_equal(rows["slot"], np.arange(len(rows)) + _BLOCK_SLOT):
        raise RuntimeError("the broadcast join has reordered the items of a block")
    block = pa.ipc.open_stream(rows["block"][0].as_py()).read_next_batch()
    values = rows["value"][1:].take(block["slots"].flatten())
    row_offsets, (data, byte_offsets) = block[
        "slots"
    ].offsets.to_numpy(), to_bytes_and_offsets(values)
    joined = to_binary_array(data, byte_offsets[row_offsets])
    if compress:
        joined = pa.array(
            map(zstandard.ZstdCompressor().compress, joined.to_pylist()), pa.binary()
        )

    unmatched = np.flatnonzero(values.is_null())
    gap_offsets = np.searchsorted(unmatched, row_offsets)
    gaps = byte_offsets[unmatched] - np.repeat(
        byte_offsets[row_offsets[:-1]], np.diff(gap_offsets)
    )
    gaps = pa.ListArray.from_arrays(gap_offsets, gaps.astype(np.int32))
    return pa.record_batch({"row": block["row"], "joined": joined, "holes": gaps})


def join_sequences(
    rows: DataFrame,
    lookup_df: DataFrame,
    preprocess: BatchTransform = iter,
    row_type: StructType | None = None,
    compress: bool = False,
) -> DataFrame:
    """Map the ``items`` of each ``row`` to their binary ``value`` in ``lookup_df``.

    The join key is ``item``, and the caller must ensure the lookup table is small enough to
    broadcast. To save a worker process, pass any Python step that produces ``row`` and ``items`` as
    ``preprocess``, along with its output ``row_type``.

    Returns ``row``, ``joined`` (the values concatenated in order, as a Zstandard frame if
    ``compress`` is set) and ``holes`` (the byte offsets of unmatched items in the concatenation).
    """

    @frugal
    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_with_memory_release(_distinct_items(preprocess(batches)))

    @frugal
    def assemble_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(rebatch_by_group(batches, _block_starts)):
            for start, end in pairwise([0, *_block_starts(batch)[1:], len(batch)]):
                yield _assemble_block(batch[start:end], compress)

    apply_query_settings(rows.sparkSession)
    slot_schema = StructType().add("item", lookup_df.schema["item"].dataType)
    slot_schema.add("slot", IntegerType()).add("block", BinaryType())
    joined_df = rows.mapInArrow(encode_blocks, slot_schema).join(
        broadcast(lookup_df), "item", "left"
    )
    output_schema = StructType().add("row", row_type or rows.schema["row"].dataType)
    output_schema.add("joined", BinaryType()).add("holes", ArrayType(IntegerType()))
    return joined_df.drop("item").mapInArrow(assemble_blocks, output_schema)
