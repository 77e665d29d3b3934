"""Byte-level BPE encoding via a word lookup table, and decoding via a vocabulary lookup table.

Texts are pre-tokenized into words and counted, so each distinct word in the corpus is tokenized
once. The token ids are then joined back to the word positions. The most frequent words, up to a
byte budget, use a broadcast join, which keeps hot keys out of the shuffle. Only rare words use a
shuffle join; their ids are then inserted into the gaps left by the broadcast join.
"""

import json
import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    desc,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Tokenizer

from duecast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    chunk_slices,
    frugal,
    iter_with_memory_release,
)
from duecast.llm.bpe_words import split_bpe_words
from duecast.llm.columns import pack_row, unpack_row, sanitize_text
from duecast.llm.joins import BROADCAST_BYTES, ROW_OVERHEAD_BYTES
from duecast.llm.sequence_join import join_sequences
from duecast.session import apply_query_settings
from duecast.sources.scratch import materialize_as_parquet

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onward.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteLevelBpe:
    """A byte-level BPE loaded from a ``tokenizers`` file, with truncation and padding disabled."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes()) | {
            "truncation": None,
            "padding": None,
        }
        if not self._encodes_words_independently(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.definition = json.dumps(config, ensure_ascii=False).encode()

        remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
        unicode_to_byte = dict(enumerate(remapped_bytes, 0x100))
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.pieces = added_tokens | {
            token_id: piece.translate(unicode_to_byte).encode("latin-1")
            for piece, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        # Token ids are serialized as bytes, using the smallest integer type that fits.
        self.id_type = np.dtype("<u2" if max(self.pieces) < 2**16 else "<u4")

    @staticmethod
    def _encodes_words_independently(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and not config["model"].get("dropout")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                len(split_bpe_words(pa.array([token["content"]])).values) == 1
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config["added_tokens"]
            )
        )

    def piece_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per vocabulary entry: token id as ``item``, token bytes as ``value``."""
        ids = pa.array(self.pieces.keys(), pa.int32())
        return spark.createDataFrame(
            pa.table({"item": ids, "value": list(self.pieces.values())})
        )


@frugal
def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        counts = split_bpe_words(batch["text"]).values.value_counts()
        yield pa.record_batch(counts.flatten(), ["item", "occurrences"])


def build_word_table(docs: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Return each distinct word (``item``) with its ``occurrences`` and packed ids (``value``)."""
    definition, id_type = bpe.definition, bpe.id_type

    @arrow_udf("binary")
    @frugal
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(definition)
        # Disable the cache: distinct words never hit it, and its memory would outlive the task.
        tokenizer.model._resize_cache(0)
        for words in iter_with_memory_release(batches):
            encodings = tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            packed_ids = np.fromiter(chain.from_iterable(ids), id_type)
            yield to_binary_array(
                packed_ids, id_type.itemsize * lengths_to_offsets(list(map(len, ids)))
            )

    texts_df = docs.select(sanitize_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "item string, occurrences long"
    )
    word_counts_df = partial_counts_df.groupBy("item").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return word_counts_df.withColumn("value", encode_words("item"))


def _fits_broadcast(word_table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate for the lowest frequency cutoff whose words fit in ``max_bytes``."""
    row_bytes = octet_length("item") + octet_length("value") + ROW_OVERHEAD_BYTES
    histogram = word_table.groupBy("occurrences").agg(F.sum(row_bytes).alias("bytes"))
    max_rows = max_bytes // ROW_OVERHEAD_BYTES
    histogram = histogram.orderBy(desc("occurrences")).limit(max_rows + 1).toArrow()
    excluded_counts = histogram["occurrences"].to_numpy()[
        histogram["bytes"].to_numpy().cumsum() > max_bytes
    ]
    return col("occurrences") > int(excluded_counts.max(initial=0))


def _find_rare_words(df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Explode ``text`` into words not in ``frequent_df``, with positions and the other columns."""
    frequent_words = frequent_df.select("item").toArrow()["item"].combine_chunks()

    @frugal
    def extract_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            words = split_bpe_words(batch["text"])
            offsets = words.offsets.to_numpy()
            rare_indices = np.flatnonzero(
                pc.invert(pc.is_in(words.values, frequent_words))
            )
            row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
            result = batch.drop_columns("text").take(row_indices)
            result = result.append_column(
                "position", pa.array(rare_indices - offsets[row_indices])
            )
            yield result.append_column("item", words.values.take(rare_indices))

    schema = f"{df.drop('text').schema.toDDL()}, position long, item string"
    return df.mapInArrow(extract_rare_words, schema)


def _pre_tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], 1100 << 10)
    ):
        yield pa.record_batch(
            {"row": batch["row"], "items": split_bpe_words(batch["text"])}
        )


def _join_token_ids(
    docs: DataFrame, bpe: ByteLevelBpe, broadcast_bytes: int
) -> DataFrame:
    """Look up the token ids for each ``row``.

    ``joined`` holds the frequent-word ids, ``fillings`` the rare-word ids and ``holes`` the offsets
    at which to insert them.
    """
    apply_query_settings(docs.sparkSession)
    word_table = materialize_as_parquet(build_word_table(docs, bpe))
    is_frequent = _fits_broadcast(word_table, broadcast_bytes)
    frequent_df, rare_df = (
        word_table.filter(c).select("item", "value")
        for c in (is_frequent, ~is_frequent)
    )

    # Identical texts have the same rare-word ids; the id hash only prevents skew from duplicates.
    join_keys = {"id_hash": F.hash("doc_id"), "text_hash": xxhash64("text")}
    packed_df = pack_row(docs, **join_keys, text=sanitize_text())
    rare_ids_df = materialize_as_parquet(
        _find_rare_words(packed_df.drop("row"), frequent_df)
        .join(rare_df.hint("merge"), "item")
        .repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(
            sort_array(collect_set(struct("position", "value")))["value"].alias(
                "fillings"
            )
        )
    )
    passthrough = struct(*join_keys, col("row").dropFields("text").alias("row"))
    packed_df = packed_df.select(passthrough.alias("row"), "text")
    frequent_ids_df = join_sequences(
        packed_df, frequent_df, _pre_tokenize_batches, compress=True
    )
    # Force a shuffle. With few or no rare words Spark would skip it, and every task would then
    # start the Python workers for the upstream and downstream steps at the same time.
    repartitioned_df = frequent_ids_df.select("row.*", "joined", "holes").repartition(
        *join_keys
    )
    return repartitioned_df.join(rare_ids_df, list(join_keys), "left")


def _fill_rare_word_ids(
    id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["joined"], 320 << 10)
    ):
        ids_per_row = []
        for row in batch.select(["joined", "holes", "fillings"]).to_pylist():
            frequent_ids = decompressor.decompress(row["joined"])
            segments = (
                frequent_ids[start:end]
                for start, end in pairwise([0, *row["holes"], None])
            )
            pairs = zip(segments, [*(row["fillings"] or ()), b""], strict=True)
            ids_per_row.append(np.frombuffer(b"".join(map(b"".join, pairs)), id_type))
        ids = np.concatenate(ids_per_row).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids_per_row))), ids
        )
        yield pa.record_batch({"row": batch["row"], "ids": ids})


def _token_ids_schema(joined_df: DataFrame) -> StructType:
    return StructType([joined_df.schema["row"]]).add("ids", ArrayType(IntegerType()))


def _decoded_text_column() -> Column:
    return sanitize_text(col("joined").cast("string")).alias("text")


def encode(
    docs: DataFrame, bpe: ByteLevelBpe, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Replace ``text`` with token ``ids`` that exactly match the tokenizer's output.

    Special tokens are not added, but any that appear in the text are encoded. All rows are
    preserved, even with a null or duplicate ``doc_id``, as are all other columns except an existing
    ``ids``. Null or empty text produces no ids, and long text is not truncated. ``broadcast_bytes``
    controls which words are shuffled and does not affect the result.
    """
    joined_df = _join_token_ids(docs, bpe, broadcast_bytes)
    return unpack_row(
        joined_df.mapInArrow(
            partial(_fill_rare_word_ids, bpe.id_type), _token_ids_schema(joined_df)
        ),
        "ids",
    )


def decode(encoded_df: DataFrame, bpe: ByteLevelBpe) -> DataFrame:
    """Decode ``ids``, including special tokens, into ``text``, overwriting that column if present.

    All rows are preserved. Null or empty arrays produce an empty string, null and unknown ids are
    skipped, and invalid UTF-8 sequences become U+FFFD.
    """
    vocab_df = bpe.piece_table(encoded_df.sparkSession)
    joined_df = join_sequences(
        pack_row(encoded_df, items=col("ids").cast("array<int>")), vocab_df
    )
    return unpack_row(joined_df.select("row", _decoded_text_column()), "text")


def encode_and_decode(
    docs: DataFrame, bpe: ByteLevelBpe, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode and then decode. Cheaper than separate calls because the ids stay in one worker."""
    joined_df = _join_token_ids(docs, bpe, broadcast_bytes)
    id_type = bpe.id_type

    def prepare_decode_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _fill_rare_word_ids(id_type, batches):
            yield pa.record_batch(
                {"row": batch.to_struct_array(), "items": batch["ids"]}
            )

    vocab_df = bpe.piece_table(docs.sparkSession)
    decoded_df = join_sequences(
        joined_df,
        vocab_df,
        prepare_decode_batches,
        row_type=_token_ids_schema(joined_df),
    )
    return unpack_row(decoded_df.select("row.*", _decoded_text_column()), "ids", "text")
