"""Read and write WARC records as seekable Zstandard bundles with a random-access index::

    <archive>/bundles/<digest>.warc.zst   frames of complete records, followed by a seek table
    <archive>/index/                      record_id -> bundle, frame, offset and length in the frame

Each task writes its own content-addressed bundles, so task retries are safe. Spark commits the
index last, and only the bundles listed in it are part of the archive.
"""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from duecast.llm.batches import chunk_slices
from duecast.llm.joins import broadcast_if_fits
from duecast.llm.seekable import SeekableReader, build_seek_table
from duecast.llm.warc_records import build_page_record, parse_records
from duecast.sources.folders import escape_glob
from duecast.sources.scratch import materialize_as_parquet

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_FRAMES_PER_TASK = 256


class _Frame(NamedTuple):
    compressed: bytes
    size: int
    entries: list[dict]


def _batch_by_size[T](
    items: Iterable[T], get_size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, flushing each once it reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _resolve_bundle_dir(archive_path: str) -> tuple[FileSystem, str]:
    if urlsplit(archive_path).scheme in ("", "file"):
        return LocalFileSystem(), os.path.abspath(
            f"{archive_path.removeprefix('file:')}/bundles"
        )
    return FileSystem.from_uri(f"{archive_path.replace('s3a://', 's3://', 1)}/bundles")


def _build_frames(
    batches: Iterable[pa.RecordBatch], date: str, frame_bytes: int
) -> Iterator[_Frame]:
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    sub_batches = (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["payload"])
    )
    pages = (page for sub_batch in sub_batches for page in sub_batch.to_pylist())
    records = ((page["page_id"], *build_page_record(page, date)) for page in pages)
    for frame_records in _batch_by_size(
        records, lambda record: len(record[2]), frame_bytes
    ):
        content, entries = bytearray(), []
        for page_id, record_id, data in frame_records:
            byte_range = {"offset": len(content), "length": len(data)}
            entries.append({"record_id": record_id, "page_id": page_id, **byte_range})
            content += data
        yield _Frame(compressor.compress(content), len(content), entries)


def _write_bundle(frames: list[_Frame], archive_path: str) -> pa.RecordBatch:
    """Atomically write the frames to a single bundle file and return its index rows."""
    fs, bundle_dir = _resolve_bundle_dir(archive_path)
    fs.create_dir(bundle_dir)
    seek_table = build_seek_table(
        [(len(frame.compressed), frame.size) for frame in frames]
    )
    temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}"
    digest = hashlib.sha256()
    with fs.open_output_stream(temp_path, compression=None) as file:
        for part in [*(frame.compressed for frame in frames), seek_table]:
            file.write(part)
            digest.update(part)
    bundle_name = f"{digest.hexdigest()[:32]}.warc.zst"
    fs.move(temp_path, f"{bundle_dir}/{bundle_name}")
    rows = [
        {**entry, "bundle": bundle_name, "frame": frame_index}
        for frame_index, frame in enumerate(frames)
        for entry in frame.entries
    ]
    return pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column linking each duplicate payload to the first page that has it."""
    pages = pages.selectExpr(
        "CAST(page_id AS LONG) AS page_id",
        "make_valid_utf8(url) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS payload",
    ).withColumn("digest", sha2("payload", 256))
    page_key = struct(isnull("page_id").alias("is_unnumbered"), "page_id", "url")
    originals_df = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = pages.join(
        broadcast_if_fits(materialize_as_parquet(originals_df)), "digest", "left"
    )
    return joined_df.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )


def write_archive(
    pages: DataFrame,
    archive_path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 512 << 10,
    bundle_bytes: int = 64 << 20,
) -> DataFrame:
    """Write a WARC record for each (``page_id``, ``url``, ``html``) row and return the index.

    ``archive_path`` must be a new directory accessible to all executors: a mounted path or a URI
    for a file system that Arrow supports. ``frame_bytes`` is the target uncompressed frame size and
    ``bundle_bytes`` the target compressed bundle size. Larger records are never split. Records are
    timestamped with ``captured_at``, which defaults to the current time.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID (nulls last, ties broken by smallest URL) becomes the response record and the others
    become revisit records. Null ``html`` is written as an empty payload, and a null or empty URL is
    read back as null. Duplicate rows are all written with the same record ID. Other columns are
    ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_frames(batches, date, frame_bytes)
        for bundle in _batch_by_size(
            frames, lambda frame: len(frame.compressed), bundle_bytes
        ):
            yield _write_bundle(bundle, archive_path)

    records_df = _with_originals(pages, min_revisit_bytes)
    records_df.mapInArrow(
        write_bundles, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{archive_path}/index")
    return read_index(pages.sparkSession, archive_path)


def read_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the index mapping ``record_id`` and ``page_id`` to a bundle, frame, offset and length."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{escape_glob(archive_path)}/index"
    )


def _read_ranges(
    ranges_df: DataFrame, archive_path: str, schema: pa.Schema
) -> DataFrame:
    """Read records from byte ranges, decompressing a frame once for all its consecutive ranges."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundle_dir = _resolve_bundle_dir(archive_path)
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
            with fs.open_input_file(f"{bundle_dir}/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_index, frame_rows in groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    byte_ranges = map(itemgetter("offset", "length"), frame_rows)
                    parts = (
                        frame[offset : offset + length]
                        for offset, length in byte_ranges
                    )
                    records = [
                        record for part in parts for record in parse_records(part)
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    sorted_df = ranges_df.sortWithinPartitions("bundle", "frame", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(schema))


def read_archive(
    spark: SparkSession, archive_path: str, payloads: bool = True
) -> DataFrame:
    """Read all records in an archive, splitting a bundle's frames across tasks as needed.

    A revisit record has no ``payload``. It carries the size and digest of the original payload and
    references its response in ``refers_to`` and ``refers_to_record``. Payloads are verified against
    their digests even when they are not returned. A corrupt bundle fails the job.
    """
    index_df = read_index(spark, archive_path)
    frames_df = index_df.groupBy("bundle", "frame").agg(F.sum("length").alias("length"))
    frames_df = materialize_as_parquet(frames_df.withColumn("offset", lit(0)))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, frames_df.count() // _FRAMES_PER_TASK
    )
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    return _read_ranges(
        frames_df.repartitionByRange(num_partitions, "bundle", "frame"),
        archive_path,
        schema,
    )


def fetch_records(ids_df: DataFrame, archive_path: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``ids_df``, reading only the frames needed."""
    ranges_df = read_index(ids_df.sparkSession, archive_path).join(
        ids_df, "record_id", "left_semi"
    )
    return _read_ranges(
        ranges_df.repartition("bundle", "frame"), archive_path, _RECORD_SCHEMA
    )
