"""Tests for WARC archives: lossless round trip, file format compatibility and random access.

The pages and the file corruption are synthetic.
"""

import struct
from datetime import UTC, datetime
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PythonException

from duecast.llm.warc import fetch_records, read_archive, read_index, write_archive
from tests.llm.support import EDGE_CASE_TEXTS, make_text

DATE = datetime(2020, 1, 2, tzinfo=UTC)
SMALL_SIZE_LIMITS = {"frame_bytes": 4_000, "bundle_bytes": 9_000}
HTML_BODIES = [
    *EDGE_CASE_TEXTS,
    "x\r\n\r\nWARC/1.1\r\n\r\n",
    *(make_text(seed, 60) for seed in range(150)),
]
PAGES = [(i, f"https://example.com/{i}", html) for i, html in enumerate(HTML_BODIES)]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.selectExpr("*", "1 AS digest", "2 AS original").coalesce(2)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web") / "an archive [1]"
    write_archive(make_pages_df(spark, PAGES), str(folder), DATE, **SMALL_SIZE_LIMITS)
    return folder


def test_round_trip_preserves_all_pages(spark, archive):
    records = read_archive(spark, str(archive))
    actual = records.select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest"
    ).collect()
    payloads = [(html or "").encode() for html in HTML_BODIES]
    assert sorted(actual) == [
        (i, url, payloads[i], len(payloads[i]), sha256(payloads[i]).hexdigest())
        for i, url, _ in PAGES
    ]


def test_bundles_are_valid_zstd_and_seek_table_matches_index(spark, archive):
    index = read_index(spark, str(archive)).orderBy("frame", "offset").toPandas()
    assert (
        index.bundle.nunique() > 3 and index.frame.max() > 2 and index.offset.max() > 0
    )
    for name, rows in index.groupby("bundle"):
        data = (archive / "bundles" / name).read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", data[-9:])
        sizes = list(struct.iter_unpack("<II", data[-9 - 8 * n_frames : -9]))
        assert (magic, n_frames) == (0x8F92EAB1, rows.frame.max() + 1)

        records = []
        for row in rows.itertuples():
            start = sum(size for size, _ in sizes[: row.frame])
            frame = zstandard.decompress(data[start : start + sizes[row.frame][0]])
            records.append(frame[row.offset : row.offset + row.length])
            assert len(frame) == sizes[row.frame][1]
            assert f"WARC-Record-ID: <{row.record_id}>".encode() in records[-1][:200]
        reader = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert reader.readall() == b"".join(records)


def test_rerun_is_deterministic_and_fetch_reads_only_required_frames(
    spark, archive, tmp_path
):
    folder = f"file://{tmp_path}"
    index = write_archive(
        make_pages_df(spark, PAGES), folder, DATE, **SMALL_SIZE_LIMITS
    )
    assert sorted(index.collect()) == sorted(read_index(spark, str(archive)).collect())

    index_entry = index.where("frame = 2 AND offset > 0").first()
    with open(tmp_path / "bundles" / index_entry.bundle, "r+b") as bundle:
        bundle.seek(50)
        bundle.write(b"damage to the first frame")
    (record,) = fetch_records(
        spark.createDataFrame([index_entry] * 2), folder
    ).collect()
    assert record.payload.decode() == HTML_BODIES[index_entry.page_id]
    with pytest.raises(PythonException, match="ZstdError"):
        read_archive(spark, folder).collect()


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    long, short = "é" * 50, "x" * 99
    rows = [
        (7, None, long),
        (3, "a\r\nWARC-Type: é", long),
        (None, "", long),
        (7, None, long),
    ]
    rows += [(1, "b", short), (2, "b", short)]
    write_archive(make_pages_df(spark, rows), str(tmp_path))
    records = sorted(
        read_archive(spark, str(tmp_path)).collect(), key=lambda row: str(row.page_id)
    )
    assert [
        (r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes) for r in records
    ] == [
        (1, "b", "response", None, 99),
        (2, "b", "response", None, 99),
        (3, "a%0D%0AWARC-Type:%20%C3%A9", "response", None, 100),
        *[(7, None, "revisit", 3, 100)] * 2,
        (None, None, "revisit", 3, 100),
    ]
    response, revisit = records[2:4]
    assert (revisit.refers_to_record, revisit.payload) == (response.record_id, None)
    assert revisit.payload_digest == response.payload_digest


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0
