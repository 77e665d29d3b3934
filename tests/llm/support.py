"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(count))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def make_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Leading and trailing \t\r\n\x0b\x0c ",
    "naïve Straße ΟΔΟΣ İstanbul 東京 👩‍👩‍👧 e\u0301 \x00 a\xa0b \u2028 c\x85 \x1c d",
    "x" * 5_000,
    "\n".join(make_text(line, 12) for line in range(2_000)),
    "same same same same same same same",
    "same same same same same same same",
]


def make_document_table(
    texts: Iterable[str | None], ids=None, sources=None
) -> pa.Table:
    texts = list(texts)
    char_counts = [text and len(text) or None for text in texts]
    sources = sources or ["web"] * len(texts)
    columns = [
        ids or range(len(texts)),
        texts,
        [None] * len(texts),
        sources,
        char_counts,
    ]
    return pa.table(list(map(list, columns)), DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, texts: Iterable, ids=None, sources=None
) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, ids, sources)).repartition(
        3
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path_glob}'")
        return pa.table(conn.sql(query))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out
