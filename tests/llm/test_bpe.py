"""Tests of BPE word-table encoding and piece-table decoding against the ``tokenizers`` library."""

import random

import pytest
from tokenizers import Tokenizer

from duecast.llm import batches, bpe, sequence_join
from duecast.llm.jobs import load_bpe_tokenizer, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents_df

# Fragments that exercise the pre-tokenizer's boundary rules when combined into random texts.
FRAGMENTS = [
    *"aZéà×÷Ā東𐐀𞤀1²٣_.,!<|>'’-😀\u0301\x00\x1c\x7f\u180e\u200b\ufeff\U00031350",
    *" \n\t\r\x0b\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000",
    *[" ", "  ", "'s", "'ll", "'T", "the", "<|endoftext|>", "endoftext"],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer():
    return load_bpe_tokenizer()


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 3_000, 10**8], ids=["none", "some", "all"]
)
def test_token_ids_match_reference_for_any_broadcast_size(
    spark, library, tokenizer, broadcast_bytes, setting, monkeypatch
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(sequence_join, "_BLOCK_ITEMS", 2_000)
    rng = random.Random(broadcast_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=30)) for _ in range(1_500)),
    ]
    encoded = bpe.encode(make_documents_df(spark, texts), tokenizer, broadcast_bytes)
    actual = sorted(
        bpe.decode(encoded, tokenizer).select("doc_id", "ids", "text").collect()
    )
    expected = [
        (i, library.encode(text or "").ids, text or "") for i, text in enumerate(texts)
    ]
    assert actual == expected


def test_word_table_has_one_row_per_word(spark, tokenizer):
    table = bpe.build_word_table(
        make_documents_df(spark, ["to be, to be", "to be"]), tokenizer
    )
    counts = sorted(table.select("item", "occurrences").collect())
    assert counts == [(" be", 3), (" to", 1), (",", 1), ("to", 2)]


def test_decode_matches_reference_for_arbitrary_token_ids(spark, library, tokenizer):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(90, 256), 50_256, 60_000], k=12) for _ in range(2_000)
    ]
    rows = [*enumerate(sequences), (9_000, None), (9_001, []), (9_002, [None, 64])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = bpe.decode(encoded.selectExpr("*", "1 AS text", "2 AS joined"), tokenizer)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert collect_by_doc_id(decoded, "text") == [*expected, "", "", "a"]
    assert decoded.columns == ["doc_id", "ids", "joined", "text"]


def test_preserves_rows_with_duplicate_or_null_doc_ids(spark, library, tokenizer):
    ids = [1, 1, 1, None, None]
    texts = ["a rare b", "a rare b", "a other", "a x", "a y"]
    docs = make_documents_df(spark, texts, ids).selectExpr(
        "*", "1 AS item", "2 AS row", "3 AS ids"
    )
    actual = bpe.encode_and_decode(docs, tokenizer, broadcast_bytes=60).collect()
    expected = [
        (id_, 1, 2, library.encode(text).ids, text) for id_, text in zip(ids, texts)
    ]
    assert sorted(((row[0], *row[4:]) for row in actual), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
        ).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteLevelBpe(get_tokenizer_path("word_bpe_49k.json"))
