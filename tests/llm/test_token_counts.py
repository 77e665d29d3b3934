"""Test trie-based token counts against SentencePiece, using models built in the tests."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from duecast.llm.jobs import get_tokenizer_path
from duecast.llm.token_counts import (
    TrieLevel,
    UnigramModel,
    count_tokens,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_text,
    words,
)
from tests.support import read_table

# Piece types of the SentencePiece file format.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Serialize a unigram model to protobuf, with a normalizer that only escapes spaces."""
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )
        for piece, score, kind in pieces
    )
    trainer_spec = encode_protobuf_field(2, bytes([0x18, 1, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(entries)
        + trainer_spec
        + encode_protobuf_field(
            3, encode_protobuf_field(1, b"identity") + bytes([0x20, 0])
        )
    )


@pytest.fixture(scope="module")
def public_file() -> bytes:
    return Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()


@pytest.fixture(scope="module")
def scores(public_file) -> dict[str, float]:
    """Score the public vocabulary with a few exactly representable values so segmentations tie."""
    tokenizer = SentencePieceProcessor(model_proto=public_file)
    rng = random.Random(1)
    pieces = tokenizer.id_to_piece(list(range(259, len(tokenizer))))
    return {piece: -rng.randint(2, 9) / 2 for piece in pieces}


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_counts_match_sentencepiece(spark, scores, tmp_path, byte_fallback):
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(scores, byte_fallback))
    texts = [
        *EDGE_CASE_TEXTS,
        "𓀀𓀁𓀂 a𓀀 ▁▁x",
        *(make_text(seed, 80) for seed in range(20)),
    ]
    texts += [
        sep.join(words(size, 30))[:size] for size in range(60, 99) for sep in ("", "𓀀𓀁")
    ]
    tokenizer = SentencePieceProcessor(model_file=str(path))
    counts_df = with_token_counts(
        make_documents_df(spark, texts), str(path), trie_bytes=3_000
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        len(tokenizer.encode(text or "")) for text in texts
    ]


def test_shared_prefix_is_scored_once(public_file, monkeypatch):
    original_children, nodes = TrieLevel.children, []

    def record_nodes(level, model, edges):
        nodes.extend(edges)
        return original_children(level, model, edges)

    monkeypatch.setattr(TrieLevel, "children", record_nodes)
    count_tokens(UnigramModel(public_file), pa.array(["count counts", "counted count"]))
    assert len(nodes) == len("▁count") + len("s") + len("ed")


def test_counts_for_bpe_model_approximate_sentencepiece(public_file, small_tables):
    texts = read_table(small_tables, "documents")["text"].to_pylist()
    expected_total = sum(
        map(len, SentencePieceProcessor(model_proto=public_file).encode(texts))
    )
    counts = count_tokens(UnigramModel(public_file), pa.array(texts))
    assert counts.sum() == pytest.approx(expected_total, rel=0.05)


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        UnigramModel(
            serialize_unigram_model({"a▁b": -1.5, "a": -2.5}, byte_fallback=False)
        )


def test_handles_duplicates_column_conflicts_and_empty_input(spark):
    docs = make_documents_df(spark, ["the", "the", None], ids=[1, 1, None]).selectExpr(
        "*", "'x' N_TOKENS"
    )
    counts_df = with_token_counts(docs, get_tokenizer_path("piece_bpe_32k.model"))
    assert sorted(row[-1] for row in counts_df.collect()) == [0, 1, 1]
    assert len(counts_df.columns) == len(docs.columns)
    assert with_token_counts(
        make_documents_df(spark, []), get_tokenizer_path("piece_bpe_32k.model")
    ).isEmpty()
