"""Tests that compare encoding by distinct word with SentencePiece's encoding of whole documents."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from linewatch.llm import queries
from linewatch.llm.sentence_pieces import decode, encode, respects_word_boundaries
from linewatch.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def tokenize_with_library(model_path, rows) -> list[tuple]:
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    encoded = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    return [(doc_id, ids, tokenizer.decode(ids)) for doc_id, ids in encoded]


def test_query_matches_sentencepiece(spark, corpus, medium_dir, model_path):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in tokenize_with_library(
            model_path, corpus.select("doc_id", "text").collect()
        )
    ]
    assert_rows(queries.sentence_piece_digests(spark, medium_dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_edge_case_rows(odd_docs, model_path, block_bytes):
    encoded = encode(odd_docs, model_path, decoded=True, block_bytes=block_bytes)
    assert_rows(encoded, tokenize_with_library(model_path, EDGE_CASE_DOCUMENTS))


def test_encodes_random_whitespace_markers_and_rare_characters(spark, model_path):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "   ",
        " " * 17,
        "▁",
        "\r",
        "\n",
        "\t",
        ";",
        "the",
        "ing",
        "\U00010348",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(3000)
    ]
    expected = [row[:2] for row in tokenize_with_library(model_path, rows)]
    assert_rows(encode(make_documents(spark, rows), model_path), expected)


def test_invalid_utf8_encoding_matches_sentencepiece(spark, model_path):
    # Synthetic text containing invalid UTF-8.
    invalid_utf8 = b"a\xff b\xfe\xe2\x96 c"
    docs = spark.sql(
        f"SELECT 1L AS doc_id, CAST(X'{invalid_utf8.hex()}' AS STRING) AS text"
    )
    assert_rows(
        encode(docs, model_path, decoded=True),
        tokenize_with_library(model_path, [(1, invalid_utf8)]),
    )


def test_skips_word_splitting_when_model_has_multi_word_piece(
    spark, model_path, tmp_path
):
    # Append a synthetic piece (its text and a score of 0) as a serialized protobuf field.
    text = "▁of▁the".encode()
    piece = b"\x0a" + bytes([len(text)]) + text + b"\x15" + bytes(4)
    patched_model_path = tmp_path / "spanning.model"
    patched_model_path.write_bytes(
        model_path.read_bytes() + b"\x0a" + bytes([len(piece)]) + piece
    )
    assert respects_word_boundaries(model_path.read_bytes())
    assert not respects_word_boundaries(patched_model_path.read_bytes())

    rows = [(1, "one of the words"), (2, None)]
    expected = tokenize_with_library(patched_model_path, rows)
    assert 32_000 in expected[0][1]
    assert_rows(
        encode(make_documents(spark, rows), patched_model_path, decoded=True), expected
    )


def test_decode_returns_original_text_or_null_for_invalid_ids(spark, model_path):
    text = " Grüße,  \U00010348\n"
    ((_, ids, _),) = tokenize_with_library(model_path, [(0, text)])
    cases = [
        (ids, text),
        (ids, text),
        ([], ""),
        (None, None),
        ([5, None], None),
        ([32_000], None),
    ]
    ids_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "given array<int>")
    )
    decoded = decode(ids_df.withColumn("ids", ids_df["given"]), model_path)
    assert_rows(
        decoded.select("ids", "decoded", "row"), [(*case, "my row") for case in cases]
    )


def test_empty_input(no_docs, model_path):
    assert_rows(decode(encode(no_docs, model_path), model_path), [])
