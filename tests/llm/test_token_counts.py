"""Tests that compare token counts with the Hugging Face tokenizers library."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linewatch.llm import queries
from linewatch.llm.token_counts import (
    Merges,
    count_tokens,
    count_merged_symbols,
    make_token_counter,
)
from linewatch.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS

TOKENIZER_FILES = [queries.COUNTING_TOKENIZER, "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\xa0\x1f\u2003\u180e\u0301Σ",
    "  ",
    "'s",
    "'LL",
    "the",
    "aaa",
    "<|endoftext|>",
]
FRAGMENTS += [*".,JÉßµ", " Word"]


def compute_reference_counts(tokenizer_name: str, rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    texts = [text or "" for _, text in rows]
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return [
        (row[0], len(text.encode()), len(encoding))
        for row, text, encoding in zip(rows, texts, encodings)
    ]


def test_query_matches_reference_tokenizer(spark, corpus, medium_dir):
    counts = compute_reference_counts(
        queries.COUNTING_TOKENIZER, corpus.select("doc_id", "text").collect()
    )
    expected = [(*row, row[2] > 2048) for row in counts]
    assert_rows(queries.document_token_counts(spark, medium_dir), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows(odd_docs, name):
    assert_rows(
        count_tokens(odd_docs, resolve_tokenizer_path(name)),
        compute_reference_counts(name, EDGE_CASE_DOCUMENTS),
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_count_matches_reference_tokenizer_for_arbitrary_text(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text("utf-8")
    token_counter = make_token_counter(json.loads(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
    def assert_count_matches(text):
        assert token_counter(text) == len(
            tokenizer.encode(text, add_special_tokens=False)
        )

    assert_count_matches()


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    symbol_ids = {
        symbol: n for n, symbol in enumerate("a b c aa ab bc aaa abc".split())
    }

    def count_after_merges(word: str, *pairs: str) -> int:
        return count_merged_symbols(
            [*map(symbol_ids.get, word)], Merges.of(map(str.split, pairs), symbol_ids)
        )

    assert count_after_merges("abc", "b c", "a b", "ab c") == 2
    assert count_after_merges("aaa", "a a", "aa a") == 1
    assert count_after_merges("aaa", "a a", "a aa") == 2


def test_malformed_bytes_count_as_replacement_characters(spark):
    # Synthetic text containing invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    ((_, _, token_count),) = compute_reference_counts(TOKENIZER_FILES[0], [(1, "a�b")])
    assert_rows(
        count_tokens(docs, resolve_tokenizer_path(TOKENIZER_FILES[0])),
        [(1, 3, token_count)],
    )


def test_rejects_unsupported_tokenizer_config(no_docs, tmp_path):
    config = json.loads(resolve_tokenizer_path(TOKENIZER_FILES[1]).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="add_prefix_space"):
        count_tokens(no_docs, tmp_path / "other.json")


def test_empty_input(no_docs):
    assert_rows(count_tokens(no_docs, resolve_tokenizer_path(TOKENIZER_FILES[0])), [])
