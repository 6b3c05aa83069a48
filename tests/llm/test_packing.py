"""Tests for sequence packing, using a naive best-fit reference and write/read round trips."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from linewatch.llm import queries
from linewatch.llm.best_fit import best_fit_decreasing
from linewatch.llm.packing import Vocabulary, read_packed, write_packed
from linewatch.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def extract_segments(sequences: list, length: int, end_id: int) -> Counter:
    """Count (doc_id, offset, tokens) segments, asserting that position IDs and padding are correct."""
    segments = Counter()
    for row in sequences:
        ids = np.frombuffer(row.input_ids, row.dtype).tolist()
        positions = np.frombuffer(row.position_ids, row.dtype).tolist()
        spans, padding = list(pairwise(row.cu_seqlens)), length - row.cu_seqlens[-1]
        assert positions == [n for a, b in spans for n in range(b - a)] + [0] * padding
        assert ids[row.cu_seqlens[-1] :] == [end_id] * padding
        for segment, (start, stop) in zip(row.segments, spans, strict=True):
            segments[segment.doc_id, segment.offset, tuple(ids[start:stop])] += 1
    return segments


def compute_reference_segments(rows, length: int, vocabulary: Vocabulary) -> Counter:
    encode = vocabulary.encoding().encode_ordinary
    tokenized = [
        (doc_id, (*encode(text or ""), vocabulary.end_id)) for doc_id, text in rows
    ]
    return Counter(
        (i, n, ids[n : n + length])
        for i, ids in tokenized
        for n in range(0, len(ids), length)
    )


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)


def test_query_preserves_all_tokens_with_little_padding(
    spark, corpus, medium_dir, vocabulary
):
    sequences = queries.packed_sequences(spark, medium_dir).collect()
    expected = compute_reference_segments(
        corpus.select("doc_id", "text").collect(), 2048, vocabulary
    )
    assert extract_segments(sequences, 2048, vocabulary.end_id) == expected
    assert sum(row.cu_seqlens[-1] for row in sequences) > 0.99 * 2048 * len(sequences)


def test_edge_case_rows_round_trip_across_shards(spark, odd_docs, vocabulary, tmp_path):
    output_dir = str(tmp_path / "a folder, 100% new")
    manifest = write_packed(odd_docs, output_dir, vocabulary, 64, shard_bytes=50_000)
    assert manifest.count() > 5
    segments = extract_segments(
        read_packed(spark, output_dir).collect(), 64, vocabulary.end_id
    )
    assert segments == compute_reference_segments(EDGE_CASE_DOCUMENTS, 64, vocabulary)


def test_shard_is_readable_with_numpy(spark, vocabulary, tmp_path):
    docs = make_documents(spark, [(1, "a b c d e"), (2, "f")])
    (shard,) = write_packed(
        docs, str(tmp_path), vocabulary, sequence_length=4
    ).collect()
    with np.load(tmp_path / "shards" / shard.file) as arrays:
        assert arrays["input_ids"].dtype == np.uint16
        assert arrays["input_ids"].shape == (shard.n_sequences, 4) == (2, 4)
        assert sorted(arrays["position_ids"].tolist()) == [[0, 1, 0, 1], [0, 1, 2, 3]]
        segment_starts = np.flatnonzero(arrays["position_ids"] == 0).tolist()
        assert arrays["cu_seqlens"].tolist() == [*segment_starts, shard.n_tokens]
        assert arrays["cu_seqlens"][arrays["row_starts"]].tolist() == [0, 4, 8]


def test_long_unbroken_character_runs_round_trip(spark, vocabulary, tmp_path):
    texts = {1: "x" + " " * 1_200_000 + "y", 2: "ab" * 150_000}
    write_packed(
        make_documents(spark, list(texts.items())), str(tmp_path), vocabulary, 70_000
    )
    segments = extract_segments(
        read_packed(spark, str(tmp_path)).collect(), 70_000, vocabulary.end_id
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(segments.elements()):
        tokens_by_doc[doc_id] += ids
    assert {
        i: vocabulary.encoding().decode(ids[:-1]) for i, ids in tokens_by_doc.items()
    } == texts


def test_duplicate_rows_are_balanced_across_shards(spark, vocabulary, tmp_path):
    duplicates = make_documents(spark, [(1, "the same short text")] * 1000)
    shards = write_packed(
        duplicates, str(tmp_path), vocabulary, 16, shard_bytes=4000
    ).collect()
    assert [150 < len(shard.segments) < 250 for shard in shards] == [True] * 5


def test_output_is_unaffected_by_partitioning_and_failed_attempts(
    spark, corpus, vocabulary, tmp_path
):
    def pack_and_read(num_partitions: int) -> list:
        output_dir = tmp_path / str(num_partitions)
        docs = corpus.where("doc_id < 60").repartition(num_partitions)
        write_packed(docs, str(output_dir), vocabulary, 256, shard_bytes=40_000)
        # Simulate a partial file left by a failed task attempt.
        (output_dir / "shards" / "00000000-lost.npz").write_bytes(b"half a file")
        return sorted(read_packed(spark, str(output_dir)).collect())

    assert pack_and_read(1) == pack_and_read(5)


def test_retried_task_shards_duplicates_identically_in_any_row_order(
    spark, vocabulary, tmp_path
):
    rows = [(doc_id, f"text number {doc_id}") for doc_id in range(50)] * 3

    def pack_and_read(sort_expr: str) -> list:
        output_dir = str(tmp_path / sort_expr)
        docs = (
            make_documents(spark, rows)
            .coalesce(1)
            .sortWithinPartitions(expr(sort_expr))
        )
        write_packed(docs, output_dir, vocabulary, 16, shard_bytes=500)
        return sorted(read_packed(spark, output_dir).collect())

    assert pack_and_read("doc_id") == pack_and_read("-doc_id")


def test_empty_input(spark, no_docs, vocabulary, tmp_path):
    assert_rows(write_packed(no_docs, str(tmp_path), vocabulary), [])
    assert_rows(read_packed(spark, str(tmp_path)), [])
