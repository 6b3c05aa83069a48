"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from linewatch.llm import queries
from linewatch.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import assert_rows
from tests.llm.samples import LONG_TEXT, make_documents, with_conflicting_columns


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    corpus_rows = sorted(corpus.where("doc_id < 300 AND n_chars > 300").collect())
    longest = max(corpus_rows, key=lambda row: row.n_chars)
    # Synthetic edge-case rows.
    unidentifiable = [(900, None, "en", "a", None), (901, "", None, None, 0)]
    unidentifiable += [
        (902, "1 2", "de", "a", 3),
        (903, "ни один из известных языков", None, "a", 27),
    ]
    duplicates = [tuple(longest), (904, f"{longest.text} More.", None, None, None)]
    null_id_row = (None, " ".join(sorted(longest.text.split())), None, None, None)
    rows = [*map(tuple, corpus_rows), *unidentifiable, *duplicates, null_id_row]
    docs = with_conflicting_columns(spark.createDataFrame(rows, corpus.schema))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    identified, deduped, mixed = (
        Counter(row[:5] for row in df.collect()) for df in stage_outputs[:-1]
    )

    assert identified == Counter(rows) - Counter(unidentifiable)
    assert (
        deduped < identified
        and deduped[null_id_row] == 1
        and duplicates[1] not in deduped
    )
    assert 0.8 * len(corpus_rows) < deduped.total() == len({row[1] for row in deduped})

    def count_words(row_counts: Counter) -> int:
        return sum(len(row[1].split()) for row in row_counts.elements())

    assert mixed.keys() <= deduped.keys() and set(mixed.values()) == {1, 2}
    assert 1.35 < count_words(mixed) / count_words(deduped) < 1.65

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(queries.PIECE_MODEL))
    )
    expected = [(row[0], tokenizer.encode(row[1])) for row in mixed.elements()]
    assert_rows(encoded.select("doc_id", "ids"), expected)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("language_id", [3, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("source_mixing", [1, 1, 2, 2, 3, 3, 3, 3, None, None, 4]),
        ("sentencepiece", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    rows = [(1, None, None, None), (2, "", "en", None), (4, LONG_TEXT, "en", "long")]
    rows += [(3, "a word twice", "en", None)] * 2 + [
        (None, "word for word", None, None)
    ]
    docs = make_documents(spark, rows, ", lang string, source string")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert_rows(result.select("doc_id"), zip(ids))


def test_empty_input(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
