"""Tests that compare MaxScore with a brute-force search."""

import numpy as np
import pytest

from linewatch.llm import queries, sql
from linewatch.llm.maxscore import Postings, quantize, rows_over_threshold, top_k
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.samples import brute_force_top_k, make_vector_table


def test_query_matches_reference_sql(spark, medium_dir):
    result = queries.exact_top_matches(spark, medium_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(result, sql.EXACT_TOP_MATCHES, medium_dir)


@pytest.mark.parametrize(
    "low, high, filled",
    [(-1, 1, 1), (-9, 9, 0.03), (0, 200, 0.3), (-(10**8), 10**8, 1)],
)
def test_top_k_is_exact_across_shards_and_blocks(spark, low, high, filled):
    rng = np.random.default_rng(high)
    matrix = rng.integers(low, high + 1, (900, 24)) * (rng.random((900, 24)) < filled)
    matrix[::3] = matrix[0]
    rows = list(zip(rng.permutation(900).tolist(), matrix.tolist()))
    tables = (make_vector_table(spark, subset, "long") for subset in (rows, rows[:40]))
    hits = top_k(*tables, k=7, shard_rows=400, block_rows=16)
    assert_rows(hits, brute_force_top_k(rows, rows[:40], 7))


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [2, -1]),
        (2, [0, 0]),
        (3, []),
        (4, [-3]),
        (5, [1, 1, 9]),
        (1, [7, 7]),
    ]
    valid_rows += [(6, [1, 0])] * 30
    invalid_rows = [(7, None), (8, [1, None]), (None, [5, 5]), (9, [2**62, 1])]
    query_rows = [valid_rows[0], valid_rows[1], valid_rows[3]]
    vectors = make_vector_table(spark, valid_rows + invalid_rows, "long")
    for k in (3, 50):
        hits = top_k(
            vectors, make_vector_table(spark, query_rows * 2 + invalid_rows, "long"), k
        )
        assert_rows(hits, brute_force_top_k(valid_rows, query_rows, k))


def test_empty_vectors_or_queries(spark):
    non_empty_df = make_vector_table(spark, [(1, [1]), (2, [1])], "long")
    empty_df = make_vector_table(spark, [], "long")
    assert_rows(top_k(non_empty_df, empty_df, 3), [])
    assert_rows(top_k(empty_df, non_empty_df, 3), [])


def test_quantize_floors_values_and_nulls_invalid_ones(spark):
    vector = [0.5, -0.001, float("nan"), float("-inf"), None, 3e38]
    quantized = make_vector_table(spark, [(1, vector)], "float").select(
        quantize("vector", 64)
    )
    assert quantized.first()[0] == [32, -1, None, None, None, None]


def test_non_essential_terms_are_only_probed_for_competitive_rows():
    traversed, probed = [], []

    class SpyPostings(Postings):
        def traverse(self, term, *args):
            traversed.append(term)
            super().traverse(term, *args)

        def probe(self, terms, rows):
            probed.extend(zip(terms, rows))
            return super().probe(terms, rows)

    postings = SpyPostings(np.array([[9, 2, 1], [8, 0, 1], [1, 2, 1], [0, 2, 0]]))
    _, rows, scores = rows_over_threshold(
        postings, np.array([[1, 1, 1]]), np.array([9])
    )
    assert (rows.tolist(), scores.tolist()) == ([0], [12])
    assert traversed == [0]
    assert probed == [(1, 0), (1, 1), (2, 0)]
