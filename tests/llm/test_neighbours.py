"""Tests that compare the k-means tree search with a brute-force search."""

import numpy as np
import pytest

from linewatch.llm import queries
from linewatch.llm.kmeans_tree import KMeansTree
from linewatch.llm.neighbours import SearchSettings, nearest_neighbours
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import brute_force_top_k, make_vector_table

HIT_COLUMNS = ["query_id", "rank", "vec_id", "score"]


def compute_recall(
    hits: list[tuple], rows: list[tuple], query_rows: list[tuple], k: int
) -> float:
    """Return recall@k, asserting that the hits cover every rank, are sorted and have exact scores."""
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows}
    ground_truth = brute_force_top_k(
        vectors.items(), [(i, vectors[i]) for i, _ in query_rows], k
    )
    assert [hit[:2] for hit in hits] == sorted(hit[:2] for hit in ground_truth)
    assert hits == sorted(hits, key=lambda hit: (hit[0], -hit[3], hit[2]))
    exact_scores = [vectors[hit[0]] @ vectors[hit[2]] for hit in hits]
    assert [hit[3] for hit in hits] == pytest.approx(exact_scores, rel=1e-12)
    return len(
        {hit[0:3:2] for hit in hits} & {hit[0:3:2] for hit in ground_truth}
    ) / len(ground_truth)


def test_query_meets_target_recall(spark, medium_dir):
    rows = queries.read_table(spark, medium_dir, "embeddings")[
        "vec_id", "embedding"
    ].collect()
    hits = collect_sorted_rows(queries.approximate_neighbours(spark, medium_dir))
    recall = compute_recall(
        hits, rows, [row for row in rows if row.vec_id % 20 == 0], 20
    )
    assert recall == hits[0][-1] >= 0.95


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)]
    matrix = (centroids + rng.normal(0, 0.3, (3000, 16))) * rng.uniform(1, 3, (3000, 1))
    rows = list(enumerate(matrix.tolist()))
    settings = SearchSettings(
        1500, calibration_queries=80, shard_rows=700, block_rows=60
    )
    tables = (
        make_vector_table(spark, subset, "double") for subset in (rows, rows[::10])
    )
    hits = collect_sorted_rows(nearest_neighbours(*tables, 10, settings))
    assert compute_recall(hits, rows, rows[::10], 10) >= 0.9
    assert hits[0][-2] < 19, "of over a hundred leaves"


def test_heavily_duplicated_vector_spans_shards_and_breaks_ties_by_id(spark):
    matrix = np.random.default_rng(1).normal(size=(900, 9))
    matrix[::3] = 3 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    settings = SearchSettings(target_recall=1, shard_rows=100)
    tables = (
        make_vector_table(spark, subset, "double") for subset in (rows, rows[:12])
    )
    hits = nearest_neighbours(*tables, 5, settings)
    assert_rows(hits.select(HIT_COLUMNS), brute_force_top_k(rows, rows[:12], 5))


def test_edge_case_rows(spark):
    valid_rows = [(1, [2.0, -1.0]), (4, [-3.0]), (5, [1.0, 1.0, 9.0]), (1, [7.0, 7.0])]
    valid_rows += [(6, [1.0, 0.0])] * 3
    invalid_rows = [
        (2, [0.0, -0.0]),
        (3, []),
        (7, None),
        (8, [1.0, None]),
        (None, [5.0, 5.0]),
    ]
    invalid_rows += [
        (9, [float("nan"), 1.0]),
        (10, [float("inf"), 1.0]),
        (11, [1e200, 1.0]),
    ]
    tables = (
        make_vector_table(spark, rows + invalid_rows, "double")
        for rows in (valid_rows, valid_rows[:2] * 2)
    )
    hits = nearest_neighbours(*tables, 20)
    assert_rows(
        hits.select(HIT_COLUMNS), brute_force_top_k(valid_rows, valid_rows[:2], 20)
    )


def test_empty_vectors_or_queries(spark):
    single_row_df = make_vector_table(spark, [(1, [1.0])], "double")
    empty_df = make_vector_table(spark, [], "double")
    for vectors, query_vectors in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert_rows(nearest_neighbours(vectors, query_vectors, 3), [])


def test_traversal_visits_each_leaf_once_and_best_leaf_early():
    sample = np.random.default_rng(2).normal(size=(2000, 3))
    tree = KMeansTree.fit(sample, leaf_size=10, branching=4, seed=0)
    query = np.array([1.0, 0.0, 0.0])
    visited_leaves = list(tree.best_bins(query))
    assert sorted(visited_leaves) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert len(visited_leaves) > 4**3
    assert tree.leaves_of(sample)[np.argmax(sample @ query)] in visited_leaves[:5]
