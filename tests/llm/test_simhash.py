"""Tests that compare SimHash grouping and the pivot search with an all-pairs reference."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from linewatch.llm import queries
from linewatch.llm.pivot_search import (
    compute_pivot_distances,
    find_spanning_edges,
    iter_candidate_pairs,
)
from linewatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from linewatch.session import settings
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.samples import LONG_TEXT, EDGE_CASE_DOCUMENTS, make_documents

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(fingerprints, radius: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def compute_reference_groups(rows) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    groups = group_by_hamming_distance([value for _, value in fingerprints], 4)
    min_doc_ids = {
        groups[value]: i
        for i, value in sorted(p for p in fingerprints if p[0] is not None)[::-1]
    }
    return [
        (doc_id, value, min_doc_ids.get(groups[value]))
        for doc_id, value in fingerprints
    ]


def test_query_matches_all_pairs_reference(spark, corpus, medium_dir):
    expected = compute_reference_groups(corpus.select("doc_id", "text").collect())
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    expected_hex = [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]
    assert_rows(queries.simhash_groups(spark, medium_dir), expected_hex)


def test_edge_case_rows(odd_docs):
    expected = [
        (i, to_signed_int64(value), group_id)
        for i, value, group_id in compute_reference_groups(EDGE_CASE_DOCUMENTS)
    ]
    assert_rows(near_duplicate_groups(odd_docs), expected)


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    hashes_df = spark.range(1).select(
        fingerprint(lit("Two\n WÖrds")), xxhash64(lit("two wÖrds"))
    )
    assert len(set(hashes_df.first())) == 1


@pytest.mark.parametrize("radius, cell_rows", [(4, 8192), (4, 150), (0, 20), (7, 500)])
def test_spanning_edges_yield_same_components_as_all_pairs(spark, radius, cell_rows):
    rng = random.Random(radius)
    random_values = [rng.getrandbits(64) for _ in range(200)]
    cluster = [
        random_values[0] ^ sum(1 << 3 * b for b in rng.sample(range(22), 5))
        for _ in range(500)
    ]
    chain = [random_values[1]]
    for step in range(150):
        distance = radius + (step % 30 == 29)
        chain.append(
            chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        )
    fingerprints = {
        to_signed_int64(value)
        for value in (*random_values, *cluster, *chain, 0, 2**64 - 1)
    }

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, radius, cell_rows=cell_rows).collect()
    assert find_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, radius
    )
    assert len(edges) < 30 * len(fingerprints)


def test_candidates_are_same_cell_pairs_within_radius_for_every_pivot():
    rng = np.random.default_rng(1)
    fingerprints, pivots = (rng.integers(0, 2**64, n, np.uint64) for n in (600, 16))
    cells = np.arange(600) % 2
    distances = compute_pivot_distances(fingerprints, pivots)
    candidates = [
        sorted(pair)
        for batch in iter_candidate_pairs(cells, distances, 6)
        for pair in zip(*batch)
    ]

    max_diffs = np.abs(distances[:, None].astype(int) - distances).max(axis=2)
    expected = np.argwhere(
        np.triu((max_diffs <= 6) & (cells[:, None] == cells), 1)
    ).tolist()
    assert sorted(candidates) == expected
    assert 0 < len(candidates) < 0.05 * 300 * 299


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (99, f"{LONG_TEXT} and an ending"),
        *[(50, "a third of the rows")] * 10,
    ]
    docs = make_documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert set(deduped.collect()) <= set(docs.collect())
    expected_ids = [0, 4, 5, 6, 7, 7, 9, 10, 11, 12, 13, 14, 15, 50, None]
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(expected_ids)


def test_texts_are_shuffled_once(spark, corpus):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(drop_near_duplicates(corpus))
    assert len(re.findall(r"\) Exchange\nInput .*row#", plan)) == 1


def test_empty_input(no_docs):
    assert_rows(near_duplicate_groups(no_docs), [])
    assert_rows(drop_near_duplicates(no_docs), [])
