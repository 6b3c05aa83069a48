"""Exact top-k search with MaxScore (Turtle and Flood, 1995).

Each vector dimension is a term, and its posting list holds the rows where it is nonzero. The
minimum and maximum posting values give an upper bound on a query term's score contribution. The
terms with the lowest bounds, which together cannot put a row above the current k-th best score,
are non-essential. Only the posting lists of essential terms are traversed. Non-essential terms
are then probed in descending order of bound, for rows that can still exceed the threshold.

Rows are processed in windows. Bounds are per window, and the threshold rises between windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from linewatch.llm.vector_search import (
    BestHits,
    to_padded_matrix,
    limit_duplicates,
    merge_top_k_hits,
    search_shard_blocks,
    squared_norm,
    get_max_dimension,
)
from linewatch.sources.scratch import materialize_all

# Vectors with squared norms below this limit also score below it, so scores cannot overflow a long.
SCORE_LIMIT = 1 << 61

_FIRST_WINDOW_ROWS = 64
_WINDOW_ROWS = 2048
_QUERIES_PER_BATCH = 256


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to floor(scale * x), or null if non-finite or out of range."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < SCORE_LIMIT, floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 32768,
    block_rows: int = 2048,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` inner products per query.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Each task
    searches about `shard_rows` rows for about `block_rows` queries, and the per-shard results are
    merged. Nothing is broadcast, so the number of queries is not limited.

    Rows with the same id as the query are excluded. Ties are broken by ascending id, and all
    candidates are returned if there are fewer than `k`. Duplicate rows are separate candidates,
    while queries are deduplicated. Short and empty vectors are zero-padded. A row is dropped if
    its id, its vector or any component is null, or if its squared norm is at least `SCORE_LIMIT`.
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, valid_queries = materialize_all(
        limit_duplicates(_filter_valid_vectors(vectors), k),
        _filter_valid_vectors(queries).distinct(),
    )
    n_shards = max(1, -(-candidates.count() // shard_rows))
    sharded = candidates.withColumn(
        "shard", pmod(F.hash("vec_id", "vector"), lit(n_shards))
    )
    requests = valid_queries.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    hits = search_shard_blocks(
        sharded, requests, partial(_search_shard, k=k), "long", block_rows
    )
    return merge_top_k_hits(hits, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.where(
        col("vec_id").isNotNull() & (squared_norm("vector") < SCORE_LIMIT)
    )


class Postings:
    """An inverted index over one window of rows."""

    def __init__(self, vectors: np.ndarray):
        self.rows = len(vectors)
        self.highest = vectors.max(axis=0, initial=0)
        self.lowest = vectors.min(axis=0, initial=0)
        # Store values densely so that a probe is a direct lookup by row index.
        self._values = np.ascontiguousarray(vectors.T)
        self._lists = [np.flatnonzero(values) for values in self._values]

    def traverse(
        self, term: int, queries: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add a term's weighted postings to the scores of the given queries, in place."""
        rows = self._lists[term]
        values = self._values[term]
        if len(rows) < self.rows // 16:
            scores[np.ix_(queries, rows)] += np.outer(weights, values[rows])
        else:
            # At this density, sparse indexing costs more than adding the zeros.
            scores[queries] += np.outer(weights, values)

    def probe(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the value for each (term, row) pair."""
        return self._values[terms, rows]


def rows_over_threshold(
    postings: Postings, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and scores for pairs that exceed the query's threshold."""
    all_queries = np.arange(len(weights))
    bounds = np.maximum(weights * postings.highest, weights * postings.lowest)
    terms_by_bound = np.argsort(bounds, axis=1)
    # Once padded, cum_bounds[query, n] is the sum of the query's n smallest term upper bounds.
    cum_bounds = np.take_along_axis(bounds, terms_by_bound, axis=1).cumsum(
        axis=1, dtype=np.int64
    )
    n_unprobed = np.logical_and.accumulate(
        cum_bounds <= thresholds[:, None], axis=1
    ).sum(axis=1)
    cum_bounds = np.pad(cum_bounds, ((0, 0), (1, 0)))
    is_essential = (np.argsort(terms_by_bound, axis=1) >= n_unprobed[:, None]) & (
        weights != 0
    )

    partial_scores = np.zeros((len(weights), postings.rows), weights.dtype)
    for term in np.flatnonzero(is_essential.any(axis=0)):
        queries = np.flatnonzero(is_essential[:, term])
        postings.traverse(term, queries, weights[queries, term], partial_scores)

    is_candidate = (
        partial_scores > (thresholds - cum_bounds[all_queries, n_unprobed])[:, None]
    )
    (queries, rows), scores = np.nonzero(is_candidate), partial_scores[is_candidate]
    while n_unprobed.any() and len(queries):
        terms = terms_by_bound[all_queries, n_unprobed - 1]
        term_weights = np.where(n_unprobed > 0, weights[all_queries, terms], 0)
        n_unprobed = np.maximum(n_unprobed - 1, 0)
        scores += term_weights[queries] * postings.probe(terms[queries], rows)
        remaining = np.flatnonzero(
            scores > (thresholds - cum_bounds[all_queries, n_unprobed])[queries]
        )
        queries = queries[remaining]
        rows = rows[remaining]
        scores = scores[remaining]
    return queries, rows, scores


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> BestHits:
    # Sort by id so that later rows lose ties and must strictly exceed the threshold.
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    width = get_max_dimension(shard, block)
    vectors, weights = _downcast_matrices(
        *(to_padded_matrix(table["vector"], width) for table in (shard, block))
    )
    top_hits = BestHits(block["vec_id"].to_numpy(), k, vacant=-2 * SCORE_LIMIT)
    start = 0
    while start < len(ids):
        # Start with small windows because the first one has no threshold to prune with.
        stop = start + min(max(start, _FIRST_WINDOW_ROWS), _WINDOW_ROWS)
        postings = Postings(vectors[start:stop])
        for batch_start in range(0, len(weights), _QUERIES_PER_BATCH):
            batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
            queries, rows, scores = rows_over_threshold(
                postings, weights[batch], top_hits.thresholds[batch]
            )
            top_hits.offer(batch_start + queries, ids[start + rows], scores)
        start = stop
    return top_hits


def _downcast_matrices(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to the smallest integer type that fits any inner product of their rows."""
    max_sq_norm = max(
        int(np.square(matrix).sum(axis=1).max(initial=0)) for matrix in matrices
    )
    return [matrix.astype(np.min_scalar_type(-max_sq_norm - 1)) for matrix in matrices]
