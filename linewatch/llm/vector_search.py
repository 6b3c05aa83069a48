"""Shared helpers for maximum inner product search: work partitioning and top-k hit tracking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from linewatch.sources.scratch import materialize


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm, or null if the vector or any of its components is null."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each (`vec_id`, `vector`) row, the most a top-k result can hold."""
    duplicate_window = Window.partitionBy("vec_id", "vector").orderBy("vec_id")
    numbered = vectors.withColumn("copy", row_number().over(duplicate_window))
    return numbered.where(col("copy") <= k).drop("copy")


def search_shard_blocks(
    candidates: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], "BestHits"],
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Run `search` on each candidate shard against each block of its queries, and return the hits.

    Both DataFrames have `shard`, `vec_id` and `vector`. A task processes one shard and about
    `block_rows` queries, so a hot shard is replicated across tasks instead of causing a straggler.
    """
    n_blocks = ceil(count("*") / block_rows).alias("blocks")
    block_counts = materialize(queries.groupBy("shard").agg(n_blocks))
    all_blocks = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    query_block = pmod(xxhash64("shard", "vec_id", "vector"), col("blocks"))

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        with_block = (
            df.join(block_counts, "shard").withColumn("block", block).drop("blocks")
        )
        # Re-alias the columns to avoid ambiguous references, as both sides read `block_counts`.
        return with_block.toDF(*with_block.columns).groupBy("shard", "block")

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return search(shard, block).table()

    cogrouped = group_by_block(candidates, all_blocks).cogroup(
        group_by_block(queries, query_block)
    )
    return cogrouped.applyInArrow(
        search_block, f"query_id long, vec_id long, score {score_type}"
    )


def merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` of each query's top `k` hits across shards."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").where(col("rank") <= k)


def get_max_dimension(*tables: pa.Table) -> int:
    """Return the length of the longest `vector`, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1 for table in tables
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padded to `width`."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


class BestHits:
    """Running top `k` candidates for each query in a batch, with ties broken by the smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int, vacant: float):
        """`vacant` is the sentinel score for empty slots, and must be below every real score."""
        self._query_ids = query_ids
        self._vacant = vacant
        self._scores = np.full((len(query_ids), k), vacant)
        self._ids = np.zeros((len(query_ids), k), np.int64)

    @property
    def thresholds(self) -> np.ndarray:
        """The current k-th best score for each query."""
        return self._scores[:, -1]

    def offer_all(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the top `k` from a score matrix with one row per query and one column per id."""
        rows, columns = np.nonzero(scores >= self.thresholds[queries, None])
        self.offer(queries[rows], ids[columns], scores[rows, columns])

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the top `k` from scored (query index, id) pairs, excluding self-matches."""
        kth_score = self._scores[queries, -1]
        kth_id = self._ids[queries, -1]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        is_better &= ids != self._query_ids[queries]
        changed = np.unique(queries[is_better])
        k = self._ids.shape[1]
        queries = np.concatenate([queries[is_better], changed.repeat(k)])
        ids = np.concatenate([ids[is_better], self._ids[changed].ravel()])
        scores = np.concatenate([scores[is_better], self._scores[changed].ravel()])
        order = np.lexsort((ids, -scores, queries))
        top_k = order[np.searchsorted(queries[order], changed)[:, None] + np.arange(k)]
        self._ids[changed], self._scores[changed] = ids[top_k], scores[top_k]

    def table(self) -> pa.Table:
        """Return `query_id`, `vec_id` and `score` for all filled slots."""
        is_filled = self._scores > self._vacant
        query_ids = self._query_ids[np.nonzero(is_filled)[0]]
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[is_filled],
                "score": self._scores[is_filled],
            }
        )
