"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a sample, and every row is assigned to one leaf. Each query is compared only
with the rows in its highest-priority leaves. The number of leaves to probe is calibrated: a sample
of queries is searched by brute force to get ground truth, and the probe count is increased until
the target recall is reached.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exists,
    floor,
    lit,
    pmod,
    xxhash64,
)

from linewatch.llm.batches import group_indices_by_value
from linewatch.llm.columns import hashed_fraction
from linewatch.llm.kmeans_tree import KMeansTree
from linewatch.llm.vector_search import (
    BestHits,
    to_padded_matrix,
    limit_duplicates,
    merge_top_k_hits,
    search_shard_blocks,
    squared_norm,
)
from linewatch.session import get_shuffle_partitions
from linewatch.sources.scratch import materialize, materialize_all, release

# Sums over vectors with squared norms below this limit stay finite.
LENGTH_LIMIT = 1e300

_MIN_SAMPLES_PER_LEAF = 8
_ROWS_PER_BATCH = 256
_REQUEST_SCHEMA = "vec_id long, vector array<double>, shard long, leaves array<int>"


@dataclass(frozen=True)
class SearchSettings:
    """Index and task sizing settings. The first two bound all data collected to the driver."""

    sample_rows: int = 32768
    calibration_queries: int = 256
    target_recall: float = 0.95
    branching: int = 16
    shard_rows: int = 16384
    block_rows: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the approximate top `k` of each query.

    Both inputs need `vec_id` and a numeric array `vector`; other columns are ignored. Scores are
    exact double-precision inner products. Two more columns report the calibrated probe count,
    `leaf_visits`, and the `calibrated_recall` it achieved against brute force.

    Rows with the same id as the query are excluded. Ties are broken by ascending id, and all
    candidates are returned if there are fewer than `k`. Duplicate rows are separate candidates,
    and queries with the same id share one ranking. Short vectors are zero-padded. A row is dropped
    if its id or vector is null, the vector is empty or all zeros, its squared norm is at least
    `LENGTH_LIMIT`, or any component is null or non-finite. The result is empty if either input is.
    """
    if k < 1 or not 0 < settings.target_recall <= 1:
        raise ValueError(
            "k must be at least 1, and the target recall above 0 and at most 1"
        )
    candidates, valid_queries = materialize_all(
        limit_duplicates(_filter_valid_vectors(vectors), k),
        _filter_valid_vectors(queries).distinct(),
    )
    tree = _fit_tree(
        candidates, _max_dimension(candidates.union(valid_queries)), settings
    )
    index = materialize(_assign_leaves(candidates, tree))
    release(candidates)
    visits, recall = _calibrate(index, valid_queries, tree, k, settings)

    extents = _leaf_extents(index)
    route_fn = partial(
        _route_queries,
        tree=tree,
        extents=extents,
        visits=visits,
        k=k,
        shard_rows=settings.shard_rows,
    )
    partitioned = valid_queries.repartition(
        get_shuffle_partitions(valid_queries.sparkSession), "vec_id", "vector"
    )
    hits = search_shard_blocks(
        _shard_index(index, extents, settings.shard_rows),
        materialize(partitioned.mapInArrow(route_fn, _REQUEST_SCHEMA)),
        partial(_search_leaves, k=k, width=tree.width),
        "double",
        settings.block_rows,
    )
    metrics = {"leaf_visits": lit(visits), "calibrated_recall": lit(recall)}
    return merge_top_k_hits(hits, k).withColumns(metrics)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<double>")
    )
    is_valid = exists("vector", lambda x: x != 0) & (
        squared_norm("vector") < LENGTH_LIMIT
    )
    return typed.where(col("vec_id").isNotNull() & is_valid)


def _max_dimension(vectors: DataFrame) -> int:
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def _sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of at most `max_rows` rows, independent of partitioning."""
    hashed = df.withColumn("lot", hashed_fraction(seed, "vec_id", "vector"))
    # Filter before the limit so that each task does not send `max_rows` rows of its own.
    prefiltered = hashed.where(col("lot") * df.count() < 1.1 * max_rows + 100)
    return prefiltered.orderBy("lot").limit(max_rows).toArrow()


def _fit_tree(df: DataFrame, width: int, settings: SearchSettings) -> KMeansTree:
    sample = to_padded_matrix(
        _sample(df, settings.sample_rows, settings.seed)["vector"], width
    )
    if not len(sample):
        return KMeansTree(np.zeros((1, width)), np.zeros(1), [range(0)])
    # With about this many leaves, tree traversal costs less per query than the leaf scans.
    n_leaves = 2 * math.sqrt(df.count())
    leaf_size = max(len(sample) / n_leaves, _MIN_SAMPLES_PER_LEAF)
    return KMeansTree.fit(sample, leaf_size, settings.branching, settings.seed)


def _assign_leaves(df: DataFrame, tree: KMeansTree) -> DataFrame:
    @arrow_udf("int")
    def predict_leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_padded_matrix(vectors, tree.width)))

    return df.withColumn("leaf", predict_leaf("vector"))


def _calibrate(
    index: DataFrame,
    valid_queries: DataFrame,
    tree: KMeansTree,
    k: int,
    settings: SearchSettings,
) -> tuple[int, float]:
    """Return the lowest probe count that meets the target on sampled queries, and its recall."""
    sample = _sample(valid_queries, settings.calibration_queries, settings.seed + 1)
    query_ids = sample["vec_id"].to_numpy()
    queries = to_padded_matrix(sample["vector"], tree.width)
    scan_fn = partial(_brute_force, query_ids=query_ids, queries=queries, k=k)
    ground_truth = merge_top_k_hits(
        index.mapInArrow(scan_fn, "query_id long, vec_id long, score double"), k
    )
    # Safe to broadcast: each sampled query has at most k true neighbours.
    hit_leaves = (
        index.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "rank")
        .min("leaf")
    )
    hit_counts = Counter((query_id, leaf) for query_id, _, leaf in hit_leaves.collect())

    leaf_iters = dict(zip(query_ids.tolist(), map(tree.best_bins, queries)))
    total, found, visits = hit_counts.total(), 0, 0
    while found < settings.target_recall * total:
        visits += 1
        found += sum(
            hit_counts[query_id, next(leaves)]
            for query_id, leaves in leaf_iters.items()
        )
    return visits, found / total if total else 1.0


def _leaf_extents(index: DataFrame) -> dict[int, range]:
    """Map each leaf to its range of row offsets when the index is ordered by leaf."""
    sizes = dict(sorted(index.groupBy("leaf").count().collect()))
    ends = accumulate(sizes.values())
    return {
        leaf: range(end - size, end) for (leaf, size), end in zip(sizes.items(), ends)
    }


def _shard_index(
    index: DataFrame, extents: dict[int, range], shard_rows: int
) -> DataFrame:
    """Split the index into balanced shards, grouping adjacent leaves and splitting large ones."""
    extents_df = index.sparkSession.createDataFrame(
        [(leaf, extent.start, len(extent)) for leaf, extent in extents.items()],
        "leaf int, start long, size long",
    )
    offset = col("start") + pmod(xxhash64("vec_id", "vector"), col("size"))
    shard = floor(offset / shard_rows).alias("shard")
    # Safe to broadcast: the number of leaves is bounded by the tree's sample size.
    return index.join(broadcast(extents_df), "leaf").select(
        "vec_id", "vector", "leaf", shard
    )


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    tree: KMeansTree,
    extents: dict[int, range],
    visits: int,
    k: int,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one request per query for each shard that holds leaves the query probes."""
    for batch in _split_batches(batches):
        query_indices, shards, leaves = [], [], []
        for query_idx, query in enumerate(
            to_padded_matrix(batch["vector"], tree.width)
        ):
            leaves_by_shard = {}
            for leaf, extent in _select_leaves_to_probe(
                tree.best_bins(query), extents, visits, k
            ):
                for shard in range(
                    extent[0] // shard_rows, extent[-1] // shard_rows + 1
                ):
                    leaves_by_shard.setdefault(shard, []).append(leaf)
            query_indices += [query_idx] * len(leaves_by_shard)
            shards += leaves_by_shard.keys()
            leaves += leaves_by_shard.values()
        requests = batch.take(pa.array(query_indices, pa.int64()))
        requests = requests.append_column("shard", pa.array(shards, pa.int64()))
        yield requests.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))


def _select_leaves_to_probe(
    leaves: Iterator[int], extents: dict[int, range], visits: int, k: int
) -> Iterator[tuple[int, range]]:
    """Yield the non-empty leaves among the first `visits`, with their extents.

    Continues past `visits` if needed to guarantee `k` candidates after excluding self-matches.
    """
    rows_seen = 0
    for n_visited, leaf in enumerate(leaves):
        if n_visited >= visits and rows_seen >= 2 * k:
            return
        if extent := extents.get(leaf):
            rows_seen += len(extent)
            yield leaf, extent


def _search_leaves(shard: pa.Table, block: pa.Table, k: int, width: int) -> BestHits:
    ids = shard["vec_id"].to_numpy()
    vectors = to_padded_matrix(shard["vector"], width)
    queries = to_padded_matrix(block["vector"], width)
    query_indices = pc.list_parent_indices(block["leaves"]).to_numpy()
    probes_by_leaf = group_indices_by_value(pc.list_flatten(block["leaves"]).to_numpy())
    top_hits = BestHits(block["vec_id"].to_numpy(), k, vacant=-np.inf)
    for leaf, leaf_rows in group_indices_by_value(shard["leaf"].to_numpy()).items():
        if leaf in probes_by_leaf:
            leaf_queries = query_indices[probes_by_leaf[leaf]]
            for rows in _split_batches([leaf_rows]):
                top_hits.offer_all(
                    leaf_queries,
                    ids[rows],
                    _scores(queries[leaf_queries], vectors[rows]),
                )
    return top_hits


def _brute_force(
    batches: Iterable[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    top_hits = BestHits(query_ids, k, vacant=-np.inf)
    for batch in _split_batches(batches):
        scores = _scores(queries, to_padded_matrix(batch["vector"], queries.shape[1]))
        top_hits.offer_all(np.arange(len(queries)), batch["vec_id"].to_numpy(), scores)
    yield from top_hits.table().to_batches()


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, this sums every pair in the same order, so equal vectors tie exactly.
    return np.einsum("qd,vd->qv", queries, vectors)


def _split_batches(batches: Iterable) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch[start : start + _ROWS_PER_BATCH]
