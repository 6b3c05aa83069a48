"""Connected components of a graph given as a list of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from linewatch.operators.lookup import join_aggregate
from linewatch.sources.scratch import materialize, release


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node connected to another by an edge (`a`, `b`).

    A component is labelled with the ID of one of its nodes, not necessarily the smallest.

    Each iteration assigns new pseudo-random priorities, labels every node with the node of minimum
    priority within two hops, and merges nodes with the same label (local contraction; Lacki,
    Mirrokni and Wlodarczyk, 2018). A star or clique of any size converges in one iteration, and a
    path shrinks to a third, so iterations are few and each is cheaper than the previous one.
    High-degree nodes are handled by partial aggregation; no adjacency list is ever built.
    """
    graph_df = materialize(_symmetrise_edges(edges_df))
    mappings = []
    while not graph_df.isEmpty():
        mapping_df = materialize(_find_two_hop_minimum(graph_df, seed=len(mappings)))
        mappings.append(mapping_df)
        previous_graph_df = graph_df
        graph_df = materialize(_contract_edges(graph_df, mapping_df))
        release(previous_graph_df)
    if not mappings:
        return graph_df.select(col("a").alias("node"), col("b").alias("component"))

    labels_df = materialize(_compose_label_mappings(mappings))
    release(
        graph_df,
        *(mapping_df for mapping_df in mappings if mapping_df is not labels_df)
    )
    return labels_df.withColumnRenamed("name", "component")


def _compose_label_mappings(mappings: list[DataFrame]) -> DataFrame:
    """Return the final label of each `node` in the first mapping after applying all mappings."""
    # Compose in reverse order so that the full node list is joined only once.
    *earlier_mappings, labels_df = mappings
    for mapping_df in reversed(earlier_mappings):
        lookup_df = labels_df.select(
            col("node").alias("name"), col("name").alias("final")
        )
        joined_df = mapping_df.join(lookup_df, "name", "left")
        labels_df = joined_df.select("node", coalesce("final", "name").alias("name"))
    return labels_df


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge in both directions, without self-loops or duplicates."""
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    no_loops_df = edges_df.where(col("a") != col("b"))
    return no_loops_df.select(inline(array(struct("a", "b"), reversed_edge))).distinct()


def _find_two_hop_minimum(edges_df: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("turn"), col(node).alias("name"))

    min_df = edges_df.groupBy("b").agg(
        F.min(least(sort_key("a"), sort_key("b"))).alias("first")
    )
    label = F.min("first")["name"].alias("name")
    return (
        join_aggregate(edges_df, min_df, "b").groupBy(col("a").alias("node")).agg(label)
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace both endpoints with their labels, then drop self-loops and duplicates."""
    for endpoint in ("a", "b"):
        labelled_df = edges_df.join(
            mapping_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges_df = labelled_df.drop(endpoint).withColumnRenamed("name", endpoint)
    return edges_df.where(col("a") != col("b")).distinct()
