"""Correlated service failures, which indicate shared cables or equipment.

Only closed outages are included. An outage's signature is its start and end, floored to seconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    struct,
    unix_seconds,
)

from linewatch.analytics.outages import closed_outages
from linewatch.feeds import Feeds
from linewatch.functions.instants import MINUTE
from linewatch.operators.components import connected_components
from linewatch.operators.intervals import sessionize_intervals
from linewatch.operators.lookup import join_aggregate
from linewatch.operators.overlap import find_overlap_edges, find_overlapping_pairs
from linewatch.sources.scratch import materialize, materialize_only


def co_failing_service_pairs(feeds: Feeds) -> DataFrame:
    """Return service pairs that share two or more signatures, with their Jaccard `similarity`."""
    signatures = _service_signatures(feeds)
    signature_counts = signatures.groupBy("owner").count()
    pairs = find_overlapping_pairs(signatures)
    for side in ("a", "b"):
        pairs = join_aggregate(pairs, signature_counts.toDF(side, f"size_{side}"), side)
    shared_count = col("shared")
    return pairs.select(
        col("a").alias("service_a"),
        col("b").alias("service_b"),
        shared_count.alias("shared_outages"),
        (shared_count / (col("size_a") + col("size_b") - shared_count)).alias(
            "similarity"
        ),
    )


def shared_fault_groups(feeds: Feeds) -> DataFrame:
    """Find connected components of co-failing services, labeled by their smallest service id."""
    members = materialize_only(
        feeds.reports.sparkSession,
        lambda: connected_components(find_overlap_edges(_service_signatures(feeds))),
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_aggregate(members, groups, "component").select(
        col("node").alias("service_id"), "group_id", "group_size"
    )


def outage_incidents(feeds: Feeds, max_gap_seconds: int = 5 * MINUTE) -> DataFrame:
    """Group outages into incidents by matching signature or quick recurrence on the same service.

    Each service's outages are first sessionized in a single pass using `max_gap_seconds`. Sessions
    become graph nodes, and each has an edge to the smallest node for each of its signatures.
    """
    outages = materialize(
        sessionize_intervals(
            closed_outages(feeds), feeds.slicing, max_gap_seconds
        ).select(
            struct("chain_start", "service_id").alias("node"),
            _outage_signature().alias("signature"),
            "until",
        )
    )
    min_nodes = (
        outages.groupBy("signature")
        .agg(F.min("node").alias("a"), count("*").alias("outages"))
        .where(col("outages") > 1)
    )
    edges = join_aggregate(outages, min_nodes, "signature").select(
        "a", col("node").alias("b")
    )
    return (
        outages.groupBy("node")
        .agg(F.max("until").alias("until"), count("*").alias("outages"))
        .join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min("node").alias("first"),
            F.max("until").alias("incident_end"),
            F.sum("outages").alias("outages"),
            count_distinct("node.service_id").alias("services"),
        )
        .select(
            col("first.chain_start").alias("incident_start"),
            col("first.service_id").alias("first_service_id"),
            "incident_end",
            "outages",
            "services",
        )
    )


def _outage_signature() -> Column:
    return struct(
        unix_seconds("since").alias("start"), unix_seconds("until").alias("end")
    )


def _service_signatures(feeds: Feeds) -> DataFrame:
    """Return distinct pairs of service (`owner`) and outage signature (`item`)."""
    signatures = closed_outages(feeds).select(
        col("service_id").alias("owner"), _outage_signature().alias("item")
    )
    return materialize(signatures.distinct())
