"""Find owners with at least two items in common, without a full self-join on item.

The input is a DataFrame of distinct (`owner`, `item`) rows. Both columns may be skewed: one item
may belong to a large fraction of all owners, and one owner may have a large fraction of all items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from linewatch.operators.lookup import join_aggregate
from linewatch.sources.scratch import materialize

# The join key is salted so that an item's candidate owners are compared in blocks about this size.
_OWNERS_PER_BLOCK = 1000


def find_overlapping_pairs(memberships_df: DataFrame) -> DataFrame:
    """Return owner pairs `a` < `b` with at least two common items, counted in `shared`.

    Uses prefix filtering: each owner's most popular item is excluded from candidate generation.
    Owners with two common items still match on a remaining one, and an item that all owners have
    generates no candidates.
    """
    shared_df = _filter_shared_items(memberships_df)
    ranked_df = shared_df.select("owner", struct("popularity", "item").alias("item"))
    top_df = ranked_df.groupBy("owner").agg(F.max("item").alias("top"))
    prefix_df = materialize(
        join_aggregate(ranked_df, top_df, "owner").where(col("item") != col("top"))
    )

    num_blocks = ceil(col("item.popularity") / _OWNERS_PER_BLOCK)
    left_df = prefix_df.select(
        "item",
        pmod(xxhash64("owner"), num_blocks).alias("block"),
        col("owner").alias("a"),
        col("top").alias("top_a"),
    )
    right_df = prefix_df.select(
        "item",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("owner").alias("b"),
        col("top").alias("top_b"),
    )
    # Of the two excluded items, only the less popular can be common to both owners.
    other_owner = when(col("top_a") < col("top_b"), col("b")).otherwise(col("a"))
    candidates_df = (
        left_df.join(right_df, ["item", "block"])
        .where(col("a") < col("b"))
        .groupBy(
            "a", "b", other_owner.alias("owner"), least("top_a", "top_b").alias("item")
        )
        .count()
    )
    return (
        candidates_df.join(
            ranked_df.withColumn("found", lit(1)), ["owner", "item"], "left"
        )
        .select("a", "b", (col("count") + coalesce("found", lit(0))).alias("shared"))
        .where(col("shared") >= 2)
    )


def find_overlap_edges(memberships_df: DataFrame) -> DataFrame:
    """Return a sparse edge list (`a`, `b`) with the same connectivity as `find_overlapping_pairs`.

    Two owners and two common items form a four-cycle in the bipartite membership graph. Each cycle
    is found from its highest-degree vertex, as two wedges to the opposite vertex (Chiba and
    Nishizeki, 1985), so the neighbours of a hub are never paired with each other. If those two
    vertices are items, their common owners are connected in a star centred on the smallest owner.
    """
    wedges_df = materialize(
        _find_degree_ordered_wedges(_filter_shared_items(memberships_df))
    )
    cycles_df = (
        wedges_df.groupBy("top", "opposite")
        .agg(count("*").alias("paths"), F.min("middle.owner").alias("smallest"))
        .where(col("paths") >= 2)
    )
    is_owner_pair = col("top.owner").isNotNull()
    direct_df = cycles_df.where(is_owner_pair).select(
        col("top.owner").alias("a"), col("opposite.owner").alias("b")
    )
    stars_df = join_aggregate(
        wedges_df, cycles_df.where(~is_owner_pair), "top", "opposite"
    ).select(col("smallest").alias("a"), col("middle.owner").alias("b"))
    return direct_df.unionByName(stars_df).where(col("a") != col("b"))


def _filter_shared_items(df: DataFrame) -> DataFrame:
    """Keep memberships whose item has multiple owners, adding the owner count as `popularity`."""
    popularity_df = df.groupBy("item").agg(count("*").alias("popularity"))
    return materialize(
        join_aggregate(df, popularity_df.where(col("popularity") >= 2), "item")
    )


def _find_degree_ordered_wedges(shared_df: DataFrame) -> DataFrame:
    """Return two-edge paths (`top`, `middle`, `opposite`) in which `top` has the highest degree."""
    degree_df = (
        shared_df.groupBy("owner").agg(count("*").alias("size")).where(col("size") >= 2)
    )
    null_owner, null_item = (
        lit(None).cast(shared_df.schema[name].dataType).alias(name)
        for name in ("owner", "item")
    )
    edges_df = materialize(
        join_aggregate(shared_df, degree_df, "owner").select(
            struct(col("size").alias("degree"), "owner", null_item).alias("x"),
            struct(col("popularity").alias("degree"), null_owner, "item").alias("y"),
        )
    )
    hop1_df = edges_df.select(
        greatest("x", "y").alias("top"), least("x", "y").alias("middle")
    )
    hop2_df = edges_df.toDF("middle", "opposite").unionByName(
        edges_df.toDF("opposite", "middle")
    )
    return hop1_df.join(hop2_df, "middle").where(col("opposite") < col("top"))
