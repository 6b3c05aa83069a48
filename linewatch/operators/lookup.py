"""Skew-tolerant joins to a lookup DataFrame with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence, when

from linewatch.operators.slicing import SLICE, Slicing


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join to an aggregated DataFrame in a way that lets Spark split skewed partitions.

    AQE optimizes a skewed join only if both sides come directly from the join's own shuffle. An
    aggregate is already partitioned by its keys and would skip that shuffle unless rebalanced.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def sliced_join(
    df: DataFrame,
    lookup_df: DataFrame,
    slicing: Slicing,
    position_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, replicating a hot key's lookup row to each of its slices.

    `how` is "inner", "left", "left_semi" or "left_anti".
    """
    if not slicing.cuts:
        return df.join(lookup_df, list(slicing.keys), how)
    last_slice = when(slicing.busy, slicing.grid.last_cell).otherwise(0)
    replicated_df = lookup_df.withColumn(SLICE, explode(sequence(lit(0), last_slice)))
    sliced_df = df.withColumn(SLICE, slicing.slice_of(position_col))
    return sliced_df.join(replicated_df, [*slicing.keys, SLICE], how).drop(SLICE)
