"""Running aggregates, such as sums and maxima, that scale to keys too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    lead,
    lit,
    sequence,
)

from linewatch.operators.slicing import SLICE, Slicing, drop_slice_columns
from linewatch.sources.scratch import materialize

# An aggregate that can be applied to its own partial results: F.sum, F.max, F.min, F.product.
AggregateFunction = Callable[[str], Column]


def compute_running_aggregates(
    df: DataFrame,
    slicing: Slicing,
    position_col: str,
    aggs: Mapping[str, AggregateFunction],
    *,
    ties: Sequence[str] = (),
    reverse: bool = False,
    with_before: bool = False,
    contributors: DataFrame | None = None,
) -> DataFrame:
    """Replace each column in `aggs` with its running aggregate per key, including the current row.

    Rows are ordered by `position_col`, which must not be null, descending if `reverse`, and then
    by the tie-breaker columns `ties`, always ascending. `with_before` adds `<name>_before`, the
    same aggregate excluding the current row.

    Each slice of a hot key starts from a seed row that aggregates the preceding slices. Computing
    the seeds takes a separate pass, so `df` is materialized first, unless the caller provides
    `contributors`: a DataFrame that is cheap to rescan and has all values that affect the result.
    """
    if slicing.cuts:
        if contributors is None:
            df = contributors = materialize(df)
        df = add_slice_seeds(df, contributors, slicing, position_col, aggs, reverse)

    df, slice_window = slicing.spread(df)
    # Seed rows have a null position, so they sort first here and are filtered out below.
    direction = desc_nulls_first if reverse else asc_nulls_first
    window = slice_window.orderBy(direction(position_col), *ties)
    frame_ends = (
        {"": Window.currentRow, "_before": -1}
        if with_before
        else {"": Window.currentRow}
    )
    running_cols = {
        name
        + suffix: agg_fn(name).over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, agg_fn in aggs.items()
        for suffix, end in frame_ends.items()
    }
    return drop_slice_columns(
        df.withColumns(running_cols).where(col(position_col).isNotNull())
    )


def add_slice_seeds(
    df: DataFrame,
    contributors: DataFrame,
    slicing: Slicing,
    position_col: str,
    aggs: Mapping[str, AggregateFunction],
    reverse: bool = False,
) -> DataFrame:
    """Add the `SLICE` column and append the slices' seed rows, which have a null position."""
    seeds_df = _compute_slice_seeds(contributors, slicing, position_col, aggs, reverse)
    sliced_df = df.withColumn(SLICE, slicing.slice_of(position_col))
    return sliced_df.unionByName(seeds_df, allowMissingColumns=True)


def _compute_slice_seeds(
    df: DataFrame,
    slicing: Slicing,
    position_col: str,
    aggs: Mapping[str, AggregateFunction],
    reverse: bool,
) -> DataFrame:
    """For each slice of a hot key, aggregate the key's rows in preceding slices, if any."""
    partials_df = (
        df.where(slicing.busy)
        .groupBy(*slicing.keys, slicing.slice_of(position_col).alias(SLICE))
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggs.items()))
    )
    step, end = (-1, 0) if reverse else (1, slicing.grid.last_cell)
    window = Window.partitionBy(*slicing.keys).orderBy(col(SLICE) * step)
    seeds_df = partials_df.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in aggs.items()}
    ).withColumn("_last_served", coalesce(lead(SLICE).over(window), lit(end)))
    target_slices = sequence(col(SLICE) + step, col("_last_served"))
    return (
        seeds_df.where(col(SLICE) != end)
        .withColumn(SLICE, explode(target_slices))
        .drop("_last_served")
    )
