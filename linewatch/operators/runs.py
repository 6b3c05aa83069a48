"""Collapse an event log into runs of consecutive equal states (gaps and islands)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from linewatch.operators.asof import prepare_asof_right
from linewatch.operators.running import add_slice_seeds
from linewatch.operators.slicing import SLICE, Slicing, drop_slice_columns

# Reserved slice in which a key's boundary runs from all other slices are merged.
_BOUNDARY_SLICE = -1


def compute_runs(
    events_df: DataFrame,
    slicing: Slicing,
    state: Column,
    *,
    greatest_wins: bool = False,
    count_instants: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Return one row per key and maximal run of events with the same `state` in `time` order.

    Columns: the keys, `state`, `previous` (the previous run's state, null for the first run),
    `since` (the run's start time) and `until` (the next run's start time, null for the last run).

    `state` must not be null; wrap nullable values in a struct. Events with the same timestamp are
    ordered by ascending state, or with `greatest_wins` only the greatest state is kept.
    `count_instants` adds `instants`, the number of distinct timestamps in the run. `only` is a
    predicate on `state` that filters the returned runs.

    Needs one shuffle, plus a second shuffle of just the runs if any key is sliced.
    """
    df = events_df.select(
        *slicing.keys, col("time").alias("since"), state.alias("state")
    )
    df, slice_window = slicing.spread(
        slicing.unpile(df).withColumn(SLICE, slicing.slice_of("since"))
    )
    window = slice_window.orderBy("since", "state")

    if greatest_wins:
        is_last = ~lead("since").over(window).eqNullSafe(col("since"))
        df = df.withColumn("_is_last", is_last).where("_is_last").drop("_is_last")
    if count_instants:
        event = struct("since", "state")
        is_new = ~lag(event).over(window).eqNullSafe(event)
        df = df.withColumn("instants", is_new.cast("long"))
    return _collapse_to_runs(df, slicing, window, only, count_instants)


def compute_runs_with_asof(
    events_df: DataFrame,
    right_df: DataFrame,
    slicing: Slicing,
    state: Column,
    right_time_col: str,
    *,
    only: Column | None = None,
) -> DataFrame:
    """Like `compute_runs`, adding the right row that `asof_join` would match to each run's `since`.

    The right rows are shuffled together with the events, which avoids a separate join shuffle.
    """
    lookup_df = prepare_asof_right(right_df, slicing, right_time_col).withColumnRenamed(
        "_at", "since"
    )
    df = events_df.select(
        *slicing.keys, col("time").alias("since"), state.alias("state")
    )
    df = slicing.unpile(df).unionByName(lookup_df, allowMissingColumns=True)
    if slicing.cuts:
        df = add_slice_seeds(df, lookup_df, slicing, "since", {"_match": F.max})
    df, slice_window = slicing.spread(df)
    # Right rows have a null state, so they sort before events with the same timestamp.
    window = slice_window.orderBy("since", "state")

    # Most events repeat the previous state, so drop them before forward-filling the right rows.
    is_repeat = coalesce(lag("state").over(window) == col("state"), lit(False))
    df = df.withColumn("_repeats", is_repeat).where("NOT _repeats").drop("_repeats")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_match", F.max("_match").over(running_window)).where(
        "state IS NOT NULL"
    )
    return (
        _collapse_to_runs(df, slicing, window, only)
        .select("*", "_match.*")
        .drop("_match")
    )


def _collapse_to_runs(
    df: DataFrame,
    slicing: Slicing,
    window: WindowSpec,
    only: Column | None,
    count_instants: bool = False,
) -> DataFrame:
    """Collapse events already partitioned by `Slicing.spread` into runs."""
    run_filter = lit(True) if only is None else only
    df = df.withColumns({"previous": lit(None), "until": lit(None)})
    df = _merge_adjacent_runs(df, window, count_instants)

    if slicing.cuts:
        # Only three runs per slice can affect adjacent slices: the first may continue an earlier
        # run, the second then ends that run, and the last is still open. Move them to one slice
        # per key and merge again; the second merge is a no-op for all other slices.
        is_boundary = slicing.busy & (
            (row_number().over(window) <= 2) | col("until").isNull()
        )
        df = df.withColumn(
            SLICE, when(is_boundary, _BOUNDARY_SLICE).otherwise(col(SLICE))
        )
        df, _ = slicing.spread(df.where((col(SLICE) == _BOUNDARY_SLICE) | run_filter))
        df = _merge_adjacent_runs(df, window, count_instants)
    return drop_slice_columns(df.where(run_filter))


def _merge_adjacent_runs(
    df: DataFrame, window: WindowSpec, count_instants: bool
) -> DataFrame:
    """Merge consecutive rows with equal states and fill null `until` from the next run's start."""
    row_cols = {"previous": coalesce("previous", lag("state").over(window))}
    run_cols = {"until": coalesce("until", lead("since").over(window))}
    if count_instants:
        # A run's count is the cumulative count at the next run's start minus that at its own.
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_cols["_passed"] = F.sum("instants").over(running_window) - col("instants")
        row_cols["_total"] = F.sum("instants").over(full_window)
        run_cols["instants"] = coalesce(lead("_passed").over(window), "_total") - col(
            "_passed"
        )
    changes_df = df.withColumns(row_cols).where("NOT (previous <=> state)")
    return changes_df.withColumns(run_cols).drop("_passed", "_total")
