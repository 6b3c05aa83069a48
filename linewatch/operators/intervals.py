"""Operators on half-open intervals: rows valid from `since` (inclusive) to `until` (exclusive).

A null `until` means that the interval has not ended.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    unix_seconds,
    when,
    year,
)

from linewatch.functions.instants import (
    DAY,
    date_of_day,
    period_number,
    add_seconds,
    utc_date,
)
from linewatch.operators.grid import Grid
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.sampling import Sample
from linewatch.operators.series import explode_range
from linewatch.operators.slicing import SLICE, Slicing


def ends_after(until: Column, timestamp: Column) -> Column:
    """Return whether an interval is open-ended or ends after `timestamp`."""
    return until.isNull() | (until > timestamp)


def intersect_intervals(
    left_df: DataFrame, right_df: DataFrame, slicing: Slicing
) -> DataFrame:
    """Return the non-empty intersections of left and right intervals with the same key.

    Within a side, a key's intervals must not overlap. The result has the columns of both sides.

    An intersection starts where one of its two intervals starts, so it is enough to sort by start
    time and forward-fill the latest interval of each side. This needs one shuffle and no join.
    """
    starts_df = _explode_to_slices(left_df, slicing, "_left").unionByName(
        _explode_to_slices(right_df, slicing, "_right"), allowMissingColumns=True
    )
    starts_df, slice_window = slicing.spread(starts_df)
    window = slice_window.orderBy("since", F.col("_left").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sides = {"_left": left_df, "_right": right_df}
    payload_cols = [
        F.col(side)[name].alias(name)
        for side, df in sides.items()
        for name in df.columns
        if name not in (*slicing.keys, "since", "until")
    ]
    earliest_end = least("_left.until", "_right.until").alias("until")
    return (
        starts_df.withColumns(
            {side: last(side, ignorenulls=True).over(window) for side in sides}
        )
        .where("_left IS NOT NULL AND _right IS NOT NULL AND _copy = 0")
        .select(*slicing.keys, "since", earliest_end, *payload_cols)
        .where(ends_after(F.col("until"), F.col("since")))
    )


def _explode_to_slices(
    intervals_df: DataFrame, slicing: Slicing, side: str
) -> DataFrame:
    """Replicate each interval to every slice it spans; `_copy` is 0 in its first slice."""
    value_cols = [
        name for name in intervals_df.columns if name not in (*slicing.keys, "since")
    ]
    spanned_slices = sequence(slicing.slice_of("since"), slicing.slice_of("until"))
    return intervals_df.where(ends_after(F.col("until"), F.col("since"))).select(
        *slicing.keys,
        "since",
        struct(*value_cols).alias(side),
        posexplode(spanned_slices).alias("_copy", SLICE),
    )


def sessionize_intervals(
    df: DataFrame, slicing: Slicing, max_gap_seconds: int = 0
) -> DataFrame:
    """Group each key's overlapping or nearby intervals into sessions identified by `chain_start`.

    An interval extends the current session unless it starts more than `max_gap_seconds` after all
    earlier intervals have ended. `until` must not be null.
    """
    if not slicing.piled:
        return _sweep_sessions(df, slicing, max_gap_seconds)
    # Intervals with the same start cannot be split across slices, so sessionize only the longest.
    join_keys = [*slicing.keys, "since"]
    longest_df = df.groupBy(*join_keys).agg(F.max("until").alias("until"))
    sessions_df = _sweep_sessions(longest_df, slicing, max_gap_seconds).drop("until")
    return df.join(sessions_df, join_keys).select(*df.columns, "chain_start")


def _sweep_sessions(
    intervals_df: DataFrame, slicing: Slicing, max_gap_seconds: int
) -> DataFrame:
    max_end_df = compute_running_aggregates(
        intervals_df.withColumn("_reach", F.col("until")),
        slicing,
        "since",
        {"_reach": F.max},
        with_before=True,
    )
    within_gap = coalesce(
        F.col("since") <= add_seconds("_reach_before", max_gap_seconds), lit(False)
    )
    flagged_df = max_end_df.withColumns(
        {"_follows": within_gap, "chain_start": when(~within_gap, F.col("since"))}
    ).drop("_reach", "_reach_before")
    sessions_df = compute_running_aggregates(
        flagged_df, slicing, "since", {"chain_start": F.max}, ties=["_follows"]
    )
    return sessions_df.drop("_follows")


def explode_endpoints(intervals_df: DataFrame) -> DataFrame:
    """Return one row per interval endpoint, with `time` and a `step` of 1 (start) or -1 (end)."""
    endpoints = array(
        struct(F.col("since").alias("time"), lit(1).cast("long").alias("step")),
        struct(F.col("until").alias("time"), lit(-1).cast("long").alias("step")),
    )
    return intervals_df.select("*", inline(endpoints)).where(F.col("time").isNotNull())


def split_by_day(intervals_df: DataFrame) -> DataFrame:
    """Split each interval into one row per UTC `date` with a positive duration in `seconds`.

    Endpoints are floored to seconds first. `until` must not be null.
    """
    return _split_by_period(
        intervals_df, lambda col: period_number(col, DAY), date_of_day
    )


def split_by_month(intervals_df: DataFrame) -> DataFrame:
    """Like `split_by_day` for UTC calendar months; `date` is the first of the month."""

    def months_since_year_one(time_col: str) -> Column:
        return (year(utc_date(time_col)) - 1) * 12 + F.month(utc_date(time_col)) - 1

    year_one = lit("0001-01-01").cast("date")
    return _split_by_period(
        intervals_df, months_since_year_one, lambda month: add_months(year_one, month)
    )


def _split_by_period(
    df: DataFrame,
    to_period: Callable[[str], Column],
    to_start_date: Callable[[Column], Column],
) -> DataFrame:
    period = F.col("_period")
    start, end = (
        unix_date(to_start_date(n)).cast("long") * DAY for n in (period, period + 1)
    )
    seconds = least(unix_seconds("until"), end) - greatest(unix_seconds("since"), start)
    return (
        explode_range(df, "_period", to_period("since"), to_period("until"))
        .withColumns({"date": to_start_date(period), "seconds": seconds})
        .where(F.col("seconds") > 0)
        .drop("_period")
    )


def join_points(intervals_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Range-join each interval to the points whose `time` it contains, without a join key.

    The axis is bucketed into cells with about equal point counts, which turns the range condition
    into an equi-join. False matches can occur only in an interval's first and last cell.
    """
    sample = Sample.draw([points_df], None, "time")
    grid = Grid.fit(sample.positions, math.sqrt(len(sample.rows) * sample.weight))
    spanned_cells = sequence(grid.cell("since"), grid.cell("until"))
    exploded_df = intervals_df.withColumn("_cell", explode(spanned_cells))
    return (
        exploded_df.join(points_df.withColumn("_cell", grid.cell("time")), "_cell")
        .where(
            (F.col("since") <= F.col("time"))
            & ends_after(F.col("until"), F.col("time"))
        )
        .drop("_cell")
    )
