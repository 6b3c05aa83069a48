"""Network-wide outage metrics over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from linewatch.analytics.outages import outage_intervals
from linewatch.feeds import Feeds
from linewatch.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    earliest_peak_time,
    period_number,
    period_start,
)
from linewatch.operators.intervals import explode_endpoints
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.series import explode_range
from linewatch.operators.slicing import Slicing
from linewatch.sources.scratch import materialize


def count_failing_services(feeds: Feeds, period_seconds: int) -> DataFrame:
    """Count distinct `services` with a new outage in each `period`, omitting empty periods."""
    return (
        outage_intervals(feeds)
        .groupBy(period_number("since", period_seconds).alias("period"))
        .agg(count_distinct("service_id").alias("services"))
    )


def hourly_peak_outages(feeds: Feeds) -> DataFrame:
    """Return peak concurrent outages and the peak time for each hour since the first outage."""
    deltas = materialize(
        explode_endpoints(outage_intervals(feeds))
        .groupBy("time")
        .agg(F.sum("step").alias("down"))
    )
    first_hour_df = deltas.agg(period_number(F.min("time"), HOUR).alias("first"))
    last_hour = period_number(feeds.cutoff, HOUR)
    hours = explode_range(first_hour_df, "hour", col("first"), last_hour, spread=True)
    # A zero delta at each hour boundary carries the running count forward into that hour.
    hour_boundaries = hours.select(
        period_start(col("hour"), HOUR).alias("time"), lit(0).alias("down")
    )
    running_counts = compute_running_aggregates(
        deltas.withColumn("is_tick", lit(False)).unionByName(
            hour_boundaries.withColumn("is_tick", lit(True))
        ),
        Slicing.measure(None, "time", deltas, hour_boundaries),
        "time",
        {"down": F.sum},
        ties=["is_tick"],
        contributors=deltas,
    )
    return (
        running_counts.where(col("time") < feeds.cutoff)
        .groupBy(period_start(period_number("time", HOUR), HOUR).alias("hour_start"))
        .agg(
            F.max("down").alias("peak_down"),
            earliest_peak_time("down", "time").alias("peak_at"),
        )
    )


def outage_surges(
    feeds: Feeds,
    bucket_seconds: int = 10 * MINUTE,
    min_services: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Find buckets whose failing service count exceeds `factor` times the trailing 24-hour mean.

    The 24 hours after the first outage are excluded because their baseline is incomplete.
    """
    buckets_per_day = DAY // bucket_seconds
    window = Window.orderBy("period")
    services = col("services")
    trailing_day_total = col("day_before")
    return (
        count_failing_services(feeds, bucket_seconds)
        .withColumns(
            {
                "day_before": F.sum(services).over(
                    window.rangeBetween(-buckets_per_day, 0)
                )
                - services,
                "age": col("period") - F.min("period").over(window),
            }
        )
        .where((col("age") >= buckets_per_day) & (services >= min_services))
        .where(services * buckets_per_day > trailing_day_total * factor)
        .select(
            period_start(col("period"), bucket_seconds).alias("bucket_start"),
            services,
            (trailing_day_total / buckets_per_day).alias("baseline"),
        )
    )
