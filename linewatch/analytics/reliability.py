"""Service reliability metrics, independent of customer assignment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lead,
    try_divide,
    when,
)

from linewatch.analytics.outages import (
    outage_intervals,
    outages_as_of_cutoff,
    status_runs,
)
from linewatch.feeds import Feeds
from linewatch.functions.instants import (
    HOUR,
    WEEK,
    earliest_peak_time,
    period_number,
    seconds_between,
    add_seconds,
    utc_date,
)
from linewatch.functions.rules import rank_is_down, rank_time, report_rank
from linewatch.operators.intervals import explode_endpoints, split_by_day
from linewatch.operators.running import compute_running_aggregates


def service_reliability(feeds: Feeds) -> DataFrame:
    """Compute availability, MTTR and MTBF per service, starting at its first UP or DOWN report."""
    is_down = col("state")
    duration = seconds_between("since", coalesce("until", feeds.cutoff))
    observed_seconds = col("observed_seconds")
    down_seconds = col("down_seconds")
    return (
        status_runs(feeds.reports, feeds.slicing)
        .groupBy("service_id")
        .agg(
            F.sum(duration).alias("observed_seconds"),
            count_if(is_down).alias("outages"),
            F.sum(when(is_down, duration).otherwise(0)).alias("down_seconds"),
            avg(when(is_down, seconds_between("since", "until"))).alias(
                "mean_repair_seconds"
            ),
        )
        .select(
            "service_id",
            observed_seconds,
            "outages",
            down_seconds,
            (1 - try_divide(down_seconds, observed_seconds)).alias("availability"),
            "mean_repair_seconds",
            try_divide(observed_seconds - down_seconds, "outages").alias(
                "mean_between_seconds"
            ),
        )
    )


def repeat_faults(feeds: Feeds, within_seconds: int = WEEK) -> DataFrame:
    """Count daily repairs and those followed by another outage within `within_seconds`.

    A high `repeat_rate` means faults are cleared without being fixed. The rate counts services, so
    one flapping line cannot dominate it. Repairs whose window ends after the cutoff are excluded.
    """
    window_end = add_seconds("since", within_seconds)
    return (
        status_runs(feeds.reports, feeds.slicing, only=~col("state"))
        .where(col("previous") & (window_end <= feeds.cutoff))
        .groupBy(utc_date("since").alias("repair_date"), "service_id")
        .agg(
            count("*").alias("repairs"),
            count_if(col("until") <= window_end).alias("repeats"),
        )
        .groupBy("repair_date")
        .agg(
            F.sum("repairs").alias("repairs"),
            F.sum("repeats").alias("repeats"),
            count("*").alias("services"),
            count_if(col("repeats") > 0).alias("repeat_services"),
        )
        .withColumn("repeat_rate", col("repeat_services") / col("services"))
    )


def service_daily_downtime(feeds: Feeds) -> DataFrame:
    """Aggregate outage count and downtime per service and UTC day, omitting days with no outage."""
    return (
        split_by_day(outages_as_of_cutoff(feeds))
        .groupBy("service_id", col("date").alias("report_date"))
        .agg(
            count("*").alias("outages"),
            F.sum("seconds").alias("down_seconds"),
            F.max("seconds").alias("longest_seconds"),
        )
    )


def flapping_services(
    feeds: Feeds, min_starts: int = 5, within_seconds: int = HOUR
) -> DataFrame:
    """Find services with at least `min_starts` outage starts in a sliding window, and their peak.

    Each start increments a running count and decrements it one window later. This takes linear
    time, whereas a sliding window frame would be rescanned for every row.
    """
    start_windows = outage_intervals(feeds).withColumn(
        "until", add_seconds("since", within_seconds)
    )
    deltas = explode_endpoints(start_windows).select(
        "service_id", "time", "step", col("step").alias("starts")
    )
    is_flapping = col("starts") >= min_starts
    return (
        compute_running_aggregates(
            deltas, feeds.slicing, "time", {"starts": F.sum}, ties=["step"]
        )
        .where(col("step") > 0)
        .groupBy("service_id")
        .agg(
            F.max("starts").alias("peak_starts"),
            earliest_peak_time("starts", "time").alias("peak_at"),
            F.min(when(is_flapping, col("time"))).alias("first_flap_at"),
            count("*").alias("outages"),
        )
        .where(col("peak_starts") >= min_starts)
    )


def monitoring_gaps(feeds: Feeds, longer_than_seconds: int = 36 * HOUR) -> DataFrame:
    """Find long gaps between a service's reports, or between its last report and the cutoff.

    Such a gap cannot fit inside a time bucket of the threshold's length, so each bucket is
    pre-aggregated to its first and last report before any shuffle or sort.
    """
    buckets = feeds.reports.groupBy(
        "service_id", period_number("time", longer_than_seconds).alias("period")
    ).agg(F.min("time").alias("first_time"), F.max(report_rank()).alias("last_rank"))
    next_report = lead("first_time").over(
        Window.partitionBy("service_id").orderBy("period")
    )
    gap_start = rank_time("last_rank")
    gap_end = coalesce("next_report", feeds.cutoff)
    return (
        buckets.withColumn("next_report", next_report)
        .select(
            "service_id",
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            seconds_between(gap_start, gap_end).alias("gap_seconds"),
            col("next_report").isNull().alias("ongoing"),
            rank_is_down("last_rank").alias("was_down"),
        )
        .where(col("gap_seconds") > longer_than_seconds)
    )
