"""Data quality checks for feed validity, consistency and event ordering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from linewatch.analytics.state import latest_assignments
from linewatch.feeds import Feeds, union_feed_checks, normalize_feed
from linewatch.functions.bands import assign_band
from linewatch.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    seconds_between,
    utc_date,
)
from linewatch.functions.rules import has_customer, has_documented_values, has_status
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.slicing import Slicing
from linewatch.schemas import UP, Feed
from linewatch.sources.scratch import materialize

# Bands for the delay from event time to arrival: label -> exclusive upper bound in seconds.
_DELAY_BANDS = {
    "ahead_of_time": 0,
    "under_ten_minutes": 10 * MINUTE,
    "under_an_hour": HOUR,
    "under_a_day": DAY,
    "under_a_week": WEEK,
}


def event_counts(feeds: Feeds) -> DataFrame:
    """Count each feed's total rows and the rows usable as of the cutoff."""

    def count_rows(feed: Feed) -> DataFrame:
        is_usable = col("service_id").isNotNull() & (col("time") <= feeds.cutoff)
        return normalize_feed(feeds.events[feed], feed).agg(
            count("*").alias("row_count"), count_if(is_usable).alias("usable_rows")
        )

    return union_feed_checks(feeds.events, count_rows)


def feed_quality_profile(feeds: Feeds) -> DataFrame:
    """Profile total rows, invalid rows, services and time range per feed and arrival date."""

    def profile_feed(feed: Feed) -> DataFrame:
        return (
            normalize_feed(feeds.events[feed], feed)
            .groupBy(utc_date("arrived_at").alias("arrival_date"))
            .agg(
                count("*").alias("row_count"),
                count_if(col("time").isNull()).alias("bad_time_rows"),
                count_if(col("service_id").isNull()).alias("no_service_rows"),
                count_if(~has_documented_values(feed)).alias("bad_value_rows"),
                count_distinct("service_id").alias("services"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
        )

    return union_feed_checks(feeds.events, profile_feed)


def event_conflicts(feeds: Feeds) -> DataFrame:
    """Find the (`service_id`, `time`) keys that have conflicting records within a feed."""

    def find_conflicts(feed: Feed) -> DataFrame:
        return (
            feeds.usable(feed)
            .groupBy(*feed.columns)
            .count()
            .groupBy("service_id", "time")
            .agg(count("*").alias("variants"), F.sum("count").alias("row_count"))
            .where(col("variants") > 1)
        )

    return union_feed_checks(feeds.events, find_conflicts)


def delivery_delays(feeds: Feeds) -> DataFrame:
    """Return the row count and cumulative share of rows per feed and `delay` band.

    Shows how long to wait for late data after a cutoff before treating a report as final.
    """
    delay = seconds_between("time", "arrived_at")
    band = assign_band(delay, _DELAY_BANDS, "a_week_or_more").alias("delay")

    def build_histogram(feed: Feed) -> DataFrame:
        aggs = count("*").alias("row_count"), F.max(delay).alias("max_delay_seconds")
        return feeds.usable(feed).groupBy(band).agg(*aggs)

    row_sum = F.sum("row_count")
    feed_window = Window.partitionBy("feed")
    cumulative_share = row_sum.over(
        feed_window.orderBy("max_delay_seconds")
    ) / row_sum.over(feed_window)
    return union_feed_checks(feeds.events, build_histogram).withColumn(
        "share_arrived", cumulative_share
    )


def out_of_order_events(feeds: Feeds) -> DataFrame:
    """Return services with out-of-order events, with the event count and maximum lag."""

    def find_out_of_order(feed: Feed) -> DataFrame:
        slicing = Slicing.measure("service_id", "arrived_at", feeds.events[feed])
        events = feeds.usable(feed).select("service_id", "arrived_at", "time")
        service_stats = (
            _with_max_prior_event_time(events, slicing)
            .groupBy("service_id")
            .agg(
                count("*").alias("row_count"),
                count_if(col("time") < col("newest")).alias("out_of_order_rows"),
                F.max(seconds_between("time", "newest")).alias("max_behind_seconds"),
            )
            .where(col("out_of_order_rows") > 0)
        )
        # Materialize so Spark splits the skewed join on a huge delivery under any caller config.
        return materialize(service_stats) if slicing.piled else service_stats

    return union_feed_checks(feeds.events, find_out_of_order)


def _with_max_prior_event_time(events: DataFrame, slicing: Slicing) -> DataFrame:
    """Add `newest`: the max event time of the service's prior deliveries, if after `time`."""
    max_time_agg = {"newest": F.max}
    if not slicing.piled:
        # Break ties by event time so rows in one delivery are never out of order with each other.
        with_newest = events.withColumn("newest", col("time"))
        return compute_running_aggregates(
            with_newest,
            slicing,
            "arrived_at",
            max_time_agg,
            ties=["time"],
            contributors=with_newest,
        )
    # A window cannot split a huge delivery, so pre-aggregate to one row per delivery before sorting.
    deliveries = events.groupBy("service_id", "arrived_at").agg(
        F.max("time").alias("newest")
    )
    running_max = compute_running_aggregates(
        deliveries, slicing, "arrived_at", max_time_agg, with_before=True
    )
    prior_max = running_max.select(
        "service_id", "arrived_at", col("newest_before").alias("newest")
    )
    return events.join(prior_max, ["service_id", "arrived_at"])


def service_coverage_check(feeds: Feeds) -> DataFrame:
    """Find services that are assigned but unmonitored, never provisioned, or up but unassigned."""
    monitored = feeds.reports.groupBy("service_id").agg(
        F.max("time").alias("last_report"),
        F.max(when(has_status(UP), col("time"))).alias("last_up"),
    )
    assigned = latest_assignments(feeds.assignments).withColumnRenamed(
        "time", "assigned_at"
    )
    finding = (
        when(has_customer() & col("last_report").isNull(), "unmonitored")
        .when(col("assigned_at").isNull(), "never_provisioned")
        .when(
            ~has_customer() & (col("last_up") > col("assigned_at")),
            "up_without_customer",
        )
    )
    return (
        monitored.join(assigned, "service_id", "full")
        .select(
            "service_id",
            finding.alias("finding"),
            "customer_id",
            "assigned_at",
            "last_report",
        )
        .where(col("finding").isNotNull())
    )
