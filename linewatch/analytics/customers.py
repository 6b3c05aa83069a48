"""Customer-level downtime across services and assignment changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    unix_seconds,
)

from linewatch.analytics.attribution import (
    customer_outages,
    duration_stats,
    is_business,
)
from linewatch.analytics.holdings import holding_intervals
from linewatch.analytics.outages import outages_as_of_cutoff
from linewatch.feeds import Feeds
from linewatch.functions.instants import (
    DAY,
    date_of_day,
    period_number,
    seconds_between,
)
from linewatch.operators.intervals import (
    explode_endpoints,
    intersect_intervals,
    sessionize_intervals,
)
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.runs import compute_runs
from linewatch.operators.series import fill_missing_periods
from linewatch.operators.slicing import Slicing
from linewatch.sources.scratch import materialize


def downtime_by_customer(feeds: Feeds) -> DataFrame:
    """Aggregate outages by the customer who held the service when each outage began."""
    return (
        customer_outages(feeds)
        .groupBy("customer_id")
        .agg(
            count("*").alias("outages"),
            count_if(is_business()).alias("business_outages"),
            count_distinct("service_id").alias("services"),
            F.sum("duration_seconds").alias("total_seconds"),
            *duration_stats(),
        )
    )


def outage_customer_slices(feeds: Feeds) -> DataFrame:
    """Split outages at customer or segment changes and attribute each slice to its customer."""
    return intersect_outages_with_holdings(feeds, holding_intervals(feeds)).select(
        "service_id",
        "downtime_start",
        col("since").alias("slice_start"),
        col("until").alias("slice_end"),
        seconds_between("since", "until").alias("duration_seconds"),
        "customer_id",
        "segment",
    )


def customer_disturbance_periods(feeds: Feeds) -> DataFrame:
    """Return periods when a customer had any service down, with the affected service count."""
    slices = materialize(
        intersect_outages_with_holdings(feeds, holding_intervals(feeds)).select(
            "customer_id", "service_id", "since", "until"
        )
    )
    return (
        sessionize_intervals(slices, Slicing.measure("customer_id", "since", slices))
        .groupBy("customer_id", col("chain_start").alias("period_start"))
        .agg(
            F.max("until").alias("period_end"),
            count_distinct("service_id").alias("services"),
        )
        .select(
            "customer_id",
            "period_start",
            "period_end",
            seconds_between("period_start", "period_end").alias("duration_seconds"),
            "services",
        )
    )


def customer_blackouts(feeds: Feeds, min_services: int = 2) -> DataFrame:
    """Return periods when a customer held at least `min_services` services and all were down."""
    holdings = holding_intervals(feeds)
    counts, customer_slicing = count_services_over_time(
        holdings, intersect_outages_with_holdings(feeds, holdings)
    )
    active_services = col("active_services")
    is_blackout = (active_services >= min_services) & (
        col("down_services") == active_services
    )
    return compute_runs(
        counts, customer_slicing, is_blackout, only=col("state")
    ).select(
        "customer_id",
        col("since").alias("blackout_start"),
        col("until").alias("blackout_end"),
        seconds_between("since", "until").alias("duration_seconds"),
    )


def count_services_over_time(
    holdings: DataFrame, down_holdings: DataFrame, query_points: DataFrame | None = None
) -> tuple[DataFrame, Slicing]:
    """Count each customer's `active_services` and `down_services` at every interval endpoint.

    `query_points` supplies extra (`customer_id`, `time`) pairs to evaluate. Returns the counts and
    the slicing by customer. Deltas are pre-aggregated per timestamp, so a mass outage across all
    of a large customer's services collapses to a single row.
    """
    deltas = _service_count_deltas(holdings, down_holdings, "customer_id")
    if query_points is not None:
        deltas = deltas.unionByName(
            query_points.withColumns({"held": lit(0), "down": lit(0)})
        )
    net_deltas = materialize(
        deltas.groupBy("customer_id", "time").agg(
            F.sum("held").alias("active_services"), F.sum("down").alias("down_services")
        )
    )
    slicing = Slicing.measure("customer_id", "time", net_deltas)
    aggregations = {"active_services": F.sum, "down_services": F.sum}
    return (
        compute_running_aggregates(net_deltas, slicing, "time", aggregations),
        slicing,
    )


def segment_daily_availability(feeds: Feeds) -> DataFrame:
    """Compute provisioned service-seconds and availability per day and segment.

    To avoid exploding intervals by day, those active at the end of a day count as a full day, and
    each start or end within the day adjusts the total by its offset from midnight.
    """
    holdings = holding_intervals(feeds).withColumn(
        "until", coalesce("until", feeds.cutoff)
    )
    time_of_day = pmod(unix_seconds("time"), lit(DAY))
    daily_deltas = (
        _service_count_deltas(
            holdings, intersect_outages_with_holdings(feeds, holdings), "segment"
        )
        .groupBy("segment", period_number("time", DAY).alias("day"))
        .agg(
            *(F.sum(metric).alias(metric) for metric in ("held", "down")),
            *(
                F.sum(col(metric) * time_of_day).alias(f"{metric}_lag")
                for metric in ("held", "down")
            ),
        )
    )
    cumulative_window = Window.partitionBy("segment").orderBy("day")
    provisioned_seconds, down_seconds = (
        F.sum(metric).over(cumulative_window) * DAY - col(f"{metric}_lag")
        for metric in ("held", "down")
    )
    return (
        fill_missing_periods(daily_deltas, "day", keys=["segment"])
        .select(
            date_of_day(col("day")).alias("report_date"),
            "segment",
            provisioned_seconds.alias("provisioned_seconds"),
            down_seconds.alias("down_seconds"),
        )
        .where(col("provisioned_seconds") > 0)
        .withColumn(
            "availability", 1 - col("down_seconds") / col("provisioned_seconds")
        )
    )


def intersect_outages_with_holdings(feeds: Feeds, holdings: DataFrame) -> DataFrame:
    """Intersect outages with holdings, keeping the original outage start as `downtime_start`."""
    outages = outages_as_of_cutoff(feeds).select(
        "service_id", "since", "until", col("since").alias("downtime_start")
    )
    return intersect_intervals(outages, holdings, feeds.slicing)


def _service_count_deltas(
    holdings: DataFrame, down_holdings: DataFrame, key_col: str
) -> DataFrame:
    """Return `key_col`, `time` and the `held` and `down` service count deltas at each endpoint."""
    delta, zero = col("step"), lit(0)
    held_deltas = explode_endpoints(holdings).select(
        key_col, "time", delta.alias("held"), zero.alias("down")
    )
    down_deltas = explode_endpoints(down_holdings).select(
        key_col, "time", zero.alias("held"), delta.alias("down")
    )
    return held_deltas.unionByName(down_deltas)
