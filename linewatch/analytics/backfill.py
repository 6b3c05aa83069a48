"""Batched point-in-time queries.

The feeds are converted to intervals once and requests are matched against them, so the number of
scans does not depend on the number of query timestamps. Pass feeds without a cutoff, since each
request supplies its own.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    unix_seconds,
    when,
)

from linewatch.analytics.attribution import is_business, join_assignment_as_of
from linewatch.analytics.customers import count_services_over_time
from linewatch.analytics.holdings import holding_intervals
from linewatch.analytics.outages import outage_intervals
from linewatch.feeds import Feeds
from linewatch.functions.instants import parse_instant, seconds_between
from linewatch.functions.rules import has_customer, has_status
from linewatch.functions.text import null_if_empty
from linewatch.operators.intervals import (
    explode_endpoints,
    intersect_intervals,
    join_points,
)
from linewatch.operators.lookup import join_aggregate
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.runs import compute_runs
from linewatch.operators.slicing import Slicing
from linewatch.schemas import DOWN
from linewatch.sources.scratch import materialize


def customers_in_downtime_at_times(feeds: Feeds, query_times: DataFrame) -> DataFrame:
    """Return the customers in downtime for each request with a valid `query_time`."""
    down_holdings = _get_down_holdings(feeds, holding_intervals(feeds))
    return join_points(down_holdings, _filter_valid_requests(query_times)).select(
        "query_id", "customer_id", "service_id", "segment"
    )


def business_downtime_stats_at_times(feeds: Feeds, query_times: DataFrame) -> DataFrame:
    """Return business outage count, mean and max duration as of each request's valid `query_time`.

    Two sweeps over the timeline avoid joining requests to outages. The forward sweep tracks the
    counts, the signed sum of endpoints and the longest closed outage. The backward sweep tracks
    the earliest start among outages that have not ended, which gives the longest open outage.
    """
    requests = _filter_valid_requests(query_times)
    outages = join_assignment_as_of(
        outage_intervals(feeds), "since", feeds.assignments, feeds.slicing
    )
    timeline = materialize(
        _build_outage_timeline(outages.where(is_business()), requests)
    )
    slicing = Slicing.along("time", timeline)

    def aggregate_timeline(aggregations: dict, **options) -> DataFrame:
        return compute_running_aggregates(
            timeline, slicing, "time", aggregations, **options
        ).where("is_asked")

    forward_stats = aggregate_timeline(
        {"started": F.sum, "open": F.sum, "net_seconds": F.sum, "longest": F.max}
    )
    backward_stats = aggregate_timeline(
        {"oldest": F.min}, reverse=True, with_before=True
    )
    query_seconds = unix_seconds("time")
    earliest_open_start = when(col("open") > 0, col("oldest_before"))
    total_seconds = col("open").cast("decimal(18, 0)") * query_seconds - col(
        "net_seconds"
    )
    stats = forward_stats.join(
        backward_stats.select("time", "oldest_before"), "time"
    ).select(
        "time",
        col("started").alias("business_outages"),
        try_divide(total_seconds.cast("double"), "started").alias(
            "mean_duration_seconds"
        ),
        greatest("longest", seconds_between(earliest_open_start, "time")).alias(
            "max_duration_seconds"
        ),
    )
    return join_aggregate(requests, stats, "time").drop("time")


def customer_inquiry_answers(feeds: Feeds, inquiries: DataFrame) -> DataFrame:
    """Count the customer's active and down services as of each inquiry's timestamp.

    Both are 0 for an unknown customer, and null if the inquiry lacks a customer or a valid time.
    """
    parsed_inquiries = inquiries.select(
        "inquiry_id",
        null_if_empty(col("customer_id")).alias("customer_id"),
        parse_instant("query_time").alias("time"),
    )
    is_valid = has_customer() & col("time").isNotNull()
    valid_inquiries = parsed_inquiries.where(is_valid)
    holdings = holding_intervals(feeds)
    counts, _ = count_services_over_time(
        holdings,
        _get_down_holdings(feeds, holdings),
        valid_inquiries.drop("inquiry_id"),
    )
    return (
        valid_inquiries.join(counts, ["customer_id", "time"])
        .unionByName(parsed_inquiries.where(~is_valid), allowMissingColumns=True)
        .select("inquiry_id", "active_services", "down_services")
    )


def _filter_valid_requests(query_times: DataFrame) -> DataFrame:
    requests = query_times.select("query_id", parse_instant("query_time").alias("time"))
    return requests.where(col("time").isNotNull())


def _get_down_holdings(feeds: Feeds, holdings: DataFrame) -> DataFrame:
    """Intersect holdings with DOWN intervals, which end at the next report of any other status."""
    down_runs = compute_runs(
        feeds.reports, feeds.slicing, has_status(DOWN), only=col("state")
    )
    return intersect_intervals(
        down_runs.select("service_id", "since", "until"), holdings, feeds.slicing
    )


def _build_outage_timeline(outages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per distinct outage start, outage end or request timestamp."""
    sentinel_end = lit("+20000-01-01T00:00:00Z").cast("timestamp")
    endpoints = explode_endpoints(
        outages.withColumn("until", coalesce("until", sentinel_end))
    )
    query_points = requests.select("time", lit(0).alias("step"))
    delta = col("step")
    return (
        endpoints.unionByName(query_points, allowMissingColumns=True)
        .groupBy("time")
        .agg(
            bool_or(delta == 0).alias("is_asked"),
            count_if(delta > 0).alias("started"),
            F.sum(delta).alias("open"),
            # Use decimal because summing billions of epoch timestamps can overflow a long.
            F.sum((delta * unix_seconds("time")).cast("decimal(38, 0)")).alias(
                "net_seconds"
            ),
            F.max(when(delta < 0, seconds_between("since", "until"))).alias("longest"),
            F.min(when(delta < 0, col("since"))).alias("oldest"),
        )
    )
