"""Approximate dashboard metrics computed from fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from linewatch.analytics.attribution import customer_outages
from linewatch.analytics.outages import outages_as_of_cutoff
from linewatch.feeds import Feeds
from linewatch.functions.instants import utc_date
from linewatch.functions.rules import has_status
from linewatch.schemas import DOWN


def approx_affected_customers(feeds: Feeds, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct affected customers per outage start date and trailing 7-day window.

    Builds one HyperLogLog sketch per day and unions them for the weekly estimate. The default
    sketch size gives a standard error of 0.8%.
    """
    trailing_week = Window.orderBy(unix_date("start_date")).rangeBetween(
        -6, Window.currentRow
    )
    return (
        customer_outages(feeds)
        .groupBy(utc_date("since").alias("start_date"))
        .agg(
            count("*").alias("outages"),
            hll_sketch_agg("customer_id", log2_buckets).alias("sketch"),
        )
        .select(
            "start_date",
            "outages",
            hll_sketch_estimate("sketch").alias("customers_day"),
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_week)).alias(
                "customers_week"
            ),
        )
    )


def approx_duration_quantiles(
    feeds: Feeds, percentiles: Sequence[int] = (50, 95, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate outage duration percentiles per start date, with rank error up to 1/`accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        outages_as_of_cutoff(feeds)
        .groupBy(utc_date("since").alias("start_date"))
        .agg(
            count("*").alias("outages"),
            percentile_approx("duration_seconds", probabilities, accuracy).alias(
                "quantiles"
            ),
            F.max("duration_seconds").alias("max_duration_seconds"),
        )
        .select(
            "start_date",
            "outages",
            *(
                col("quantiles")[i].alias(f"p{p}_seconds")
                for i, p in enumerate(percentiles)
            ),
            "max_duration_seconds",
        )
    )


def approx_noisiest_services(feeds: Feeds, share_denominator: int = 1000) -> DataFrame:
    """Return the services that send at least 1/`share_denominator` of all DOWN reports.

    The counts are exact. Partial aggregation already reduces a noisy service to one row per task,
    so a frequent-items sketch would save little and need a second scan to confirm its candidates.
    """
    down_reports = feeds.reports.where(has_status(DOWN))
    counts = down_reports.groupBy("service_id").agg(count("*").alias("down_reports"))
    total = counts.agg(F.sum("down_reports")).scalar()
    return counts.withColumn("total_down_reports", total).where(
        col("down_reports") * share_denominator >= col("total_down_reports")
    )
