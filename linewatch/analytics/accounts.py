"""Business impact of downtime: SLA breaches and customer churn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from linewatch.analytics.customers import intersect_outages_with_holdings
from linewatch.analytics.holdings import holding_intervals
from linewatch.analytics.outages import outages_as_of_cutoff
from linewatch.feeds import Feeds
from linewatch.functions.bands import assign_band
from linewatch.functions.instants import DAY, HOUR, WEEK, seconds_between, add_seconds
from linewatch.functions.office_hours import OfficeHours
from linewatch.functions.rules import has_customer
from linewatch.operators.intervals import ends_after, split_by_month
from linewatch.operators.lookup import sliced_join
from linewatch.operators.runs import compute_runs
from linewatch.schemas import BUSINESS

# Downtime band labels mapped to their exclusive upper bounds, in seconds.
_DOWNTIME_BANDS = {"none": 1, "under_an_hour": HOUR, "under_a_day": DAY}


def sla_breaches(feeds: Feeds, max_downtime_ppm: int = 1000) -> DataFrame:
    """Return monthly SLA breaches by business customer and service.

    Allowed downtime is given in parts per million of the time the customer held the service in
    the business segment during that UTC month, up to the cutoff. The default is 99.9% availability.
    Outages are clipped to that time. A service credit is owed on `excess_seconds`.
    """
    holdings = (
        holding_intervals(feeds)
        .where(col("segment") == BUSINESS)
        .withColumn("until", coalesce("until", feeds.cutoff))
    )
    outages = intersect_outages_with_holdings(feeds, holdings).select(
        *holdings.columns, lit(True).alias("is_down")
    )
    intervals = holdings.withColumn("is_down", lit(False)).union(outages)
    is_down = col("is_down")
    seconds = col("seconds")
    held_seconds = col("held_seconds")
    down_seconds = col("down_seconds")
    return (
        split_by_month(intervals)
        .groupBy("customer_id", "service_id", col("date").alias("month"))
        .agg(
            F.sum(when(~is_down, seconds)).alias("held_seconds"),
            F.sum(when(is_down, seconds)).alias("down_seconds"),
        )
        .withColumn("availability", 1 - down_seconds / held_seconds)
        .withColumn(
            "excess_seconds",
            down_seconds - floor(held_seconds * max_downtime_ppm / 1_000_000),
        )
        .where(col("excess_seconds") > 0)
    )


def office_hours_downtime(
    feeds: Feeds, office_hours: OfficeHours = OfficeHours()
) -> DataFrame:
    """Return total and office-hours downtime for each business customer with downtime.

    Off-hours outages have little business impact, so office-hours downtime is the better metric
    for prioritizing outreach. Both sum over services held in the business segment at the time.
    """
    holdings = holding_intervals(feeds).where(col("segment") == BUSINESS)
    return (
        intersect_outages_with_holdings(feeds, holdings)
        .groupBy("customer_id")
        .agg(
            F.sum(seconds_between("since", "until")).alias("down_seconds"),
            F.sum(office_hours.seconds_between("since", "until")).alias(
                "office_seconds"
            ),
        )
    )


def churn_by_downtime(feeds: Feeds, window_seconds: int = 2 * WEEK) -> DataFrame:
    """Compute the service churn rate for each band of prior downtime.

    The cohort is the services with a customer at the landmark time, `window_seconds` before the
    cutoff. That customer's downtime is measured in the window before the landmark, and a service
    has churned if they stopped holding it in the window after. Separate windows prevent reverse
    causality, where downtime caused by a cancellation is mistaken for the reason for it.
    """
    landmark = add_seconds(feeds.cutoff, -window_seconds)
    observation_start = add_seconds(landmark, -window_seconds)
    tenures = (
        compute_runs(
            feeds.assignments, feeds.slicing, struct("customer_id"), greatest_wins=True
        )
        .where((col("since") <= landmark) & ends_after(col("until"), landmark))
        .select(
            "service_id",
            "state.customer_id",
            greatest("since", observation_start).alias("counted_from"),
            col("until").isNotNull().alias("is_lost"),
        )
        .where(has_customer())
    )
    outages = outages_as_of_cutoff(feeds).where(
        (col("until") > observation_start) & (col("since") < landmark)
    )
    overlap_seconds = seconds_between(
        greatest("since", "counted_from"), least("until", landmark)
    )
    downtime = sliced_join(outages, tenures, feeds.slicing, "since").select(
        "service_id", "is_lost", greatest(overlap_seconds, lit(0)).alias("seconds")
    )
    return (
        downtime.union(tenures.select("service_id", "is_lost", lit(0)))
        .groupBy("service_id", "is_lost")
        .agg(F.sum("seconds").alias("seconds"))
        .groupBy(
            assign_band(col("seconds"), _DOWNTIME_BANDS, "a_day_or_more").alias(
                "downtime"
            )
        )
        .agg(count("*").alias("services"), count_if("is_lost").alias("lost_services"))
        .withColumn("churn_rate", col("lost_services") / col("services"))
    )
