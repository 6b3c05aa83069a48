"""Attribute each outage to the customer and segment in effect when it started.

Later assignment changes do not affect the attribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from linewatch.analytics.outages import (
    OUTAGE_COLUMNS,
    OUTAGE_COLUMN_RENAMES,
    close_outages_at_cutoff,
    filter_up_down_reports,
)
from linewatch.feeds import Feeds
from linewatch.functions.rules import has_customer, has_status
from linewatch.operators.asof import asof_join
from linewatch.operators.runs import compute_runs_with_asof
from linewatch.operators.slicing import Slicing
from linewatch.schemas import BUSINESS, DOWN


def is_business() -> Column:
    """Return a predicate matching assignments with a customer in the business segment."""
    return has_customer() & (col("segment") == BUSINESS)


def duration_stats() -> list[Column]:
    """Return mean and maximum duration aggregates. Both are null if there are no outages."""
    return [
        avg("duration_seconds").alias("mean_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    ]


def join_assignment_as_of(
    df: DataFrame, time_col: str, assignments: DataFrame, slicing: Slicing
) -> DataFrame:
    """Add `assigned_at`, `customer_id` and `segment` from the assignment as of `time_col`."""
    return asof_join(
        df, _select_assignment_columns(assignments), slicing, time_col, "assigned_at"
    )


def attributed_outages(feeds: Feeds) -> DataFrame:
    """Return `outages_as_of_cutoff`, each with the assignment in effect at its start, if any."""
    reports = filter_up_down_reports(feeds.reports)
    assignments = _select_assignment_columns(feeds.assignments)
    outages = compute_runs_with_asof(
        reports,
        assignments,
        feeds.slicing,
        has_status(DOWN),
        "assigned_at",
        only=col("state"),
    )
    return close_outages_at_cutoff(feeds.cutoff, outages.drop("state", "previous"))


def customer_outages(feeds: Feeds) -> DataFrame:
    """Return the `attributed_outages` that began while a customer held the service."""
    return attributed_outages(feeds).where(has_customer())


def business_outages(feeds: Feeds) -> DataFrame:
    """Return the `attributed_outages` that began while a business customer held the service."""
    return attributed_outages(feeds).where(is_business())


def provisioning_at_downtime(feeds: Feeds) -> DataFrame:
    """Return outages with a provisioning or deprovisioning row at or before their start."""
    matched_outages = attributed_outages(feeds).where(col("assigned_at").isNotNull())
    return matched_outages.withColumnsRenamed(OUTAGE_COLUMN_RENAMES).select(
        *OUTAGE_COLUMNS, "assigned_at", "customer_id", "segment"
    )


def business_downtimes(feeds: Feeds) -> DataFrame:
    """Return the start, end, duration and customer of every business outage."""
    outages = business_outages(feeds).withColumnsRenamed(OUTAGE_COLUMN_RENAMES)
    return outages.select(*OUTAGE_COLUMNS, "customer_id", "segment")


def business_downtime_stats(feeds: Feeds) -> DataFrame:
    """Return one row of mean and max business outage duration. Open outages end at the cutoff."""
    return business_outages(feeds).agg(*duration_stats())


def monitoring_with_customer(feeds: Feeds) -> DataFrame:
    """Enrich every report, including duplicates, with the customer and segment at report time."""
    reports = feeds.reports.select("time", "service_id", "status")
    if feeds.slicing.piled:
        # A join can split skewed duplicate keys but a window cannot, so look up each key once.
        distinct_keys = reports.select("time", "service_id").distinct()
        assignments = join_assignment_as_of(
            distinct_keys, "time", feeds.assignments, feeds.slicing
        )
        enriched = reports.join(assignments, ["time", "service_id"], "left")
    else:
        enriched = join_assignment_as_of(
            reports, "time", feeds.assignments, feeds.slicing
        )
    segment = when(has_customer(), col("segment")).alias("segment")
    return enriched.select(*reports.columns, "customer_id", segment)


def _select_assignment_columns(assignments: DataFrame) -> DataFrame:
    assigned_at = col("time").alias("assigned_at")
    return assignments.select("service_id", assigned_at, "customer_id", "segment")
