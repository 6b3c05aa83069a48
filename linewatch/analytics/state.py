"""Point-in-time network state: service status and customer assignments.

The latest row per service is selected by aggregation rather than a ranking window. Partial
aggregation runs before the shuffle, so services that report frequently do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewatch.feeds import Feeds
from linewatch.functions.rules import (
    assignment_rank,
    has_customer,
    rank_is_down,
    rank_time,
    report_rank,
    status_precedence,
)


def last_time_per_status(reports: DataFrame) -> DataFrame:
    """Return the latest report `time` for each service and `status`.

    Needs no sort, and leaves only a few rows per service from which to select the latest.
    """
    return reports.groupBy("service_id", "status").agg(F.max("time").alias("time"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return each service's latest report, regardless of status."""
    latest_agg = F.min(status_precedence()).alias("latest")
    latest = last_time_per_status(reports).groupBy("service_id").agg(latest_agg)
    return latest.select("service_id", "latest.status", "latest.time")


def deduplicate_assignments(assignments: DataFrame) -> DataFrame:
    """Keep the highest-ranked provisioning row for each service and timestamp."""
    deduplicated = assignments.groupBy("service_id", "time").agg(
        F.max(assignment_rank()).alias("row")
    )
    return deduplicated.select("service_id", "row.*")


def latest_assignments(assignments: DataFrame) -> DataFrame:
    """Return each service's latest provisioning row, even if it has no customer."""
    latest = assignments.groupBy("service_id").agg(
        F.max(assignment_rank()).alias("latest")
    )
    return latest.select("service_id", "latest.*")


def latest_service_status(feeds: Feeds) -> DataFrame:
    """Return each service's latest raw `status`, including undocumented values."""
    return latest_reports(feeds.reports).drop("time")


def services_down(feeds: Feeds) -> DataFrame:
    """Return the services whose latest report is DOWN, with its timestamp as `last_report`.

    Any later status, even an undocumented or null one, excludes the service.
    """
    return (
        feeds.reports.groupBy("service_id")
        .agg(F.max(report_rank()).alias("rank"))
        .where(rank_is_down("rank"))
        .select("service_id", rank_time("rank").alias("last_report"))
    )


def active_provisioning(feeds: Feeds) -> DataFrame:
    """Return the customer and segment of each currently assigned service.

    The latest row is selected before filtering, so deprovisioning supersedes earlier assignments.
    """
    latest = latest_assignments(feeds.assignments)
    return latest.where(has_customer()).select("service_id", "customer_id", "segment")


def customers_in_downtime(feeds: Feeds) -> DataFrame:
    """Return one row for each service that is down and assigned to a customer."""
    affected = services_down(feeds).join(active_provisioning(feeds), "service_id")
    return affected.select("customer_id", "service_id", "segment")
