"""Outage intervals derived from status reports.

Only UP and DOWN reports are considered, and UP sorts first on timestamp ties. An outage starts at
the first of consecutive DOWN reports and ends at the next UP. Until then it is open.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, stack, when

from linewatch.analytics.state import active_provisioning
from linewatch.feeds import Feeds
from linewatch.functions.instants import seconds_between
from linewatch.functions.rules import has_status
from linewatch.operators.asof import asof_join
from linewatch.operators.lookup import sliced_join
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.runs import compute_runs
from linewatch.operators.slicing import Slicing
from linewatch.schemas import DOWN, UP
from linewatch.sources.scratch import materialize

OUTAGE_COLUMN_RENAMES = {"since": "downtime_start", "until": "downtime_end"}
OUTAGE_COLUMNS = ["service_id", "downtime_start", "downtime_end", "duration_seconds"]


def filter_up_down_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with status UP or DOWN."""
    return reports.where(has_status(UP) | has_status(DOWN))


def status_runs(reports: DataFrame, slicing: Slicing, **options) -> DataFrame:
    """Return each service's alternating UP and DOWN intervals; `state` is true for DOWN."""
    return compute_runs(
        filter_up_down_reports(reports), slicing, has_status(DOWN), **options
    )


def down_runs(reports: DataFrame, slicing: Slicing, **options) -> DataFrame:
    """Return only the DOWN intervals from `status_runs`."""
    return status_runs(reports, slicing, only=col("state"), **options)


def outage_intervals(feeds: Feeds) -> DataFrame:
    """Return `service_id`, `since` and `until` per outage; `until` is null for open outages."""
    return down_runs(feeds.reports, feeds.slicing).select(
        "service_id", "since", "until"
    )


def closed_outages(feeds: Feeds) -> DataFrame:
    """Return the `outage_intervals` closed by an UP report."""
    return outage_intervals(feeds).where(col("until").isNotNull())


def outages_as_of_cutoff(feeds: Feeds) -> DataFrame:
    """`outage_intervals` with open ones ended at the cut-off, `is_open` and `duration_seconds`."""
    return close_outages_at_cutoff(feeds.cutoff, outage_intervals(feeds))


def close_outages_at_cutoff(cutoff: Column, outages: DataFrame) -> DataFrame:
    """Fill null `until` values with the cutoff, and add `is_open` and `duration_seconds`."""
    end_time = coalesce("until", cutoff)
    return outages.withColumns(
        {
            "until": end_time,
            "is_open": col("until").isNull(),
            "duration_seconds": seconds_between("since", end_time),
        }
    )


def downtime_periods(feeds: Feeds) -> DataFrame:
    """Start, end and duration of every outage; an open one ends at the cut-off."""
    return (
        outages_as_of_cutoff(feeds)
        .withColumnsRenamed(OUTAGE_COLUMN_RENAMES)
        .select(OUTAGE_COLUMNS)
    )


def status_transitions(feeds: Feeds) -> DataFrame:
    """Return outage start and end events; `period_id` numbers each service's outages from 1."""
    numbered_outages = compute_running_aggregates(
        down_runs(feeds.reports, feeds.slicing).withColumn(
            "period_id", lit(1).cast("long")
        ),
        feeds.slicing,
        "since",
        {"period_id": F.sum},
    )
    start_fields = lit("start"), "since", when(col("previous").isNotNull(), UP)
    end_fields = lit("end"), "until", lit(DOWN)
    transitions = stack(lit(2), *start_fields, *end_fields).alias(
        "edge", "time", "prev_status"
    )
    return numbered_outages.select("service_id", "period_id", transitions).where(
        col("time").isNotNull()
    )


def open_outages(feeds: Feeds) -> DataFrame:
    """Return `service_id`, `last_down_report` and `downtime_start` for each open outage.

    No sort is needed: an open outage consists of the DOWN reports since the last UP.
    """
    last_time_aggs = {
        name: F.max(when(has_status(status), col("time"))).alias(name)
        for name, status in (("last_up", UP), ("last_down_report", DOWN))
    }
    never_up = col("last_up").isNull()
    down_services = (
        feeds.reports.groupBy("service_id")
        .agg(*last_time_aggs.values())
        .where(col("last_down_report") >= coalesce("last_up", "last_down_report"))
    )
    down_reports = feeds.slicing.unpile(
        feeds.reports.where(has_status(DOWN)).select("service_id", "time")
    )
    return (
        sliced_join(down_reports, down_services, feeds.slicing, "time")
        .where(never_up | (col("time") >= col("last_up")))
        .groupBy("service_id", "last_down_report")
        .agg(F.min("time").alias("downtime_start"))
    )


def open_downtimes(feeds: Feeds) -> DataFrame:
    """Return open outages with their age, last DOWN report and current customer."""
    return (
        open_outages(feeds)
        .join(active_provisioning(feeds), "service_id", "left")
        .select(
            "service_id",
            "downtime_start",
            "last_down_report",
            seconds_between("downtime_start", feeds.cutoff).alias("open_seconds"),
            "customer_id",
            "segment",
        )
    )


def outage_detection_delays(feeds: Feeds) -> DataFrame:
    """Return the earliest DOWN report arrival time and the detection delay for each outage.

    `known_at` is the earliest time a repair could have started. `over_when_known` flags outages
    that had already ended by then, so customers may have noticed them but operators could not.
    An arrival time before the event time means the source clock is ahead; negative delays are
    clamped to 0.
    """
    down_reports = (
        feeds.reports.where(has_status(DOWN))
        .groupBy("service_id", "time")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    return (
        asof_join(
            down_reports,
            materialize(outage_intervals(feeds)),
            feeds.slicing,
            "time",
            "since",
        )
        .groupBy("service_id", "since", "until")
        .agg(F.min("arrived_at").alias("known_at"))
        .select(
            "service_id",
            col("since").alias("downtime_start"),
            "known_at",
            greatest(seconds_between("since", "known_at"), lit(0)).alias(
                "delay_seconds"
            ),
            (col("until") <= col("known_at")).eqNullSafe(True).alias("over_when_known"),
        )
    )


def outage_restatements(feeds: Feeds) -> DataFrame:
    """Return the outages added, removed or changed by reports that arrived after the cutoff.

    Only services with late-arriving reports can differ, so outages are computed for just those
    services, once without the late reports and once with them.
    """
    is_late = col("arrived_at") > feeds.cutoff
    affected_services = materialize(
        feeds.reports.where(is_late).select("service_id").distinct()
    )
    reports = materialize(
        sliced_join(
            feeds.reports, affected_services, feeds.slicing, "time", "left_semi"
        )
    )

    def compute_outages(known_reports: DataFrame, end_col: str) -> DataFrame:
        return down_runs(known_reports, feeds.slicing).select(
            "service_id",
            col("since").alias("downtime_start"),
            coalesce("until", feeds.cutoff).alias(end_col),
        )

    old_end = col("old_end")
    new_end = col("new_end")
    change_kind = (
        when(old_end.isNull(), "added")
        .when(new_end.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        compute_outages(reports.where(~is_late), "old_end")
        .join(
            compute_outages(reports, "new_end"),
            ["service_id", "downtime_start"],
            "full",
        )
        .where(~old_end.eqNullSafe(new_end))
        .select(
            "service_id",
            "downtime_start",
            change_kind.alias("change_kind"),
            old_end,
            new_end,
        )
    )
