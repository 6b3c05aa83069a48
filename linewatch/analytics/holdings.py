"""Holdings (intervals when a service is assigned to a customer), derived from provisioning rows.

Rows with the same service and timestamp are deduplicated by keeping the greatest customer id,
then the greatest segment. Rows that repeat the current assignment have no effect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from linewatch.analytics.outages import outage_intervals
from linewatch.feeds import Feeds
from linewatch.functions.instants import HOUR, seconds_between, add_seconds, utc_date
from linewatch.operators.asof import asof_join
from linewatch.operators.runs import compute_runs
from linewatch.sources.scratch import materialize


def assignment_runs(feeds: Feeds) -> DataFrame:
    """Return each service's runs of constant customer and segment (`state`), even if unassigned."""
    assignment = struct("customer_id", "segment")
    return compute_runs(
        feeds.assignments, feeds.slicing, assignment, greatest_wins=True
    )


def holding_intervals(feeds: Feeds) -> DataFrame:
    """Return `service_id`, `customer_id`, `segment`, `since` and `until` for every holding."""
    assigned_runs = assignment_runs(feeds).where(col("state.customer_id").isNotNull())
    return assigned_runs.select("service_id", "state.*", "since", "until")


def assignment_history(feeds: Feeds) -> DataFrame:
    """Return holdings as an SCD Type 2 table. `valid_to` is exclusive, and null if current."""
    return holding_intervals(feeds).withColumnsRenamed(
        {"since": "valid_from", "until": "valid_to"}
    )


def provisioning_daily_movements(feeds: Feeds) -> DataFrame:
    """Count changes by type and end-of-day active services for each day with provisioning rows."""
    old_customer = col("previous.customer_id")
    new_customer = col("state.customer_id")
    segment_changed = ~col("previous.segment").eqNullSafe(col("state.segment"))
    change_conditions = {
        "activations": old_customer.isNull() & new_customer.isNotNull(),
        "cancellations": old_customer.isNotNull() & new_customer.isNull(),
        "transfers": old_customer != new_customer,
        "segment_changes": (old_customer == new_customer) & segment_changed,
    }
    changes = assignment_runs(feeds).select(
        utc_date("since").alias("event_date"), "previous", "state"
    )
    dates = feeds.assignments.select(utc_date("time").alias("event_date"))
    daily_counts = (
        changes.unionByName(dates, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )
    net_change = col("activations") - col("cancellations")
    return daily_counts.withColumn(
        "active_services", F.sum(net_change).over(Window.orderBy("event_date"))
    )


def first_outage_after_change(feeds: Feeds, within_seconds: int = HOUR) -> DataFrame:
    """Return each holding start with the first outage, if any, up to `within_seconds` later."""
    changes = holding_intervals(feeds).select(
        "service_id", col("since").alias("changed_at"), "customer_id"
    )
    outage_starts = materialize(outage_intervals(feeds).select("service_id", "since"))
    matched_start = when(
        col("since") <= add_seconds("changed_at", within_seconds), col("since")
    )
    return asof_join(
        changes, outage_starts, feeds.slicing, "changed_at", "since", forward=True
    ).select(
        *changes.columns,
        matched_start.alias("downtime_start"),
        seconds_between("changed_at", matched_start).alias("delay_seconds"),
    )
