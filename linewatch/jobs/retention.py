"""Data retention jobs that expire old events and erase the IDs of former customers.

Both are idempotent and rewrite only the days up to and including their cutoff.
"""

from pyspark.sql.functions import col, lit, when

from linewatch.analytics.outages import open_outages
from linewatch.analytics.state import latest_assignments, latest_reports
from linewatch.feeds import Feeds
from linewatch.functions.instants import EPOCH, Instant, to_instant
from linewatch.functions.rules import has_customer
from linewatch.operators.lookup import join_aggregate, sliced_join
from linewatch.schemas import DOWN
from linewatch.sources.scratch import materialize, scratch_scope
from linewatch.sources.versioned import VersionedTable

ERASED = "erased"


@scratch_scope()
def expire(
    monitoring: VersionedTable, provisioning: VersionedTable, through: Instant
) -> None:
    """Delete rows at or before the `through` cutoff, except those that later results depend on.

    For each service, retain the latest report, the report that started an outage still open at the
    cutoff, and the assignments in effect at the outage start and at the cutoff. Downtime status,
    outage attribution and outage start times are therefore unchanged from the cutoff onward.
    """
    cutoff_day = _to_epoch_day(through)
    snapshot = Feeds(
        monitoring.read(cutoff_day), provisioning.read(cutoff_day), as_of=through
    )
    outage_starts = materialize(
        open_outages(snapshot).select("service_id", "downtime_start")
    )
    pre_outage_assignments = sliced_join(
        snapshot.assignments, outage_starts, snapshot.slicing, "time"
    ).where(col("time") <= col("downtime_start"))
    assignments = latest_assignments(snapshot.assignments).union(
        latest_assignments(pre_outage_assignments)
    )
    start_reports = outage_starts.withColumnRenamed(
        "downtime_start", "time"
    ).withColumn("status", lit(DOWN))
    reports = latest_reports(snapshot.reports).unionByName(start_reports)
    for table, retained_rows in ((provisioning, assignments), (monitoring, reports)):
        rows_after_cutoff = table.read(cutoff_day).where(col("time") > snapshot.cutoff)
        table.replace(
            rows_after_cutoff.unionByName(retained_rows.distinct()), cutoff_day
        )


def erase_former_customers(provisioning: VersionedTable, cutoff: Instant) -> None:
    """Set the ID to `ERASED` for customers who have no service at or after the cutoff.

    The table must have one row per service and timestamp, since changing an ID would affect
    tie-breaking. Rows keep a non-null customer and their segment, so outage statistics do not change.
    """
    cutoff_day = _to_epoch_day(cutoff)
    is_past = col("time") <= lit(to_instant(cutoff))
    past = provisioning.read(cutoff_day)
    future = provisioning.read().where(~is_past)
    current_and_future = latest_assignments(past.where(is_past)).unionByName(future)
    active_customers = current_and_future.select(
        "customer_id", lit(True).alias("stays")
    ).distinct()
    is_former = has_customer() & col("stays").isNull()
    masked_id = when(is_former, ERASED).otherwise(col("customer_id"))
    flagged = join_aggregate(past, active_customers, "customer_id", how="left")
    provisioning.replace(flagged.withColumn("customer_id", masked_id), cutoff_day)


def _to_epoch_day(instant: Instant) -> int:
    return (to_instant(instant) - EPOCH).days
