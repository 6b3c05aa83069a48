"""The table of each service's current status and customer assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from linewatch.analytics.state import last_time_per_status
from linewatch.feeds import Feeds
from linewatch.functions.rules import assignment_rank, status_precedence
from linewatch.sources.change_table import ChangeTable, everything, filter_by_keys
from linewatch.sources.scratch import materialize, scratch_scope


class ServiceStateTable:
    """One row per service with its latest report and its latest provisioning row.

    Rows are compared by event time, so a late row never overwrites a newer one, and the table
    does not depend on how the events were split into batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ChangeTable(
            spark,
            path,
            "service_id string, status string, status_time timestamp, "
            "customer_id string, segment string, assigned_at timestamp",
        )

    def load(self, batch_id: int, feeds: Feeds) -> None:
        """Upsert the services in a batch, skipping the batch if already applied."""
        if self._table.has(batch_id):
            return
        statuses = last_time_per_status(feeds.reports).withColumnRenamed(
            "time", "status_time"
        )
        assignments = feeds.assignments.withColumnRenamed("time", "assigned_at")
        updates = _get_latest_states(
            statuses.unionByName(assignments, allowMissingColumns=True)
        )
        if self._table.is_new():
            self._table.replace(batch_id, everything, updates)
            return
        with scratch_scope():
            updates = materialize(updates)
            filter_affected = filter_by_keys(updates, "service_id")
            merged = _get_latest_states(
                self._table.read(filter_affected).unionByName(updates)
            )
            self._table.replace(batch_id, filter_affected, merged)

    def read(self) -> DataFrame:
        """Return the table; a feed's columns are null if the service never appeared in it."""
        return self._table.read()


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per service from rows with a status, an assignment or both."""
    report_rank = when(col("status_time").isNotNull(), status_precedence("status_time"))
    latest = states.groupBy("service_id").agg(
        F.min(report_rank).alias("report"),
        F.max(assignment_rank("assigned_at")).alias("assignment"),
    )
    return latest.select(
        "service_id", "report.status", "report.status_time", "assignment.*"
    )
