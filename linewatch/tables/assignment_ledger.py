"""Validity intervals of provisioning rows, updated incrementally as rows arrive in any order."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.functions.rules import assignment_rank
from linewatch.operators.runs import compute_runs
from linewatch.operators.slicing import Slicing
from linewatch.schemas import PROVISIONING
from linewatch.sources.change_table import WEIGHT, ChangeTable, everything, net
from linewatch.sources.scratch import materialize, scratch_scope
from linewatch.tables.reach import LoadLookback


class AssignmentLedger:
    """The effective provisioning row per service and timestamp, with its end time in `until`.

    `until` is null for the latest row. Rows are partitioned by end date, so a service's
    assignments from a given time onward can be read without scanning its earlier history.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{PROVISIONING.table_schema}, until timestamp"
        self._rows = ChangeTable(spark, path, schema, dated_by="until")

    def load(self, batch_id: int, assignments: DataFrame) -> None:
        """Apply a batch of valid provisioning rows, skipping it if already applied."""
        if self._rows.has(batch_id):
            return
        with scratch_scope():
            incoming = materialize(assignments.select(PROVISIONING.columns))
            if self._rows.is_new():
                self._rows.replace(batch_id, everything, _with_end_times(incoming))
                return
            existing = materialize(self.within(LoadLookback(incoming)))
            self._rows.exchange(
                batch_id,
                existing,
                _with_end_times(incoming.union(existing.drop("until"))),
            )

    def changes(self, batch_id: int) -> DataFrame:
        """Return the rows that a batch added or retracted, ignoring changes to `until` alone."""
        return net(self._rows.changes(batch_id).drop("until")).drop(WEIGHT)

    def within(self, lookback: LoadLookback) -> DataFrame:
        """Return the rows in effect at or after their service's earliest time in the lookback."""
        return self._rows.read(
            lambda df: lookback.narrow(df, "until"), days=lookback.days
        )


def _with_end_times(assignments: DataFrame) -> DataFrame:
    slicing = Slicing.measure("service_id", "time", assignments)
    # A late row may fall between two identical assignments, so keep one run per timestamp.
    runs = compute_runs(assignments, slicing, assignment_rank(), greatest_wins=True)
    return runs.select("service_id", "state.*", "until")
