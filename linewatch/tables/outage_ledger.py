"""The table of all outages, updated incrementally as reports arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from linewatch.analytics.outages import OUTAGE_COLUMNS, OUTAGE_COLUMN_RENAMES, down_runs
from linewatch.functions.instants import seconds_between
from linewatch.functions.rules import has_status
from linewatch.operators.intervals import ends_after
from linewatch.operators.lookup import sliced_join
from linewatch.operators.slicing import Slicing
from linewatch.schemas import DOWN, MONITORING
from linewatch.sources.batch_log import BatchLog, sole_writer
from linewatch.sources.change_table import ChangeTable, everything
from linewatch.sources.scratch import materialize_all, scratch_scope
from linewatch.tables.reach import LoadLookback

OUTAGE_SCHEMA = "service_id string, since timestamp, until timestamp"


class OutageLedger:
    """Incrementally maintained outages that always match a full recompute over all reports.

    A late report can split, shift, merge or close outages, so the reports are stored as well. A
    batch recomputes only the services it contains, each from its earliest new report onward.
    Reports are partitioned by event date and outages by end date, so older partitions are pruned.

    `outages` has `service_id`, `since` and `until`, which is null while an outage is open. With
    `count_instants` it also has `instants`, the outage's number of distinct report timestamps.
    """

    def __init__(self, spark: SparkSession, path: str, count_instants: bool = False):
        self._count_instants = count_instants
        schema = (
            f"{OUTAGE_SCHEMA}, instants bigint" if count_instants else OUTAGE_SCHEMA
        )
        self.reports = BatchLog(
            spark, f"{path}/reports", MONITORING.table_schema, dated_by="time"
        )
        self.outages = ChangeTable(spark, f"{path}/outages", schema, dated_by="until")

    @sole_writer()
    def load(self, batch_id: int, reports: DataFrame) -> None:
        """Apply a batch of valid reports, skipping it if already applied."""
        if self.outages.has(batch_id):
            return
        self.reports.append(batch_id, reports)
        incoming = self.reports.batch(batch_id)
        with scratch_scope():
            if self.outages.is_new():
                self.outages.replace(
                    batch_id,
                    everything,
                    self._derive(incoming, _measure_slicing(incoming)),
                )
            else:
                self._repair(batch_id, incoming)

    def read(self) -> DataFrame:
        """Return each outage's start, end and duration; the last two are null while it is open."""
        return to_report_columns(self.outages.read()).select(OUTAGE_COLUMNS)

    def _derive(self, reports: DataFrame, slicing: Slicing) -> DataFrame:
        return down_runs(reports, slicing, count_instants=self._count_instants)

    def _repair(self, batch_id: int, incoming: DataFrame) -> None:
        lookback = LoadLookback(incoming)

        def filter_affected(outages: DataFrame) -> DataFrame:
            return lookback.narrow(outages, "until")

        replayed_reports, affected_outages = materialize_all(
            lookback.narrow(self.reports.read(batch_id, lookback.days), "time").select(
                incoming.columns
            ),
            self.outages.read(filter_affected, days=lookback.days).join(
                lookback.services, "service_id"
            ),
        )
        carried_over = affected_outages.where("since < earliest").drop("earliest")
        # An outage that started before the new reports is represented by its first report only.
        seed_reports = carried_over.withColumns(
            {"time": col("since"), "status": lit(DOWN)}
        )
        reports = incoming.union(replayed_reports).union(
            seed_reports.select(incoming.columns)
        )
        slicing = _measure_slicing(reports)
        recomputed = self._derive(reports, slicing)
        if self._count_instants:
            recomputed = _add_skipped_instants(
                recomputed, carried_over, replayed_reports, slicing
            )
        self.outages.exchange(batch_id, affected_outages, recomputed)


def to_report_columns(outages: DataFrame) -> DataFrame:
    """Add `duration_seconds` and rename the ledger columns to their reporting names."""
    with_duration = outages.withColumn(
        "duration_seconds", seconds_between("since", "until")
    )
    return with_duration.withColumnsRenamed(
        {**OUTAGE_COLUMN_RENAMES, "instants": "down_reports"}
    )


def _measure_slicing(reports: DataFrame) -> Slicing:
    return Slicing.measure("service_id", "time", reports)


def _add_skipped_instants(
    recomputed: DataFrame,
    carried_over: DataFrame,
    replayed_reports: DataFrame,
    slicing: Slicing,
) -> DataFrame:
    """Add the count of report timestamps that were not replayed to each carried-over outage."""
    down_reports = slicing.unpile(replayed_reports.where(has_status(DOWN)))
    replayed_instants = (
        sliced_join(down_reports, carried_over, slicing, "time")
        .where(ends_after(col("until"), col("time")))
        .select("service_id", "since", "time", lit(-1).alias("instants"))
        .distinct()
    )
    skipped_counts = (
        carried_over.unionByName(replayed_instants, allowMissingColumns=True)
        .groupBy("service_id", "since")
        .agg((F.sum("instants") - 1).alias("skipped"))
    )
    return recomputed.join(skipped_counts, ["service_id", "since"], "left").withColumn(
        "instants", col("instants") + coalesce("skipped", lit(0))
    )
