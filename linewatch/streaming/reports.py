"""Streaming jobs on raw status reports: deduplication, late data routing and windowed counts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    stack,
    timestamp_micros,
    unix_micros,
    window,
)

from linewatch.concurrency import run_concurrently
from linewatch.feeds import Feeds
from linewatch.functions.instants import HOUR, MIN_INSTANT_MICROS, MINUTE, add_seconds
from linewatch.functions.rules import has_status
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.slicing import Slicing
from linewatch.schemas import DOWN, MONITORING, UP
from linewatch.sources.batch_log import BatchLog
from linewatch.sources.change_table import ChangeTable, filter_by_keys
from linewatch.sources.register import BatchStateStore
from linewatch.sources.scratch import materialize
from linewatch.streaming.job import StreamJob
from linewatch.tables.archive import ReportArchive


class DistinctReports(StreamJob):
    """Deduplicates reports, no matter how late a duplicate arrives.

    Each batch is checked against the matching date partitions of the output table. Spark's
    streaming `dropDuplicates` would keep a second copy of the whole feed as state, and would
    shuffle all duplicates of a report to one task without partial aggregation.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._passed_on = ReportArchive(spark, f"{path}/reports")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._passed_on.load(batch)

    def read(self) -> DataFrame:
        return self._passed_on.read().select("service_id", "time", "status")


class StatusWindows(StreamJob):
    """Counts reports by status in sliding windows, for a dashboard.

    The state is one row per window. A late report updates its windows in the stored table.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = HOUR,
        slide_seconds: int = 15 * MINUTE,
    ):
        super().__init__(spark, path)
        self._window = window(
            "time", f"{window_seconds} seconds", f"{slide_seconds} seconds"
        )
        self._counts = ChangeTable(
            spark,
            f"{path}/windows",
            "window_start timestamp, window_end timestamp, "
            "reports bigint, up_reports bigint, down_reports bigint",
        )

    def prepare(self, feeds: Feeds) -> DataFrame:
        counts = feeds.reports.groupBy(self._window).agg(
            count("*").alias("reports"),
            count_if(has_status(UP)).alias("up_reports"),
            count_if(has_status(DOWN)).alias("down_reports"),
        )
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return counts.withColumns(bounds).drop("window")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        self._counts.replace(batch_id, filter_by_keys(updates, "window_start"), updates)

    def read(self) -> DataFrame:
        total = col("reports")
        down = col("down_reports")
        return self._counts.read().withColumns(
            {
                "other_reports": total - col("up_reports") - down,
                "down_share": down / total,
            }
        )


class _WatermarkState(NamedTuple):
    """The last delivery's arrival time and the max event time before and including it.

    All values are epoch microseconds.
    """

    arrived_at: int = MIN_INSTANT_MICROS
    newest_before: int | None = None
    newest: int | None = None


class LateReportRouter(StreamJob):
    """Routes each report to an on-time or a late table without dropping any.

    Rows with the same `arrived_at` form a delivery. A report is late if it is more than the allowed
    delay behind the max event time of earlier deliveries. Spark's built-in watermark advances per
    batch and drops late rows, so this job computes and persists its own watermark per delivery.
    The stream must be in arrival order, but batch boundaries may fall anywhere.
    """

    needs_arrival_order = True

    def __init__(self, spark: SparkSession, path: str, delay_seconds: int = HOUR):
        super().__init__(spark, path)
        self._delay_seconds = delay_seconds
        self._newest = BatchStateStore(spark, f"{path}/newest", _WatermarkState())
        output_schema = f"{MONITORING.stored_schema}, watermark_time timestamp"
        self._timely = BatchLog(spark, f"{path}/timely", output_schema)
        self._late = BatchLog(spark, f"{path}/late", output_schema)

    def prepare(self, feeds: Feeds) -> DataFrame:
        return feeds.reports.select(*MONITORING.columns, "arrived_at")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = materialize(self._deliveries(batch, self._newest.before(batch_id)))
        states = deliveries.orderBy(desc("arrived_at")).select(
            *map(unix_micros, _WatermarkState._fields)
        )
        watermark = add_seconds("newest_before", -self._delay_seconds).alias(
            "watermark_time"
        )
        with_watermark = batch.join(
            deliveries.select("arrived_at", watermark), "arrived_at"
        )
        is_late = coalesce(col("time") < col("watermark_time"), lit(False))
        run_concurrently(
            self.spark,
            lambda: self._newest.advance(
                batch_id, lambda _: _WatermarkState(*states.first())
            ),
            lambda: self._timely.append(batch_id, with_watermark.where(~is_late)),
            lambda: self._late.append(batch_id, with_watermark.where(is_late)),
        )

    def read(self) -> DataFrame:
        """Return the late reports, each with the watermark in effect when it arrived."""
        return self._late.read()

    def read_timely(self) -> DataFrame:
        """Return the on-time reports."""
        return self._timely.read()

    def _deliveries(self, batch: DataFrame, state: _WatermarkState) -> DataFrame:
        """Compute the `_WatermarkState` columns for each delivery.

        The last delivery recorded in `state` may continue in this batch.
        """
        state_rows = [
            (MIN_INSTANT_MICROS, state.newest_before),
            (state.arrived_at, state.newest),
        ]
        timestamps = (
            timestamp_micros(lit(micros)) for row in state_rows for micros in row
        )
        seed_rows = self.spark.range(0, 1, numPartitions=1).select(
            stack(lit(2), *timestamps)
        )
        reports = batch.select("arrived_at", "time").union(seed_rows)
        max_times = materialize(
            reports.groupBy("arrived_at").agg(F.max("time").alias("newest"))
        )
        slicing = Slicing.along("arrived_at", max_times)
        return compute_running_aggregates(
            max_times, slicing, "arrived_at", {"newest": F.max}, with_before=True
        )
