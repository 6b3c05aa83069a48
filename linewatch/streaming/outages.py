"""Streaming outage jobs. Each maintains an `OutageLedger` and consumes its change feed."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from linewatch.analytics.attribution import is_business, join_assignment_as_of
from linewatch.analytics.outages import OUTAGE_COLUMNS
from linewatch.concurrency import run_concurrently
from linewatch.feeds import Feeds
from linewatch.functions.instants import HOUR, seconds_between, add_seconds
from linewatch.operators.slicing import Slicing
from linewatch.schemas import BOTH_FEEDS
from linewatch.sources.batch_log import BatchLog
from linewatch.sources.change_table import WEIGHT, ChangeTable, everything
from linewatch.sources.register import BatchStateStore
from linewatch.sources.scratch import materialize_all
from linewatch.streaming.job import StreamJob
from linewatch.tables.assignment_ledger import AssignmentLedger
from linewatch.tables.outage_ledger import (
    OUTAGE_SCHEMA,
    OutageLedger,
    to_report_columns,
)
from linewatch.tables.reach import LoadLookback

# Open outages have no end date to partition by, so an empty day range reads only those.
_OPEN_ONLY = ()


class OutageFeed(StreamJob):
    """Publishes outages as they close, and corrects or retracts them after late reports."""

    _COLUMNS = (*OUTAGE_COLUMNS, "down_reports")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._ledger = OutageLedger(spark, f"{path}/ledger", count_instants=True)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._ledger.load(batch_id, batch)

    def read(self) -> DataFrame:
        """Return the current version of every closed outage."""
        return to_report_columns(
            self._ledger.outages.read(_filter_closed_outages)
        ).select(*self._COLUMNS)

    def published(self, batch_id: int) -> DataFrame:
        """Return the outages that a batch published (`weight` 1) or retracted (`weight` -1)."""
        changes = _filter_closed_outages(self._ledger.outages.changes(batch_id))
        return to_report_columns(changes).select(*self._COLUMNS, WEIGHT)


def _filter_closed_outages(outages: DataFrame) -> DataFrame:
    return outages.where(col("until").isNotNull())


class LongOutageAlerts(StreamJob):
    """Raises one alert per outage that reaches a duration threshold, even if it is still open.

    The event-time clock follows the latest report across all services, so a service that stops
    reporting still triggers an alert. An UP report resolves the alert, or retracts it if the
    outage turns out to be shorter than the threshold.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold_seconds: int = 4 * HOUR
    ):
        super().__init__(spark, path)
        self._alert_at = add_seconds("since", threshold_seconds)
        self._ledger = OutageLedger(spark, f"{path}/ledger")
        self._clock = _EventTimeClock(spark, f"{path}/clock")
        self.alerts = ChangeTable(
            spark,
            f"{path}/alerts",
            "service_id string, downtime_start timestamp, alert_at timestamp, "
            "resolved_at timestamp",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        (previous_time, current_time), _ = run_concurrently(
            self.spark,
            lambda: self._clock.advance(batch_id, batch),
            lambda: self._ledger.load(batch_id, batch),
        )
        # Alerts change when an outage changes or when an open outage crosses the threshold.
        changed = self._ledger.outages.changes(batch_id).where(
            self._is_due(current_time)
        )
        open_outages = self._ledger.outages.read(before=batch_id, days=_OPEN_ONLY)
        newly_due = open_outages.where(
            self._is_due(current_time) & ~self._is_due(previous_time)
        )
        due = changed.union(newly_due.withColumn(WEIGHT, lit(1)))
        renames = {"since": "downtime_start", "until": "resolved_at"}
        alerts = due.withColumn("alert_at", self._alert_at).withColumnsRenamed(renames)
        self.alerts.apply(batch_id, alerts)

    def read(self) -> DataFrame:
        """Return all non-retracted alerts; `resolved_at` is null while the outage is open."""
        return self.alerts.read()

    def _is_due(self, as_of: Column) -> Column:
        return coalesce(coalesce("until", as_of) >= self._alert_at, lit(False))


class BusinessDowntimeStats(StreamJob):
    """Tracks the count and the mean and max duration of business outages as of the latest report.

    Outages are re-attributed when they change or when late provisioning rows arrive. Totals for
    closed outages are maintained incrementally across batches, and open outages are added on top.
    A full scan is only needed to recompute the maximum when the longest outage is retracted.
    """

    reads = BOTH_FEEDS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._ledger = OutageLedger(spark, f"{path}/ledger")
        self._clock = _EventTimeClock(spark, f"{path}/clock")
        self._assignments = AssignmentLedger(spark, f"{path}/assignments")
        self._business = ChangeTable(
            spark, f"{path}/business_outages", OUTAGE_SCHEMA, "until"
        )
        self._totals = BatchStateStore(spark, f"{path}/totals", _Totals())
        self._stats = BatchLog(
            spark,
            f"{path}/stats",
            "as_of timestamp, business_outages bigint, "
            "mean_duration_seconds double, max_duration_seconds bigint",
        )

    def prepare(self, feeds: Feeds) -> DataFrame:
        return feeds.merged()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        feeds = Feeds.split(batch)
        reports = feeds.reports
        assignments = feeds.assignments
        (_, current_time), *_ = run_concurrently(
            self.spark,
            lambda: self._clock.advance(batch_id, reports),
            lambda: self._ledger.load(batch_id, reports),
            lambda: self._assignments.load(batch_id, assignments),
        )
        self._attribute(batch_id)
        _, totals = self._totals.advance(
            batch_id, lambda state: self._add_up(state, batch_id)
        )
        self._stats.append(batch_id, self._summarize(totals, current_time))

    def read(self) -> DataFrame:
        """Return the statistics after the latest batch as a single row."""
        last_batch_id = self._stats.last_batch()
        if last_batch_id is None:
            return self._summarize(_Totals(), lit(None).cast("timestamp"))
        return self._stats.batch(last_batch_id)

    def _attribute(self, batch_id: int) -> None:
        """Re-attribute each affected service's outages from its earliest changed timestamp."""
        outage_changes = self._ledger.outages.changes(batch_id)
        assignment_changes = self._assignments.changes(batch_id)
        if self._business.is_new():
            self._business.replace(
                batch_id,
                everything,
                _filter_business_outages(outage_changes, assignment_changes),
            )
            return
        lookback = LoadLookback(_instants(outage_changes, assignment_changes))

        def filter_affected(outages: DataFrame) -> DataFrame:
            return lookback.narrow(outages, "since")

        outages, assignments = materialize_all(
            self._ledger.outages.read(filter_affected, days=lookback.days),
            self._assignments.within(lookback),
        )
        self._business.replace(
            batch_id,
            filter_affected,
            _filter_business_outages(outages, assignments),
            lookback.days,
        )

    def _add_up(self, previous: "_Totals", batch_id: int) -> "_Totals":
        duration = seconds_between("since", "until")
        weight = col(WEIGHT)
        changes = _filter_closed_outages(self._business.changes(batch_id))
        count_delta, seconds_delta, max_added, max_retracted = changes.agg(
            F.sum(weight),
            F.sum(duration * weight),
            F.max(when(weight > 0, duration)),
            F.max(when(weight < 0, duration)),
        ).first()
        max_duration = _max_non_null(previous.longest, max_added)
        if max_retracted == max_duration != max_added:
            (max_duration,) = self._business.read().agg(F.max(duration)).first()
        return _Totals(
            previous.outages + (count_delta or 0),
            previous.seconds + (seconds_delta or 0),
            max_duration,
        )

    def _summarize(self, closed: "_Totals", as_of: Column) -> DataFrame:
        duration = seconds_between("since", as_of)
        outage_count = count("*") + closed.outages
        total_seconds = coalesce(F.sum(duration), lit(0)) + closed.seconds
        return self._business.read(days=_OPEN_ONLY).agg(
            as_of.alias("as_of"),
            outage_count.alias("business_outages"),
            try_divide(total_seconds, outage_count).alias("mean_duration_seconds"),
            greatest(F.max(duration), lit(closed.longest)).alias(
                "max_duration_seconds"
            ),
        )


class _Totals(NamedTuple):
    """Count, total duration and max duration (in seconds) of closed business outages."""

    outages: int = 0
    seconds: int = 0
    longest: int | None = None


def _filter_business_outages(outages: DataFrame, assignments: DataFrame) -> DataFrame:
    slicing = Slicing.measure("service_id", "time", _instants(outages, assignments))
    return join_assignment_as_of(outages, "since", assignments, slicing).where(
        is_business()
    )


def _instants(outages: DataFrame, assignments: DataFrame) -> DataFrame:
    starts = outages.select("service_id", col("since").alias("time"))
    return starts.union(assignments.select("service_id", "time"))


def _max_non_null(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


class _ClockState(NamedTuple):
    micros: int | None = None


class _EventTimeClock:
    """Tracks the maximum event time of a stream's reports, persisted after each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._ticks = BatchStateStore(spark, path, _ClockState())

    def advance(self, batch_id: int, reports: DataFrame) -> tuple[Column, Column]:
        """Advance the clock and return its old and new time, each null until the first report."""

        def update_state(state: _ClockState) -> _ClockState:
            (max_micros,) = reports.agg(F.max(unix_micros("time"))).first()
            return _ClockState(_max_non_null(state.micros, max_micros))

        before, after = self._ticks.advance(batch_id, update_state)
        return timestamp_micros(lit(before.micros)), timestamp_micros(lit(after.micros))
