"""Streaming jobs for current service state, customers in downtime, and downtime notices."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, timestamp_micros, unix_micros, when

from linewatch.concurrency import run_concurrently
from linewatch.feeds import Feeds
from linewatch.functions.instants import MIN_INSTANT_MICROS, Instant, to_micros
from linewatch.functions.rules import (
    assignment_rank,
    has_customer,
    rank_is_down,
    rank_time,
    report_rank,
)
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.slicing import Slicing
from linewatch.schemas import BOTH_FEEDS
from linewatch.session import ROCKSDB_STATE_CONF
from linewatch.sources.batch_log import BatchLog, days_between, sole_writer
from linewatch.sources.change_table import WEIGHT, ChangeTable, filter_by_keys, net
from linewatch.sources.register import BatchStateStore
from linewatch.sources.scratch import materialize, scratch_scope
from linewatch.streaming.job import StreamJob
from linewatch.tables.service_state import ServiceStateTable

_RANK_SCHEMA = "report bigint, assignment struct<time: timestamp, customer_id: string, segment: string>"
# Step ID spacing between batches. The IDs in between are reserved for `settle` calls.
_STEPS_PER_BATCH = 1_000_000


class ServiceStates(StreamJob):
    """Maintains the current status and assigned customer of each service."""

    reads = BOTH_FEEDS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._states = ServiceStateTable(spark, f"{path}/states")

    def prepare(self, feeds: Feeds) -> DataFrame:
        return feeds.merged()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._states.load(batch_id, Feeds.split(batch_df))

    def read(self) -> DataFrame:
        return self._states.read()


class DowntimeList(StreamJob):
    """Maintains the list of customers whose service is currently down.

    The state holds the latest report and assignment per service. It is a streaming aggregation,
    so each batch is partially aggregated to one row per service before the shuffle.
    """

    reads = BOTH_FEEDS
    query_settings = ROCKSDB_STATE_CONF
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._list = ChangeTable(
            spark,
            f"{path}/list",
            "customer_id string, service_id string, segment string, last_report timestamp",
        )

    def prepare(self, feeds: Feeds) -> DataFrame:
        return _get_latest_ranks(
            _union_ranked_events(feeds, "service_id"), "service_id"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        downtime_df = (
            updates_df.where(rank_is_down("report"))
            .select(
                "service_id", "assignment.*", rank_time("report").alias("last_report")
            )
            .where(has_customer())
        )
        self._list.replace(
            batch_id, filter_by_keys(updates_df, "service_id"), downtime_df
        )

    def read(self) -> DataFrame:
        return self._list.read()


class _ArrivalProgress(NamedTuple):
    """Arrival-time high-water marks for each feed and for published notices, in microseconds."""

    report: int = MIN_INSTANT_MICROS
    assignment: int = MIN_INSTANT_MICROS
    published: int = MIN_INSTANT_MICROS


class DowntimeNotices(StreamJob):
    """Emits a notice when a delivery moves a customer's service onto or off the downtime list.

    Rows with the same `arrived_at` are applied atomically, and notices cannot be retracted. Rows
    are therefore buffered until both feeds have advanced past their arrival time, or until `settle`
    marks the delivery complete, which keeps an idle feed from blocking output. Each feed must be
    in arrival order, but one may lag, and batch boundaries are arbitrary. A buffered row is written
    only once, however long it stays pending.
    """

    reads = BOTH_FEEDS
    needs_arrival_order = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._progress = BatchStateStore(spark, f"{path}/progress", _ArrivalProgress())
        self._held = BatchLog(
            spark,
            f"{path}/held",
            f"service_id string, arrived_at timestamp, {_RANK_SCHEMA}",
            dated_by="arrived_at",
        )
        self._states = ChangeTable(
            spark, f"{path}/states", f"service_id string, {_RANK_SCHEMA}"
        )
        self._notices = BatchLog(
            spark,
            f"{path}/notices",
            "customer_id string, service_id string, notified_at timestamp, notice string",
        )

    def prepare(self, feeds: Feeds) -> DataFrame:
        return _union_ranked_events(feeds, "service_id", "arrived_at")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._finish_settling()
        incoming_df = materialize(batch_df)

        def advance_progress(previous: _ArrivalProgress) -> _ArrivalProgress:
            report, assignment = map(max, previous, _get_latest_arrivals(incoming_df))
            return _ArrivalProgress(
                report, assignment, max(previous.published, min(report, assignment) - 1)
            )

        self._publish(batch_id * _STEPS_PER_BATCH, advance_progress, incoming_df)

    @sole_writer()
    @scratch_scope()
    def settle(self, cutoff: Instant | None = None) -> None:
        """Publish notices for deliveries through `cutoff` (default: all). Stop the job first."""
        self._finish_settling()
        step_id = self._progress.log.last_batch()
        progress = self._progress.before()
        if step_id is not None and not self._is_done(step_id):
            raise RuntimeError("a batch was interrupted; let the job catch up first")
        latest_arrival = max(progress)
        cutoff_micros = (
            latest_arrival if cutoff is None else min(latest_arrival, to_micros(cutoff))
        )
        if cutoff_micros > progress.published:
            self._publish(
                step_id + 1, lambda previous: previous._replace(published=cutoff_micros)
            )

    def read(self) -> DataFrame:
        return self._notices.read()

    def held(self) -> DataFrame:
        """Return the buffered rows whose notices have not been published yet."""
        published = self._progress.before().published
        return self._held.read(days=days_between(published, None)).where(
            ~_arrived_by(published)
        )

    def _is_done(self, step_id: int) -> bool:
        return all(
            table.has(step_id) for table in (self._notices, self._states, self._held)
        )

    def _finish_settling(self) -> None:
        step_id = self._progress.log.last_batch()
        if (
            step_id is not None
            and step_id % _STEPS_PER_BATCH
            and not self._is_done(step_id)
        ):
            self._publish(step_id, lambda progress: progress)

    def _publish(
        self,
        step_id: int,
        advance_fn: Callable[[_ArrivalProgress], _ArrivalProgress],
        incoming_df: DataFrame | None = None,
    ) -> None:
        """Publish a step's notices, persisting its cutoff first so retries cover the same range."""
        start, end = (
            progress.published
            for progress in self._progress.advance(step_id, advance_fn)
        )
        buffered_df = self._held.read(
            step_id, days_between(start, end) if start < end else ()
        )
        incoming_df = buffered_df.limit(0) if incoming_df is None else incoming_df
        ready_df = (
            buffered_df.where(~_arrived_by(start))
            .unionByName(incoming_df)
            .where(_arrived_by(end))
        )
        key_filter = filter_by_keys(
            ready_df.select("service_id").distinct(), "service_id"
        )
        old_states, slicing = run_concurrently(
            self.spark,
            lambda: materialize(self._states.read(key_filter, before=step_id)),
            lambda: Slicing.measure("service_id", "arrived_at", ready_df),
        )
        # Group by assignment first to avoid a sort-based aggregation over the many report rows.
        updates_df = ready_df.groupBy("service_id", "assignment").agg(
            F.max("report").alias("report")
        )
        run_concurrently(
            self.spark,
            lambda: self._notices.append(
                step_id, _notices(old_states, ready_df, slicing)
            ),
            lambda: self._states.exchange(
                step_id,
                old_states,
                _get_latest_ranks(old_states.unionByName(updates_df), "service_id"),
            ),
            lambda: self._held.append(step_id, incoming_df.where(~_arrived_by(end))),
        )


def _union_ranked_events(feeds: Feeds, *keys: str) -> DataFrame:
    """Union both feeds into rows with `keys` and either a `report` or an `assignment` rank."""
    reports = feeds.reports.select(*keys, report_rank().alias("report"))
    assignments = feeds.assignments.select(*keys, assignment_rank().alias("assignment"))
    return reports.unionByName(assignments, allowMissingColumns=True)


def _get_latest_ranks(ranks: DataFrame, *keys: str) -> DataFrame:
    return ranks.groupBy(*keys).agg(
        *(F.max(rank).alias(rank) for rank in ("report", "assignment"))
    )


def _get_latest_arrivals(events: DataFrame) -> list[int]:
    """Return the latest report and assignment arrival times, in epoch microseconds."""
    arrival = unix_micros("arrived_at")
    agg_exprs = (
        F.max(when(col(rank).isNotNull(), arrival)) for rank in ("report", "assignment")
    )
    return [
        MIN_INSTANT_MICROS if micros is None else micros
        for micros in events.agg(*agg_exprs).first()
    ]


def _arrived_by(cutoff_micros: int) -> Column:
    return col("arrived_at") <= timestamp_micros(lit(cutoff_micros))


def _notices(states: DataFrame, deliveries: DataFrame, slicing: Slicing) -> DataFrame:
    """Apply deliveries to `states` in arrival order and return a notice per downtime transition."""
    min_timestamp = timestamp_micros(lit(MIN_INSTANT_MICROS))
    if slicing.piled:
        deliveries = _get_latest_ranks(deliveries, "service_id", "arrived_at")
    history = deliveries.unionByName(states.withColumn("arrived_at", min_timestamp))
    aggregations = {"report": F.max, "assignment": F.max}
    running_states = compute_running_aggregates(
        history,
        slicing,
        "arrived_at",
        aggregations,
        with_before=True,
        contributors=history,
    )
    old_customer, new_customer = (
        when(rank_is_down(f"report{suffix}"), col(f"assignment{suffix}.customer_id"))
        for suffix in ("_before", "")
    )
    # Rows within a delivery are applied in arbitrary order; intermediate transitions cancel out.
    transitions = running_states.where(
        (col("arrived_at") > min_timestamp) & ~old_customer.eqNullSafe(new_customer)
    ).select(
        "service_id",
        col("arrived_at").alias("notified_at"),
        stack(lit(2), old_customer, lit(-1), new_customer, lit(1)).alias(
            "customer_id", WEIGHT
        ),
    )
    notice = when(col(WEIGHT) > 0, "down").otherwise("cleared")
    return net(transitions.where(has_customer())).withColumn("notice", notice)
