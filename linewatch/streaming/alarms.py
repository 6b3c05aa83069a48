"""Streaming jobs that process alarms (reports with status DOWN)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    when,
)

from linewatch.feeds import Feeds
from linewatch.functions.instants import DAY, MINUTE, period_number, add_seconds
from linewatch.functions.rules import has_status
from linewatch.operators.intervals import explode_endpoints, sessionize_intervals
from linewatch.operators.lookup import join_aggregate
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.slicing import Slicing
from linewatch.schemas import BOTH_FEEDS, DOWN
from linewatch.sources.batch_log import BatchLog
from linewatch.sources.change_table import ChangeTable, everything, filter_by_keys
from linewatch.sources.scratch import materialize
from linewatch.streaming.job import StreamJob
from linewatch.tables.reach import LoadLookback


class AlarmSessions(StreamJob):
    """Sessionizes each service's alarms so that operators get one ticket per session.

    A late alarm can extend a stored session or merge two. Without a watermark, Spark's session
    windows could only support this by rewriting every session in each batch.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 10 * MINUTE):
        super().__init__(spark, path)
        self._gap = gap_seconds
        self.sessions = ChangeTable(
            spark,
            f"{path}/sessions",
            "service_id string, since timestamp, until timestamp, alarms bigint",
            dated_by="until",
        )

    def prepare(self, feeds: Feeds) -> DataFrame:
        return feeds.reports.where(has_status(DOWN)).select("service_id", "time")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Alarms in the same gap-sized time bucket share a session. Pre-aggregating leaves at most
        # one row per service and bucket, so even hot keys need no skew handling.
        partial_sessions = (
            batch_df.groupBy("service_id", period_number("time", self._gap))
            .agg(
                F.min("time").alias("since"),
                F.max("time").alias("until"),
                count("*").alias("alarms"),
            )
            .select(self.sessions.columns)
        )
        if self.sessions.is_new():
            self.sessions.replace(batch_id, everything, self._merge(partial_sessions))
            return
        partial_sessions = materialize(partial_sessions)
        lookback = LoadLookback(
            partial_sessions.withColumn("time", add_seconds("since", -self._gap))
        )

        def filter_to_lookback(sessions: DataFrame) -> DataFrame:
            return lookback.narrow(sessions, "until")

        old_sessions = materialize(
            self.sessions.read(filter_to_lookback, days=lookback.days)
        )
        self.sessions.exchange(
            batch_id, old_sessions, self._merge(partial_sessions.union(old_sessions))
        )

    def read(self) -> DataFrame:
        column_mapping = {"since": "first_alarm", "until": "last_alarm"}
        return self.sessions.read().withColumnsRenamed(column_mapping)

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        return (
            sessionize_intervals(partial_sessions, Slicing(("service_id",)), self._gap)
            .groupBy("service_id", col("chain_start").alias("since"))
            .agg(F.max("until").alias("until"), F.sum("alarms").alias("alarms"))
        )


class ChangeAlarms(StreamJob):
    """Correlates provisioning events with alarms that follow shortly after on the same service.

    Either side may arrive first. A stream-stream join would buffer both feeds in state and emit
    every event-alarm pair. This job instead stores the timestamps in a table. Each batch recounts
    only the events it contains or is close to in time, in one sweep over their day partitions.
    """

    reads = BOTH_FEEDS

    def __init__(
        self, spark: SparkSession, path: str, within_seconds: int = 15 * MINUTE
    ):
        super().__init__(spark, path)
        self._within = within_seconds
        self._instants = BatchLog(
            spark,
            f"{path}/instants",
            "service_id string, time timestamp, is_alarm boolean",
            dated_by="time",
        )
        self.matches = ChangeTable(
            spark,
            f"{path}/matches",
            "service_id string, time timestamp, alarms bigint, first_alarm timestamp",
            dated_by="time",
        )

    def prepare(self, feeds: Feeds) -> DataFrame:
        alarms = feeds.reports.where(has_status(DOWN)).withColumn("is_alarm", lit(True))
        events = feeds.assignments.withColumn("is_alarm", lit(False))
        return alarms.unionByName(events, allowMissingColumns=True).select(
            self._instants.schema.names
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._instants.append(batch_id, batch_df)
        incoming_df = self._instants.batch(batch_id)
        if self.matches.is_new():
            events, alarms = (
                incoming_df.where(col("is_alarm") == is_alarm)
                .select("service_id", "time")
                .distinct()
                for is_alarm in (False, True)
            )
            self.matches.replace(batch_id, everything, self._count(events, alarms))
            return
        days = self._days_near(incoming_df)
        stored_df = self._instants.read(days=days)
        events = materialize(
            self._near(stored_df.where(~col("is_alarm")), incoming_df, side=-1)
        )
        alarms = self._near(stored_df.where("is_alarm"), events, side=1)
        key_filter = filter_by_keys(events, "service_id", "time")
        self.matches.replace(batch_id, key_filter, self._count(events, alarms), days)

    def read(self) -> DataFrame:
        return self.matches.read().withColumnRenamed("time", "provisioned_at")

    def _days_near(self, df: DataFrame) -> set[int]:
        """Return the epoch days covering each row's time bucket and both adjacent buckets."""
        margin = 2 * self._within
        day_bounds = (
            period_number(add_seconds("time", offset), DAY)
            for offset in (-margin, margin)
        )
        days_df = df.select(explode(sequence(*day_bounds)).alias("day"))
        return set(days_df.agg(collect_set("day")).first()[0])

    def _near(self, df: DataFrame, reference_df: DataFrame, side: int) -> DataFrame:
        """Return distinct (service, time) rows in a reference row's time bucket or an adjacent one.

        `side` selects the previous (-1) or next (1) bucket.
        """
        bucket = period_number("time", self._within)
        join_keys_df = reference_df.select(
            "service_id", explode(array(bucket, bucket + side)).alias("period")
        )
        bucketed_df = df.withColumn("period", bucket)
        matched_df = join_aggregate(
            bucketed_df,
            join_keys_df.distinct(),
            "service_id",
            "period",
            how="left_semi",
        )
        return matched_df.select("service_id", "time").distinct()

    def _count(self, events: DataFrame, alarms: DataFrame) -> DataFrame:
        """Count the alarms in the window after each event, dropping events that have none.

        Sweeps backwards in time, with each alarm active for one window length from its timestamp.
        """
        windows = alarms.withColumnRenamed("time", "until").withColumn(
            "since", add_seconds("until", -self._within)
        )
        step = col("step")
        endpoints = explode_endpoints(windows).select(
            "service_id",
            "time",
            step,
            (-step).alias("alarms"),
            when(step < 0, col("time")).alias("first_alarm"),
        )
        timeline = materialize(
            endpoints.unionByName(
                events.withColumn("step", lit(0)), allowMissingColumns=True
            )
        )
        running_counts = compute_running_aggregates(
            timeline,
            Slicing.measure("service_id", "time", timeline),
            "time",
            {"alarms": F.sum, "first_alarm": F.min},
            ties=["step"],
            reverse=True,
        )
        return running_counts.where((step == 0) & (col("alarms") > 0))
