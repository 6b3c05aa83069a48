"""Queries that replay the recorded events through the streaming jobs in arrival order.

Each query stops and restarts its job at the times in `stops` and returns the final output table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linewatch.functions.instants import Instant
from linewatch.plans.defaults import STREAM_STOPS
from linewatch.plans.inputs import read_feeds
from linewatch.sources.scratch import create_scratch_folder
from linewatch.streaming.alarms import AlarmSessions, ChangeAlarms
from linewatch.streaming.downtime import DowntimeList, DowntimeNotices
from linewatch.streaming.job import StreamJob
from linewatch.streaming.outages import (
    BusinessDowntimeStats,
    LongOutageAlerts,
    OutageFeed,
)
from linewatch.streaming.replay import replay
from linewatch.streaming.reports import DistinctReports, LateReportRouter, StatusWindows


def stream_customers_in_downtime(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Incrementally maintain the list of customers in downtime."""
    return _replay_job(DowntimeList, spark, data_dir, stops)


def stream_downtime_notifications(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Emit a notification whenever a customer's service enters or leaves the downtime list."""
    return _replay_job(DowntimeNotices, spark, data_dir, stops)


def stream_outage_feed(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Publish outages as they close and correct them when late reports arrive."""
    return _replay_job(OutageFeed, spark, data_dir, stops)


def stream_business_downtime_stats(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Incrementally maintain the count and the mean and maximum duration of business outages."""
    return _replay_job(BusinessDowntimeStats, spark, data_dir, stops)


def stream_long_outage_alerts(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Emit one alert for each outage that lasts at least four hours."""
    return _replay_job(LongOutageAlerts, spark, data_dir, stops)


def stream_status_windows(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Compute the share of DOWN reports over a one-hour window sliding every 15 minutes."""
    return _replay_job(StatusWindows, spark, data_dir, stops)


def stream_dedup_monitoring(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Deduplicate the status reports."""
    return _replay_job(DistinctReports, spark, data_dir, stops)


def stream_late_event_routing(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Return reports that are over an hour late, routing on-time reports to a separate table."""
    return _replay_job(LateReportRouter, spark, data_dir, stops)


def stream_alarm_sessions(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Sessionize each service's DOWN reports."""
    return _replay_job(AlarmSessions, spark, data_dir, stops)


def stream_change_alarm_join(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Find provisioning events followed by an alarm within 15 minutes."""
    return _replay_job(ChangeAlarms, spark, data_dir, stops)


def _replay_job(
    job_type: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    stops: Sequence[Instant],
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark))
    replay(read_feeds(spark, data_dir, feeds=job.reads), job, stops)
    return job.read()
