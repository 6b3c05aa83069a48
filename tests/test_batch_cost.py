"""Test that a batch reads only the records it affects, regardless of history size."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, lit, timestamp_seconds, when

from linewatch import Feeds
from linewatch.functions.instants import DAY, HOUR
from linewatch.schemas import BUSINESS, DOWN, UP
from linewatch.sources.batch_log import BatchLog
from linewatch.sources.scratch import scratch_scope
from linewatch.streaming.alarms import AlarmSessions, ChangeAlarms
from linewatch.streaming.job import StreamJob
from linewatch.streaming.outages import (
    BusinessDowntimeStats,
    LongOutageAlerts,
    OutageFeed,
)
from tests.event_log import records_read

JOBS = [
    BusinessDowntimeStats,
    OutageFeed,
    LongOutageAlerts,
    ChangeAlarms,
    AlarmSessions,
]


def events(spark: SparkSession, seconds: range, services: int = 200) -> Feeds:
    """Build feeds that toggle each service's status and repeat its assignment at every step."""
    parity = col("id") / seconds.step % 2
    reports_df = spark.range(seconds.start, seconds.stop, seconds.step, 1).select(
        timestamp_seconds("id").alias("time"),
        explode(lit([f"s{i}" for i in range(services)])).alias("service_id"),
        when(parity == 0, DOWN).otherwise(UP).alias("status"),
    )
    assignment_cols = {"customer_id": lit("c"), "segment": lit(BUSINESS)}
    return Feeds(reports_df, reports_df.drop("status").withColumns(assignment_cols))


def apply_batches(job: StreamJob, group_prefix: str, batches: list[Feeds]) -> None:
    """Apply each batch in its own Spark job group, named from the prefix and batch ID."""
    for batch_id, batch in enumerate(batches):
        job.spark.sparkContext.setJobGroup(
            f"{group_prefix} {batch_id}", "a measured batch"
        )
        with scratch_scope():
            job.update(job.prepare(batch), batch_id)


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory) -> Counter:
    """Count the records each job reads for three batches after 2 and 20 days of history."""

    def run_job(job: StreamJob, days: int) -> None:
        step = 6 * HOUR
        times = range(-days * DAY, 3 * step, step)
        batches = [times[:-3], times[-3:-2], times[-2:-1], times[-1:]]
        apply_batches(
            job, f"{type(job).__name__} {days}", [events(job.spark, t) for t in batches]
        )

    jobs = [
        job(spark.newSession(), str(tmp_path_factory.mktemp("job"))) for job in JOBS * 2
    ]
    with (
        records_read(spark, tmp_path_factory.mktemp("log")) as read_counts,
        pytest.MonkeyPatch.context() as monkeypatch,
        ThreadPoolExecutor(5) as pool,
    ):
        monkeypatch.setattr(BatchLog, "MERGE_FACTOR", 2)
        list(pool.map(run_job, jobs, [20] * len(JOBS) + [2] * len(JOBS)))
    return read_counts


@pytest.mark.parametrize("job", [job.__name__ for job in JOBS])
def test_records_read_per_batch_do_not_grow_with_history(costs, job):
    for batch_id in (1, 3):
        assert 0 < costs[f"{job} 20 {batch_id}"] <= 1.05 * costs[f"{job} 2 {batch_id}"]
    # Batch 2 also compacts the two preceding batches, so it has to read them.
    assert costs[f"{job} 20 2"] > 2 * costs[f"{job} 20 1"]


def test_late_report_does_not_widen_scan_for_other_services(spark, tmp_path):
    services, history = 300, range(-3 * DAY, 0, 300)
    on_time = events(spark, range(1), services)
    late = events(spark, history[:1], services=1)
    batches = [
        events(spark, history, services),
        Feeds(on_time.reports.union(late.reports)),
    ]
    with records_read(spark, tmp_path) as read_counts:
        apply_batches(OutageFeed(spark, f"{tmp_path}/job"), "feed", batches)
    assert 0 < read_counts["feed 1"] < 0.1 * services * len(history)
