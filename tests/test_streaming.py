"""Tests for streaming jobs with arbitrary micro-batch boundaries, failures and restarts."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linewatch import Feeds
from linewatch.functions.instants import HOUR
from linewatch.plans.inputs import read_feeds
from linewatch.plans.sql import get_reference_sql
from linewatch.schemas import BOTH_FEEDS, BUSINESS, DOWN, MONITORING, PROVISIONING, UP
from linewatch.session import settings
from linewatch.sources.batch_log import BatchLog
from linewatch.sources.change_table import ChangeTable
from linewatch.sources.folders import Folder
from linewatch.streaming.alarms import AlarmSessions, ChangeAlarms
from linewatch.streaming.downtime import DowntimeList, DowntimeNotices, ServiceStates
from linewatch.streaming.ingest import FeedStore
from linewatch.streaming.job import BATCH_BYTES_CONF, StreamJob
from linewatch.streaming.outages import (
    BusinessDowntimeStats,
    LongOutageAlerts,
    OutageFeed,
)
from linewatch.streaming.replay import LandingZone, replay
from linewatch.streaming.reports import DistinctReports, LateReportRouter, StatusWindows
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.samples import at, make_feeds, format_iso, make_outage_reports

JOBS_BY_QUERY = {
    "stream_business_downtime_stats": BusinessDowntimeStats,
    "stream_long_outage_alerts": LongOutageAlerts,
    "stream_downtime_notifications": DowntimeNotices,
    "stream_outage_feed": OutageFeed,
    "stream_change_alarm_join": ChangeAlarms,
    "stream_alarm_sessions": AlarmSessions,
    "stream_late_event_routing": LateReportRouter,
    "stream_customers_in_downtime": DowntimeList,
    "stream_dedup_monitoring": DistinctReports,
    "stream_status_windows": StatusWindows,
    "service_state_upsert": ServiceStates,
}
QUERIES_WITH_MOST_TABLES = list(JOBS_BY_QUERY)[:3]
WRITES_BEFORE_CRASH = {
    "stream_business_downtime_stats": 4,
    "stream_long_outage_alerts": 3,
    "stream_outage_feed": 1,
    "stream_change_alarm_join": 1,
    "stream_alarm_sessions": 1,
    "stream_customers_in_downtime": 1,
    "stream_status_windows": 1,
    "service_state_upsert": 1,
}


def make_landing_zone(job: StreamJob) -> LandingZone:
    return LandingZone(job.spark, f"{job.path}/landing", job.reads)


def deliver(job: StreamJob, batch: Feeds) -> StreamJob:
    """Write a batch to the landing zone and process it with a new job instance on the same path."""
    landing_zone = make_landing_zone(job)
    landing_zone.release(landing_zone.stage(batch))
    return restart(job)


def restart(job: StreamJob) -> StreamJob:
    restarted_job = type(job)(job.spark, job.path)
    restarted_job.catch_up(make_landing_zone(job).streams())
    return restarted_job


@pytest.fixture(scope="module")
def deliver_with_a_crash() -> Iterator[Callable[[StreamJob, Feeds, int], None]]:
    """Yield a `deliver` variant that crashes after `after_writes` table commits, then restarts."""
    commit, countdowns = Folder.touch, {}

    def commit_and_maybe_crash(folder: Folder, name: str) -> None:
        commit(folder, name)
        for path, writes_left in list(countdowns.items()):
            if folder.path.startswith(f"{path}/") and next(writes_left) == 1:
                raise OSError("a crash staged by the test")

    def crash_and_restart(job: StreamJob, batch: Feeds, after_writes: int) -> None:
        countdowns[job.path] = itertools.count(after_writes, -1)
        with pytest.raises(StreamingQueryException):
            deliver(job, batch)
        restart(job)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(Folder, "touch", commit_and_maybe_crash)
        yield crash_and_restart


@pytest.fixture(scope="module")
def run_jobs(spark, tmp_path_factory) -> Callable[..., dict[str, Future]]:
    """Return a function that runs a scenario against the job for each named query.

    Jobs run concurrently because a single job leaves cores idle.
    """

    def run(
        scenario: Callable[[StreamJob, str], None], name: str, path: str
    ) -> StreamJob:
        job = JOBS_BY_QUERY[name](spark.newSession(), path)
        scenario(job, name)
        return job

    def run_all(
        scenario: Callable[[StreamJob, str], None], names: Iterable[str]
    ) -> dict:
        with ThreadPoolExecutor(6) as pool:
            paths = {name: str(tmp_path_factory.mktemp(name)) for name in names}
            return {
                name: pool.submit(run, scenario, name, path)
                for name, path in paths.items()
            }

    return run_all


def where(feeds: Feeds, monitoring_filter, provisioning_filter=None) -> Feeds:
    """Filter each feed's events. `provisioning_filter` defaults to `monitoring_filter`."""
    provisioning_filter = (
        monitoring_filter if provisioning_filter is None else provisioning_filter
    )
    conditions = {MONITORING: monitoring_filter, PROVISIONING: provisioning_filter}
    return Feeds.of(
        {feed: df.where(conditions[feed]) for feed, df in feeds.events.items()}
    )


@pytest.fixture(scope="module")
def crashed_runs(run_jobs, deliver_with_a_crash, awkward_dir) -> dict[str, Future]:
    def scenario(job: StreamJob, name: str) -> None:
        feeds = read_feeds(job.spark, awkward_dir, feeds=job.reads)
        bucket = pmod(xxhash64("time", "service_id", "arrived_at"), lit(3))
        deliver(job, where(feeds, bucket == 0))
        deliver_with_a_crash(job, where(feeds, bucket == 1), WRITES_BEFORE_CRASH[name])
        deliver(job, where(feeds, bucket == 2))

    return run_jobs(scenario, WRITES_BEFORE_CRASH)


@pytest.mark.parametrize("query_name", WRITES_BEFORE_CRASH)
def test_handles_out_of_order_events_and_recovers_from_crash(
    crashed_runs, awkward_dir, query_name
):
    job = crashed_runs[query_name].result()
    assert_matches_sql(job.read(), get_reference_sql(query_name), awkward_dir)


@pytest.mark.parametrize(
    "job_type, query_name",
    [
        (DowntimeNotices, "stream_downtime_notifications"),
        (LateReportRouter, "stream_late_event_routing"),
    ],
)
def test_handles_delivery_split_across_batches(
    spark, awkward_dir, tmp_path, deliver_with_a_crash, job_type, query_name
):
    job = job_type(spark, str(tmp_path))
    feeds = read_feeds(spark, awkward_dir, feeds=job.reads)
    arrival = col("arrived_at")
    cutoff = lit("2025-04-10T11:30:00Z").cast("timestamp")
    first_half = (arrival < cutoff) | (
        (arrival == cutoff) & col("status").eqNullSafe(DOWN)
    )
    early_provisioning = arrival < lit("2025-04-10T08:00:00Z").cast("timestamp")
    deliver(job, where(feeds, first_half, early_provisioning))
    deliver(job, where(feeds, lit(False), ~early_provisioning))
    deliver_with_a_crash(job, where(feeds, ~first_half, lit(False)), after_writes=2)
    job.settle()
    assert_matches_sql(job.read(), get_reference_sql(query_name), awkward_dir)


@pytest.fixture(scope="module")
def merged_runs(run_jobs, awkward_dir) -> dict[str, Future]:
    def scenario(job: StreamJob, _: str) -> None:
        cutoffs = [f"2025-04-10T{hour:02d}:00:00Z" for hour in (0, 8, 11, 12)]
        replay(read_feeds(job.spark, awkward_dir, feeds=job.reads), job, cutoffs)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(BatchLog, "MERGE_FACTOR", 2)
        return run_jobs(scenario, QUERIES_WITH_MOST_TABLES)


@pytest.mark.parametrize("query_name", QUERIES_WITH_MOST_TABLES)
def test_batch_compaction_preserves_results(merged_runs, awkward_dir, query_name):
    job = merged_runs[query_name].result()
    assert_matches_sql(job.read(), get_reference_sql(query_name), awkward_dir)


@pytest.mark.parametrize("query_name", JOBS_BY_QUERY)
def test_backlog_is_processed_in_small_batches(backlog_runs, awkward_dir, query_name):
    job = backlog_runs[query_name].result()
    assert len(Folder(job.spark, f"{job.path}/checkpoint/commits").names()) >= 10
    assert_matches_sql(job.read(), get_reference_sql(query_name), awkward_dir)


@pytest.fixture(scope="module")
def backlog_runs(run_jobs, awkward_dir) -> dict[str, Future]:
    """Replay the feeds through each job with one small file per micro-batch."""

    def scenario(job: StreamJob, _: str) -> None:
        with settings(
            job.spark,
            {BATCH_BYTES_CONF: "1", "spark.sql.files.maxRecordsPerFile": "125"},
        ):
            replay(read_feeds(job.spark, awkward_dir, feeds=job.reads), job)

    return run_jobs(scenario, JOBS_BY_QUERY)


def test_notices_are_emitted_while_provisioning_is_idle(spark, folders, tmp_path):
    store = FeedStore(spark, f"{tmp_path}/store")
    input_dirs = dict(zip(BOTH_FEEDS, folders))
    job = DowntimeNotices(spark, f"{tmp_path}/job")
    notices = []
    for second, (status, notice) in enumerate(
        [(DOWN, "down"), (UP, "cleared")] * 2, start=20
    ):
        (tmp_path / "monitoring" / f"{second}.csv").write_text(
            f"h\n{format_iso(at(second))},s1,{status}"
        )
        store.catch_up(input_dirs)
        store.serve(job)
        notices.append(notice)
        assert [
            row.notice for row in job.read().orderBy("notified_at").collect()
        ] == notices
        assert_rows(job.held(), [])


def test_notices_wait_for_feed_with_ingestion_lag(spark, folders, tmp_path):
    store = FeedStore(spark, f"{tmp_path}/store")
    input_dirs = dict(zip(BOTH_FEEDS, folders))
    job = DowntimeNotices(spark, f"{tmp_path}/job")
    store.catch_up(input_dirs)
    (tmp_path / "monitoring" / "repair.csv").write_text(
        f"h\n{format_iso(at(20))},s1,{UP}"
    )
    for feed, notices in ((MONITORING, ["down"]), (PROVISIONING, ["down", "cleared"])):
        store.catch_up({feed: input_dirs[feed]})
        store.serve(job)
        assert_rows(job.read().select("notice"), zip(notices))


def test_interrupted_flush_resumes_with_original_cutoff(spark, awkward_dir, tmp_path):
    feeds = read_feeds(spark, awkward_dir)
    job = deliver(DowntimeNotices(spark, str(tmp_path)), feeds)
    min_buffered_arrival = job.held().agg(F.min("arrived_at")).toArrow()[0][0].as_py()

    def simulate_crash(*_) -> None:
        raise OSError("a crash staged by the test")

    with pytest.MonkeyPatch.context() as patched, pytest.raises(OSError):
        patched.setattr(ChangeTable, "exchange", simulate_crash)
        job.settle(min_buffered_arrival)
    job.settle()
    assert_matches_sql(
        job.read(), get_reference_sql("stream_downtime_notifications"), awkward_dir
    )


def test_retracting_longest_business_outage_recomputes_max(spark, tmp_path):
    job = BusinessDowntimeStats(spark, str(tmp_path))
    assignments = [(0, service, "c", BUSINESS) for service in "ab"]
    deliver(
        job,
        make_feeds(
            spark,
            make_outage_reports("a", 5, 905) + make_outage_reports("b", 5, 35),
            assignments,
        ),
    )
    assert_rows(job.read(), [(at(905), 2, 465.0, 900)])
    deliver(job, make_feeds(spark, [(15, "a", UP)]))
    assert_rows(job.read(), [(at(905), 2, 20.0, 30)])
    deliver(job, make_feeds(spark, [], [(1, service, None, None) for service in "ab"]))
    assert_rows(job.read(), [(at(905), 0, None, None)])


def test_routing_preserves_all_reports(spark, awkward_dir, tmp_path):
    feeds = read_feeds(spark, awkward_dir, feeds=[MONITORING])
    job = deliver(LateReportRouter(spark, str(tmp_path)), feeds)
    routed = job.read().union(job.read_timely()).drop("watermark_time")
    assert_rows(routed, collect_sorted_rows(feeds.reports))


def test_deduplicates_across_restarts(spark, awkward_dir, tmp_path):
    feeds = read_feeds(spark, awkward_dir, feeds=[MONITORING])
    job = deliver(deliver(DistinctReports(spark, str(tmp_path)), feeds), feeds)
    assert_matches_sql(
        job.read(), get_reference_sql("stream_dedup_monitoring"), awkward_dir
    )


def test_alerts_fire_on_event_time_and_are_resolved_or_retracted(spark, tmp_path):
    job = LongOutageAlerts(spark, str(tmp_path))
    deliver(
        job,
        make_feeds(
            spark, [(0, "a", DOWN), (0, "b", DOWN), (4 * HOUR - 1, "other", UP)]
        ),
    )
    assert_rows(job.read(), [])
    deliver(job, make_feeds(spark, [(4 * HOUR, "other", "DEGRADED")]))
    assert_rows(job.read(), [(name, at(0), at(4 * HOUR), None) for name in "ab"])
    deliver(job, make_feeds(spark, [(HOUR, "a", UP), (5 * HOUR, "b", UP)]))
    assert_rows(job.read(), [("b", at(0), at(4 * HOUR), at(5 * HOUR))])


def test_late_alarm_merges_two_sessions(spark, tmp_path):
    job = AlarmSessions(spark, str(tmp_path))
    deliver(job, make_feeds(spark, [(0, "s", DOWN), (1200, "s", DOWN)]))
    assert_rows(job.read(), [("s", at(0), at(0), 1), ("s", at(1200), at(1200), 1)])
    deliver(job, make_feeds(spark, [(600, "s", DOWN)]))
    assert_rows(job.read(), [("s", at(0), at(1200), 3)])


def test_running_job_processes_newly_ingested_csv_files(spark, tmp_path):
    input_dirs = {feed: tmp_path / feed.name for feed in (MONITORING, PROVISIONING)}
    for folder in input_dirs.values():
        folder.mkdir()
    store = FeedStore(spark, str(tmp_path / "store"))

    def ingest(feed, name: str, line: str) -> None:
        (input_dirs[feed] / name).write_text(f"header\n{line}\n")
        store.catch_up({feed: str(input_dirs[feed])})

    ingest(PROVISIONING, "1.csv", f"{format_iso(at(0))},s,acme,{BUSINESS}")
    ingest(MONITORING, "1.csv", f"{format_iso(at(5))},s,{DOWN}")
    job = DowntimeList(spark, str(tmp_path / "job"))
    query = job.start(store.streams(), every="1 second")
    try:
        query.processAllAvailable()
        assert_rows(job.read(), [("acme", "s", BUSINESS, at(5))])
        ingest(MONITORING, "2.csv", f"{format_iso(at(9))},s,{UP}")
        query.processAllAvailable()
        assert_rows(job.read(), [])
    finally:
        query.stop()
