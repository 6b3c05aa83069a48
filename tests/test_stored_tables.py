"""Tests for persisted tables with late-arriving data and repeated or interrupted loads."""

from datetime import date

from linewatch import Feeds
from linewatch.functions.instants import DAY
from linewatch.schemas import BUSINESS, DOWN, MONITORING, UP
from linewatch.tables.archive import ReportArchive
from linewatch.tables.outage_ledger import OutageLedger
from linewatch.tables.service_state import ServiceStateTable
from linewatch.tables.snapshots import write_assignment_history, write_daily_downtime
from tests.comparison import assert_rows
from tests.samples import at, make_feeds, make_dataframe


def test_late_reports_split_shift_merge_and_close_outages(spark, tmp_path):
    batches_and_outages = [
        ([(10, DOWN), (30, DOWN), (50, DOWN)], [(10, None, 3)]),
        ([(60, UP), (70, DOWN)], [(10, 60, 3), (70, None, 1)]),
        ([(40, UP)], [(10, 40, 2), (50, 60, 1), (70, None, 1)]),
        ([(5, DOWN), (80, UP)], [(5, 40, 3), (50, 60, 1), (70, 80, 1)]),
        ([(30, DOWN), (35, DOWN), (60, DOWN)], [(5, 40, 4), (50, 60, 1), (60, 80, 2)]),
    ]
    for batch_id, (reports, outages) in enumerate(batches_and_outages):
        ledger = OutageLedger(spark, str(tmp_path), count_instants=True)
        batch_df = make_feeds(
            spark, [(time, "s", status) for time, status in reports]
        ).reports
        ledger.load(batch_id, batch_df)
        assert_rows(
            ledger.outages.read(), [("s", at(a), at(b), n) for a, b, n in outages]
        )
    ledger.load(99, batch_df)
    assert_rows(ledger.outages.changes(99), [])


def test_late_row_does_not_overwrite_newer_state(spark, tmp_path):
    first = make_feeds(
        spark, [(20, "a", DOWN), (5, "b", UP)], [(20, "a", "c1", BUSINESS)]
    )
    second = make_feeds(
        spark, [(10, "a", UP), (9, "b", None)], [(30, "a", "", ""), (1, "n", "c", None)]
    )
    for batch_id, batch in [(0, first), (1, second), (1, second), (2, first)]:
        ServiceStateTable(spark, str(tmp_path)).load(batch_id, batch)
    expected = [
        ("a", DOWN, at(20), None, None, at(30)),
        ("b", None, at(9), None, None, None),
        ("n", None, None, "c", None, at(1)),
    ]
    assert_rows(ServiceStateTable(spark, str(tmp_path)).read(), expected)


def test_archive_deduplicates_and_partitions_by_event_date(spark, tmp_path):
    first = make_feeds(spark, [(0, "a", None), (0, "a", ""), (DAY, "a", UP)])
    second = make_feeds(spark, [(0, "a", None), (5, "b", DOWN)])
    path = tmp_path / "archive"
    for batch in (first, second, second):
        ReportArchive(spark, str(path)).load(batch.reports)
    expected = [(date(2025, 4, 1), 2, 1, 2), (date(2025, 4, 2), 1, 0, 1)]
    assert_rows(ReportArchive(spark, str(path)).daily_counts(), expected)
    assert (path / "event_date=2025-04-01").is_dir()


def test_archive_excludes_uncommitted_files(spark, tmp_path):
    reports = make_feeds(spark, [(0, "a", DOWN)]).reports
    # Simulate output left by a finished task when the application crashes before the job commits.
    ReportArchive(spark, f"{tmp_path}/_temporary/0/task_20250401_0001_m_000000").load(
        reports
    )
    archive = ReportArchive(spark, str(tmp_path))
    archive.load(reports)
    assert_rows(archive.read(), [(at(0), "a", DOWN, date(2025, 4, 1))])


def test_archive_accepts_extreme_timestamps_from_unset_clocks(spark, tmp_path):
    times = ["0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00"]
    reports = Feeds(
        make_dataframe(spark, MONITORING.wire_schema, [(t, "a", UP) for t in times])
    ).reports
    archive = ReportArchive(spark, str(tmp_path))
    archive.load(reports)
    archive.load(reports)
    assert_rows(archive.daily_counts().select("reports"), [(1,), (1,)])


def test_rerun_overwrites_daily_downtime(spark, tmp_path):
    path = str(tmp_path / "daily")
    write_daily_downtime(
        make_feeds(spark, [(DAY - 10, "s", DOWN)], as_of=DAY + 5), path
    )
    table = write_daily_downtime(
        make_feeds(spark, [(DAY - 10, "s", DOWN)], as_of=DAY + 8), path
    )
    assert_rows(
        table, [("s", date(2025, 4, 1), 1, 10, 10), ("s", date(2025, 4, 2), 1, 8, 8)]
    )

    same_day_repair = make_feeds(
        spark, [(DAY - 10, "s", DOWN), (DAY - 3, "s", UP)], as_of=DAY + 8
    )
    assert_rows(
        write_daily_downtime(same_day_repair, path), [("s", date(2025, 4, 1), 1, 7, 7)]
    )


def test_rerun_closes_previous_assignment_interval(spark, tmp_path):
    rows = [(0, "s", "c1", BUSINESS), (50, "s", "c2", None)]
    write_assignment_history(make_feeds(spark, assignments=rows[:1]), str(tmp_path))
    table = write_assignment_history(make_feeds(spark, assignments=rows), str(tmp_path))
    assert_rows(
        table, [("s", "c1", BUSINESS, at(0), at(50)), ("s", "c2", None, at(50), None)]
    )
