"""Tests for the retention, erasure, ID normalization and disruption jobs, using synthetic data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linewatch.functions.instants import DAY, HOUR
from linewatch.jobs.disruptions import report_disruptions
from linewatch.jobs.retention import ERASED, erase_former_customers, expire
from linewatch.jobs.spelling import misspelled_ids, repair_spellings
from linewatch.schemas import BOTH_FEEDS, BUSINESS, DOWN, MONITORING, PROVISIONING, UP
from linewatch.sources.folders import Folder
from linewatch.sources.versioned import VersionedTable
from tests.comparison import assert_rows, ordered
from tests.samples import at, make_feeds, format_iso, make_outage_reports

HORIZON = 5 * DAY + HOUR


def make_versioned_tables(
    spark, base_dir: Path, reports=(), assignments=()
) -> list[VersionedTable]:
    feeds = make_feeds(spark, reports, assignments)
    tables = [
        VersionedTable(spark, f"{base_dir}/{f.name}", f.table_schema)
        for f in BOTH_FEEDS
    ]
    for table, feed in zip(tables, BOTH_FEEDS):
        table.replace(feeds.usable(feed))
    return tables


def to_timestamped_rows(rows: list[tuple]) -> list[tuple]:
    return ordered((at(time), *rest) for time, *rest in rows)


def read_rows_from_disk(table: VersionedTable) -> list[tuple]:
    arrow_tables = (
        pq.ParquetFile(file).read() for file in Path(table.path).rglob("*.parquet")
    )
    return ordered(
        row.values() for arrow_table in arrow_tables for row in arrow_table.to_pylist()
    )


def test_expire_retains_only_rows_needed_by_later_queries(spark, tmp_path):
    retained = [
        (2 * DAY, "open", DOWN),
        (4 * DAY, "open", "UNKNOWN"),
        (HORIZON, "fine", UP),
    ]
    retained += [(HORIZON + 1, "fine", UP)] * 2 + [(9 * DAY, "open", UP)]
    expired = make_outage_reports("open", 0, 2 * DAY) + [
        (3 * DAY, "open", DOWN),
        (9, "fine", DOWN),
        retained[0],
    ]
    retained_assignments = [
        (DAY, "open", "then", BUSINESS),
        (3 * DAY, "open", None, None),
    ]
    expired_assignments = [
        (0, "open", "first", BUSINESS),
        (2 * DAY + 1, "open", "between", BUSINESS),
    ]
    tables = make_versioned_tables(
        spark, tmp_path, retained + expired, retained_assignments + expired_assignments
    )
    recent_files = set(tmp_path.rglob("day=20188/*.parquet"))
    for cutoff in (DAY, HORIZON, HORIZON):
        expire(*tables, format_iso(at(cutoff)))
    assert [read_rows_from_disk(table) for table in tables] == [
        to_timestamped_rows(retained),
        to_timestamped_rows(retained_assignments),
    ]
    assert_rows(tables[0].read(), to_timestamped_rows(retained))
    assert recent_files and all(file.exists() for file in recent_files)


def test_erases_only_customers_without_current_or_later_assignments(spark, tmp_path):
    retained = [
        (0, "a", "returns", None),
        (DAY, "a", None, None),
        (9 * DAY, "b", "returns", None),
    ]
    retained += [(HORIZON, "c", "next", BUSINESS), (0, "d", "loyal", BUSINESS)]
    _, table = make_versioned_tables(
        spark, tmp_path, assignments=[*retained, (0, "c", "left", BUSINESS)]
    )
    for _ in range(2):
        erase_former_customers(table, format_iso(at(HORIZON)))
        assert read_rows_from_disk(table) == to_timestamped_rows(
            [*retained, (0, "c", ERASED, BUSINESS)]
        )


def test_failed_rewrite_preserves_data_and_prior_run_files_are_listed_not_deleted(
    spark, tmp_path
):
    rows = [(0, "s", "left", BUSINESS), (1, "s", None, None)]
    _, prior_run_table = make_versioned_tables(spark, tmp_path, assignments=rows)
    table = VersionedTable(spark, prior_run_table.path, PROVISIONING.table_schema)

    def simulate_crash(*_) -> None:
        raise OSError("a crash staged by the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(OSError):
        monkeypatch.setattr(Folder, "touch", simulate_crash)
        erase_former_customers(table, format_iso(at(HORIZON)))
    assert_rows(table.read(), to_timestamped_rows(rows))
    erase_former_customers(table, format_iso(at(HORIZON)))
    assert_rows(table.read().select("customer_id"), [(ERASED,), (None,)])
    assert_rows(spark.read.parquet(*table.superseded()), to_timestamped_rows(rows))


def test_normalizes_spellings_within_each_id_type(spark, tmp_path):
    canonical_ids = {
        "straße": "straße",
        "STRASSE": "straße",
        " b": "B",
        "B": "B",
        "B\t": "B\t",
    }
    canonical_ids |= {" ": " ", "  ": "  ", "": "", None: None}
    reports = [(index, raw_id, UP) for index, raw_id in enumerate(canonical_ids)]
    assignments = [(0, "straße", "b ", None), (1, "x", "b ", None), (2, "x", "b", "")]
    repairs_df = repair_spellings(
        make_feeds(spark, reports, assignments).events, str(tmp_path)
    )
    expected = [("service", "STRASSE", "straße", 1, 0), ("service", " b", "B", 1, 0)]
    assert_rows(repairs_df, [*expected, ("customer", "b", "b ", 0, 1)])

    repaired_dfs = {
        feed: spark.read.parquet(f"{tmp_path}/{feed.name}") for feed in BOTH_FEEDS
    }
    assert_rows(
        repaired_dfs[MONITORING],
        [(format_iso(at(t)), canonical_ids[raw_id], UP) for t, raw_id, _ in reports],
    )
    assert_rows(
        repaired_dfs[PROVISIONING],
        [
            (format_iso(at(t)), service, "b ", segment)
            for t, service, _, segment in assignments
        ],
    )
    assert_rows(misspelled_ids(repaired_dfs), [])


def test_disruption_requires_over_5_percent_of_customers_down_for_15_minutes(
    spark, tmp_path
):
    assignments = [(0, f"s{n}", f"c{n}", None) for n in range(20)] + [
        (0, "second", "c0", None)
    ]
    start = DAY - 400
    reports = make_outage_reports("s0", 10, start + 600) + make_outage_reports(
        "second", start, start + 700
    )
    reports += make_outage_reports(
        "s1", start + 0.5, start + 900.5
    ) + make_outage_reports("s2", start + 650)
    reports += make_outage_reports("s3", 2 * DAY, 2 * DAY + 899)
    result = report_disruptions(
        make_feeds(spark, reports, assignments, 3 * DAY), str(tmp_path)
    )
    assert_rows(result.disruptions, [(at(start), at(start + 900), 3, 3, 1850)])
    downtime_df = result.customers.select("customer_id", "down_seconds")
    assert_rows(downtime_df, [("c0", 700), ("c1", 900), ("c2", 250)])
