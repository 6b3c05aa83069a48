"""Test CSV ingestion and validation against a plain Python reference implementation."""

import csv
import os
import re
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linewatch.analytics.deliveries import check_headers
from linewatch.functions.instants import to_instant
from linewatch.jobs.strict_load import load_strictly
from linewatch.plans import feed_quality, ingestion
from linewatch.plans.defaults import STREAM_STOPS
from linewatch.plans.sql import get_reference_sql
from linewatch.schemas import BOTH_FEEDS, MONITORING, PROVISIONING, Feed
from linewatch.sources.csv_folders import read_files
from linewatch.sources.recorded import read_deliveries
from linewatch.streaming.ingest import FeedStore
from tests.comparison import assert_matches_sql, assert_rows
from tests.samples import at, write_tables

# Synthetic files, each with a different deliberate defect, as (expected header verdict, content).
T = "2025-04-01T00:00:00Z"
EXTRA_FIELDS = ",x" * 200_000
MONITORING_FILES = [
    ("ok", f"time,service_id,status\n{T},s1,DOWN\n{T},s2,DOWN"),
    ("ok", f"time,service_id,status\n{T},s1,DOWN\n{T},s2,DOWN"),
    (
        "ok",
        f'\ufeff"TIME","Service_Id","status"\r\n"{T}","a,b","DOWN"\r\n"{T}","",""\r\n',
    ),
    (
        "ok",
        f"\n  \ntime,service_id,status\n\n   \n{T}, s1 ,DOWN \ntime,service_id,status\n,,\n",
    ),
    (
        "ok",
        f'time,service_id,status\n{T}\n{T},s3\n{T},s3,UP,\n#x,s4,UP\n{T},"back\\",UP\n',
    ),
    (
        "ok",
        f"time,service_id,status\n{T},väst,{'error, ' * 400}\n2025-02-30T00:00:00Z,s5,UP\n",
    ),
    ("ok", "time,service_id,status"),
    ("empty", ""),
    ("empty", " \r\n\n"),
    ("reordered", f"time,status,service_id\n{T},DOWN,s6\n"),
    ("extra_columns", f"time,service_id,status,origin\n{T},s7,DOWN,probe\n"),
    ("no_header", f"{T},s8,DOWN\n{T},s9,DOWN\n"),
    ("unknown", f"time, service_id,status\n{T},s10,UP\n"),
    ("unknown", "time,time,status\n"),
    (
        "ok",
        f'time,service_id,status\n{T},wide,DOWN{EXTRA_FIELDS}\n{T},"wide,too",UP{EXTRA_FIELDS}\n',
    ),
]
PROVISIONING_FILES = [
    (
        "ok",
        f'time,service_id,customer_id,segment\n{T},s1,c1,BUSINESS\n{T},"a,b",c2,\n{T},s3,,\n',
    ),
    (
        "ok",
        f"time,service_id,customer_id,CUSTOMER_SEGMENT\n{T},s2,c1,business\n{T},s9,,BUSINESS",
    ),
    ("ok", "time,service_id,customer_id,segment\n2025-04-02T00:00:00Z,s2\n"),
    ("reordered", f"time,customer_id,service_id,segment\n{T},c3,s7,RESIDENTIAL\n"),
    ("unknown", "time,service_id,segment,customer_segment\n"),
    (
        "ok",
        f"time,service_id,customer_id,segment\n{T},wide,c4,BUSINESS{EXTRA_FIELDS}\n",
    ),
]
MALFORMED_FILES = {MONITORING: MONITORING_FILES, PROVISIONING: PROVISIONING_FILES}


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory) -> str:
    arrivals = [datetime(2025, 3, 24), datetime(2025, 3, 25)]
    tables = {
        f"{feed.name}_files": [
            (i, arrivals[i % 2], text) for i, (_, text) in enumerate(files)
        ]
        for feed, files in MALFORMED_FILES.items()
    }
    return write_tables(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.fixture(params=["medium_dir", "damaged_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_data_lines(data_dir: str, feed: Feed) -> list[tuple]:
    """Return (file, line number, text, fields) for all but the first non-blank line per file."""
    records = []
    for file in pq.read_table(f"{data_dir}/{feed.name}_files.parquet").to_pylist():
        numbered_lines = enumerate(re.split(r"\r?\n", file["content"]), start=1)
        lines = [(line_no, line) for line_no, line in numbered_lines if line.strip(" ")]
        records += [
            (file, line_no, line, next(csv.reader([line])))
            for line_no, line in lines[1:]
        ]
    return records


def map_fields_by_position(fields: list[str], feed: Feed) -> list[str | None]:
    return [value or None for value in (fields + [""] * 4)[: len(feed.fields)]]


def try_parse_timestamp(text: str | None) -> datetime | None:
    try:
        time = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return time.astimezone(timezone.utc) if time.tzinfo else None


def get_rejection_reason(fields: list[str], feed: Feed) -> str | None:
    if len(fields) != len(feed.fields):
        return "field_count"
    time, service, *values = fields
    if try_parse_timestamp(time) is None:
        return "bad_time"
    if not service:
        return "no_service"
    if feed == MONITORING:
        return None if values[0] in ("UP", "DOWN") else "bad_status"
    allowed_segments = ("BUSINESS", "RESIDENTIAL") if values[0] else ("",)
    return None if values[1] in allowed_segments else "bad_assignment"


@pytest.mark.parametrize(
    "feed, query",
    [
        (MONITORING, ingestion.ingest_monitoring_stream),
        (PROVISIONING, ingestion.ingest_provisioning_stream),
    ],
)
def test_ingest_parses_every_line_into_typed_row(spark, data_dir, feed, query):
    rows = [
        map_fields_by_position(fields, feed)
        for *_, fields in read_data_lines(data_dir, feed)
    ]
    result_df = query(spark, data_dir)
    assert result_df.columns == feed.columns
    assert_rows(result_df, [(try_parse_timestamp(time), *rest) for time, *rest in rows])


def test_restart_loads_only_new_files(spark, data_dir):
    expected = []
    for feed in BOTH_FEEDS:
        arrivals = [file["arrived_at"] for file, *_ in read_data_lines(data_dir, feed)]
        initial = sum(time <= to_instant(STREAM_STOPS[0]) for time in arrivals)
        total = len(arrivals)
        expected += [
            (feed.name, 1, initial, initial),
            (feed.name, 2, total - initial, total),
        ]
        expected.append((feed.name, 3, 0, total))
    assert_rows(ingestion.ingest_resume_after_stop(spark, data_dir), expected)


def test_downtime_from_files_matches_downtime_from_events(spark, data_dir, tmp_path):
    events = {
        f"{feed.name}_events": [
            (*map_fields_by_position(fields, feed), at(0))
            for *_, fields in read_data_lines(data_dir, feed)
        ]
        for feed in BOTH_FEEDS
    }
    result_df = ingestion.customers_in_downtime_from_files(spark, data_dir)
    assert not result_df.isEmpty()
    events_dir = write_tables(tmp_path, **events)
    assert_matches_sql(
        result_df, get_reference_sql("customers_in_downtime"), events_dir
    )


def test_invalid_lines_are_quarantined(spark, data_dir):
    expected = [
        (feed.name, file["file_id"], line_no, line, get_rejection_reason(fields, feed))
        for feed in BOTH_FEEDS
        for file, line_no, line, fields in read_data_lines(data_dir, feed)
        if get_rejection_reason(fields, feed)
    ]
    assert_rows(feed_quality.feed_line_quarantine(spark, data_dir), expected)


def test_strict_load_accepts_valid_lines(spark, damaged_dir, tmp_path):
    deliveries = {
        feed: read_deliveries(spark, damaged_dir, feed) for feed in BOTH_FEEDS
    }
    load_strictly(spark, deliveries, str(tmp_path))
    for feed in BOTH_FEEDS:
        lines = read_data_lines(damaged_dir, feed)
        valid_rows = [
            map_fields_by_position(fields, feed)
            for *_, fields in lines
            if not get_rejection_reason(fields, feed)
        ]
        expected = [(try_parse_timestamp(time), *rest) for time, *rest in valid_rows]
        assert_rows(spark.read.parquet(str(tmp_path / feed.name)), expected)


def test_header_validation(spark, damaged_dir):
    expected = []
    for feed, files in MALFORMED_FILES.items():
        ids = [file["file_id"] for file, *_ in read_data_lines(damaged_dir, feed)]
        expected += [
            (feed.name, i, verdict, ids.count(i))
            for i, (verdict, _) in enumerate(files)
        ]
    assert_rows(feed_quality.feed_header_check(spark, damaged_dir), expected)


def test_misparsed_rows_are_corrected(spark, damaged_dir):
    expected = [
        ("monitoring", 9, 2, "reordered", at(0), "s6", "DOWN", None, None),
        ("monitoring", 11, 1, "no_header", at(0), "s8", "DOWN", None, None),
        ("provisioning", 3, 2, "reordered", at(0), "s7", None, "c3", "RESIDENTIAL"),
    ]
    assert_rows(feed_quality.misread_rows(spark, damaged_dir), expected)


def test_resent_files(spark, data_dir):
    result_df = feed_quality.resent_files(spark, data_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_reference_sql("resent_files"), data_dir)


def make_inbox(input_dir: Path, *contents: str) -> str:
    input_dir.mkdir()
    for i, content in enumerate(contents):
        (input_dir / f"{i}.csv").write_text(content, encoding="utf-8")
    return str(input_dir)


def test_validates_headers_in_directory(spark, tmp_path):
    input_dir = make_inbox(
        tmp_path / "in", "time,status,service_id\nx\n", "time,service_id,status\n"
    )
    result_df = check_headers(read_files(spark, input_dir), MONITORING).drop("file_id")
    assert_rows(result_df, [("reordered", 1), ("ok", 0)])


def test_empty_directory_produces_empty_table(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    store.catch_up({MONITORING: make_inbox(tmp_path / "in")})
    assert_rows(store.read(MONITORING), [])


def test_loads_new_file_with_old_modification_time(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    input_dirs = {MONITORING: make_inbox(tmp_path / "in", f"header\n{T},first,UP\n")}
    store.catch_up(input_dirs)
    restored_file = tmp_path / "in" / "restored.csv"
    restored_file.write_text(f"header\n{T},restored,UP\n")
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(restored_file, (old_mtime, old_mtime))
    store.catch_up(input_dirs)
    assert_rows(
        store.read(MONITORING).select("service_id"), [("first",), ("restored",)]
    )


def test_loads_backlog_in_multiple_batches(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    input_dir = make_inbox(
        tmp_path / "in", *(f"header\n{T},s{n},UP\n" for n in range(3))
    )
    store.catch_up({MONITORING: input_dir}, {"maxFilesPerTrigger": "2"})
    assert_rows(
        store.read(MONITORING).select("service_id"), [("s0",), ("s1",), ("s2",)]
    )


def test_ingest_tolerates_malformed_quotes_and_oversized_lines(spark, tmp_path):
    wide_line = f"{T},wide,UP{EXTRA_FIELDS}"
    lines = [
        f"header{EXTRA_FIELDS}",
        f'{T},"open,UP',
        f'{T},a"b,"UP"x',
        wide_line,
        f"{T},s,UP",
    ]
    store = FeedStore(spark, str(tmp_path / "store"))
    store.catch_up({MONITORING: make_inbox(tmp_path / "in", "\n".join(lines))})
    assert_rows(store.read(MONITORING).select("time"), [(at(0),)] * 4)


def test_tab_only_line_is_treated_as_blank(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    store.catch_up(
        {MONITORING: make_inbox(tmp_path / "in", f"\t\nheader\n\t \n{T},\t,UP\n")}
    )
    assert_rows(store.read(MONITORING).drop("arrived_at"), [(at(0), "\t", "UP")])


@pytest.mark.parametrize(
    "options, content",
    [
        ({"mode": "FAILFAST"}, f"time,service_id,status\n{T},s\n"),
        ({"enforceSchema": "false"}, f"time,status,service_id\n{T},UP,s\n"),
    ],
)
def test_strict_options_reject_malformed_files(spark, tmp_path, options, content):
    store = FeedStore(spark, str(tmp_path / "store"))
    with pytest.raises(StreamingQueryException):
        store.catch_up({MONITORING: make_inbox(tmp_path / "in", content)}, options)
    assert not spark.streams.active
