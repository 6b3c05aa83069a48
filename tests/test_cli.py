"""End-to-end tests of CLI argument handling, console output and written files."""

import re
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linewatch import cli
from linewatch.cli import main
from linewatch.plans.catalogue import QUERIES
from linewatch.session import settings
from linewatch.streaming.catalogue import LIVE_JOBS
from tests.comparison import assert_rows
from tests.samples import at, format_iso

QUERY_TIME = format_iso(at(100))


@pytest.fixture(autouse=True)
def own_time_zone(spark) -> Iterator[None]:
    """Restore the session time zone after each test, since the commands set it to UTC."""
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield


def test_report(folders, capsys):
    main(["report", *folders, QUERY_TIME])
    stdout = capsys.readouterr().out
    assert "mean_duration_seconds | 90.0" in stdout
    assert "acme" in stdout


def test_queries_and_live_jobs_run_on_an_ingested_store(
    spark, folders, tmp_path, capsys
):
    store = f"{tmp_path}/store"
    output = f"{tmp_path}/output"
    main(["ingest", *folders, store])
    main(
        [
            "query",
            "downtime_periods",
            store,
            "--as-of",
            QUERY_TIME,
            "--output-dir",
            output,
        ]
    )
    assert_rows(spark.read.parquet(output), [("s1", at(10), at(100), 90)])
    main(["live", "downtime_list", store, f"{tmp_path}/job"])
    assert "acme" in capsys.readouterr().out


def test_notices_are_emitted_without_new_provisioning_data(folders, tmp_path, capsys):
    ingest_args = ["ingest", *folders, f"{tmp_path}/store"]
    live_args = ["live", "downtime_notices", f"{tmp_path}/store", f"{tmp_path}/job"]
    main(ingest_args)
    main(live_args)
    assert "|down" in capsys.readouterr().out
    (tmp_path / "monitoring" / "second.csv").write_text(
        f"header\n{format_iso(at(40))},s1,UP\n"
    )
    main(ingest_args)
    main([*live_args, "--settle"])
    assert "|cleared" in capsys.readouterr().out


def test_periodic_ingest_polls_for_new_files(spark, folders, tmp_path, monkeypatch):
    new_file = tmp_path / "monitoring" / "second.csv"

    def fake_sleep(seconds: float) -> None:
        assert 0 < seconds < 300
        if new_file.exists():
            raise KeyboardInterrupt
        new_file.write_text("header\nx\n")

    monkeypatch.setattr(cli, "sleep", fake_sleep)
    with pytest.raises(KeyboardInterrupt):
        main(["ingest", *folders, f"{tmp_path}/store", "--every", "5 minutes"])
    assert spark.read.parquet(f"{tmp_path}/store/monitoring").count() == 3


def test_csv_options_are_passed_to_ingest(folders, tmp_path):
    with pytest.raises(StreamingQueryException):
        main(
            [
                "ingest",
                *folders,
                f"{tmp_path}/store",
                "--csv-option",
                "mode",
                "FAILFAST",
            ]
        )


def test_check(spark, folders, tmp_path, capsys):
    (tmp_path / "monitoring" / "swapped.csv").write_text("time,status,service_id\n")
    main(["check", *folders, f"{tmp_path}/checked"])
    stdout = capsys.readouterr().out
    assert "swapped.csv" in stdout and "reordered" in stdout
    quarantine_df = spark.read.parquet(f"{tmp_path}/checked/quarantine").drop("file_id")
    assert_rows(quarantine_df, [("monitoring", 3, "broken", "field_count")])


def test_list(capsys):
    main(["list"])
    assert {*QUERIES, *LIVE_JOBS} <= set(capsys.readouterr().out.split())


def test_docs_list_all_queries_and_live_jobs():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert re.findall(r"^- `(\w+)`", guide, re.MULTILINE) == [*QUERIES, *LIVE_JOBS]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["report", "in", "in"],
        ["report", "in", "in", "2025-02-30T00:00:00Z"],
        ["ingest", "in", "in", "store", "--every", "now and then"],
        ["query", "no_such_query", "data"],
        ["query", "event_conflicts", "data", "--as-of", QUERY_TIME],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
