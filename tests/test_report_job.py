"""End-to-end tests for the downtime report job, from input folders to output tables."""

import pytest
from pyspark.errors import AnalysisException

from linewatch.jobs.report import run_report
from tests.comparison import assert_rows
from tests.samples import at, format_iso

QUERY_TIME = format_iso(at(100))


def test_writes_tables_and_cleans_up_temporary_data(spark, folders, shared, tmp_path):
    report = run_report(spark, *folders, QUERY_TIME, output_dir=str(tmp_path / "out"))
    expected = {
        "customers_in_downtime": ("acme", "s1", "BUSINESS"),
        "business_downtimes": ("s1", at(10), at(100), 90, "acme", "BUSINESS"),
        "summary": (2, 1, 1, 1, 90.0, 90),
    }
    for name, row in expected.items():
        assert_rows(spark.read.parquet(f"{report.path}/{name}"), [row])
    assert not list(shared.iterdir())


def test_failure_cleans_up_temporary_data_and_streams(spark, folders, shared, tmp_path):
    missing_dir = f"{tmp_path}/absent"
    with pytest.raises(AnalysisException):
        run_report(
            spark, folders[0], missing_dir, QUERY_TIME, output_dir=f"{tmp_path}/out"
        )
    assert not list(shared.iterdir())
    assert not spark.streams.active
    assert (tmp_path / "monitoring" / "first.csv").exists()


def test_persistent_store_ingests_each_file_once(spark, folders, tmp_path):
    dirs = {"output_dir": str(tmp_path / "out"), "store_dir": str(tmp_path / "store")}
    first = run_report(spark, *folders, QUERY_TIME, **dirs)
    (tmp_path / "monitoring" / "second.csv").write_text(
        f"header\n{format_iso(at(40))},s1,UP\n"
    )
    second = run_report(spark, *folders, QUERY_TIME, **dirs)
    assert_rows(second.summary, [(3, 1, 0, 1, 30.0, 30)])
    assert_rows(first.summary, [(2, 1, 1, 1, 90.0, 90)])


def test_rejects_invalid_arguments_before_processing(spark, folders, shared):
    for arguments in (
        [*folders, "yesterday"],
        [*folders, None],
        ["", folders[1], QUERY_TIME],
    ):
        with pytest.raises(ValueError):
            run_report(spark, *arguments)
    assert not shared.exists()
