"""Tests for scoped Spark configuration and concurrent actions."""

from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import timestamp_seconds

from linewatch.concurrency import run_concurrently
from linewatch.session import TUNING_CONF, settings, tuned_conf
from linewatch.sources.folders import Folder
from linewatch.sources.parquet import write_table
from linewatch.sources.scratch import create_scratch_folder, scratch_scope

NAME = "spark.linewatch.testSetting"


def test_overlapping_contexts_do_not_leak_conf(spark):
    first = settings(spark, {NAME: "a"})
    second = settings(spark, {NAME: "b"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(NAME) == "b"
    assert spark.conf.get(NAME, None) is None


def test_session_conf_takes_precedence_over_tuning(spark):
    with settings(spark, {NAME: "chosen"}), tuned_conf(spark, {NAME: "suggested"}):
        assert spark.conf.get(NAME) == "chosen"


def test_tables_have_timestamp_statistics_in_untuned_session(spark, tmp_path):
    untuned_session = spark.newSession()
    for name in TUNING_CONF:
        untuned_session.conf.unset(name)
    df = untuned_session.range(3, numPartitions=1).select(
        timestamp_seconds("id").alias("time")
    )
    write_table(df, f"{tmp_path}/table")
    (file,) = tmp_path.glob("table/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.max_raw == 2_000_000
    assert not any(untuned_session.conf.get(name, None) for name in TUNING_CONF)


def test_actions_run_concurrently_in_callers_scratch_scope(spark):
    both_started = Barrier(2, timeout=30)

    def make_folder() -> str:
        both_started.wait()
        return create_scratch_folder(spark)

    with scratch_scope():
        created = [
            Folder(spark, path)
            for path in run_concurrently(spark, make_folder, make_folder)
        ]
        assert [folder.exists() for folder in created] == [True, True]
    assert not any(folder.exists() for folder in created)


def test_exception_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
