"""Tests for landing and ingesting many small synthetic files, where per-file overhead dominates."""

import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from linewatch.schemas import MONITORING, PROVISIONING
from linewatch.session import settings
from linewatch.sources.csv_folders import land_files
from linewatch.streaming.ingest import FeedStore

FILE_COUNT = 600
CONTENT = "time,service_id,status\n2025-04-01T00:00:00Z,s1,DOWN"
SCHEMA = "file_id bigint, content string"


def read_landed_files(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in folder.glob("[!._]*")}


def test_landing_does_not_spawn_process_per_file(spark, tmp_path):
    deliveries = (
        spark.range(FILE_COUNT).toDF("file_id").withColumn("content", lit(CONTENT))
    )
    # Hadoop monitors each subprocess from a new thread, so sequential thread IDs bound the count.
    start_thread_id = spark._jvm.Thread().getId()
    land_files(deliveries, str(tmp_path))
    assert spark._jvm.Thread().getId() - start_thread_id < FILE_COUNT / 2
    assert len(read_landed_files(tmp_path)) == FILE_COUNT


@pytest.mark.parametrize("scheme", ["", "file:", "viewfs:"])
def test_each_delivery_is_written_unchanged_to_separate_file(spark, tmp_path, scheme):
    root = f"{scheme}{tmp_path}"
    if scheme == "viewfs:":
        mount_table = f"t{uuid.uuid4().hex}"
        link_conf_key = f"fs.viewfs.mounttable.{mount_table}.link./store"
        spark._jsc.hadoopConfiguration().set(link_conf_key, tmp_path.as_uri())
        root = f"viewfs://{mount_table}/store"
    rows = [(1, CONTENT), (1, CONTENT), (1, "\ufeffväst\r\n \n"), (None, ""), (2, None)]
    for _ in range(2):
        land_files(spark.createDataFrame(rows, SCHEMA), f"{root}/in box%20")
    expected = [f"{content or ''}\n".encode() for _, content in rows] * 2
    assert sorted(read_landed_files(tmp_path / "in box%20").values()) == sorted(
        expected
    )


def test_landing_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(uuid, "uuid4", lambda: uuid.UUID(int=7))
    rows = [(number % 5, f"file {number}") for number in range(40)]
    land_files(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    initial_files = read_landed_files(tmp_path)
    land_files(spark.createDataFrame(rows[::-1], SCHEMA), str(tmp_path))
    assert len(initial_files) == len(rows)
    assert read_landed_files(tmp_path) == initial_files


def test_small_files_are_coalesced_into_few_parquet_files(spark, tmp_path):
    (input_dir := tmp_path / "in").mkdir()
    for number in range(FILE_COUNT):
        (input_dir / f"{number}.csv").write_text(CONTENT)
    store = FeedStore(spark, str(tmp_path / "store"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        store.catch_up({MONITORING: str(input_dir)}, keep_sample=False)
    assert store.read(MONITORING).count() == FILE_COUNT
    assert len(store.read(MONITORING).inputFiles()) <= FILE_COUNT / 100


def test_feed_startup_failure_leaves_no_active_streams(spark, folders, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    with pytest.raises(AnalysisException):
        store.catch_up(
            {MONITORING: str(tmp_path / "missing"), PROVISIONING: folders[1]}
        )
    assert not spark.streams.active
