"""Tests for batch logs, change tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count, expr

from linewatch.sources.batch_log import BatchLog, sole_writer
from linewatch.sources.change_table import ChangeTable, everything, filter_by_keys
from linewatch.sources.folders import Folder, OwnedFolder
from linewatch.sources.scratch import (
    SHARED_FOLDER_CONF,
    materialize,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)
from tests.comparison import assert_rows
from tests.samples import make_dataframe


def make_number_rows(*values: int) -> list[tuple[int]]:
    return [(value,) for value in values]


def test_batch_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.append(0, spark.range(2))
    log.append(0, spark.range(5))
    assert_rows(log.batch(0), make_number_rows(0, 1))
    log.append(7, spark.range(10, 11))
    assert_rows(log.read(), make_number_rows(0, 1, 10))
    assert_rows(log.read(before=7), make_number_rows(0, 1))
    with pytest.raises(ValueError, match="must rise"):
        log.append(3, spark.range(1))


def test_uncommitted_files_are_not_read(spark, tmp_path, monkeypatch):
    def fail_commit(folder, name):
        raise OSError("lost the connection")

    log = BatchLog(spark, str(tmp_path), "id bigint")
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Folder, "touch", fail_commit)
        log.append(0, spark.range(3))
    assert_rows(log.read(), [])
    log.append(0, spark.range(3))
    assert_rows(log.read(), make_number_rows(0, 1, 2))


def test_small_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchLog, "MERGE_FACTOR", 2)
    table = ChangeTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(5):
        batch_df = spark.range(batch_id, batch_id + 1)
        table.replace(batch_id, lambda df: df.where("id % 2 = 1"), batch_df)
    assert_rows(table.read(), make_number_rows(0, 2, 4))
    assert_rows(table.read(before=2), make_number_rows(0, 1))
    assert_rows(table.read(before=3), make_number_rows(0, 2))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_commit_marker_listing_is_small_and_cached(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchLog, "MERGE_FACTOR", 2)
    log = BatchLog(spark, str(tmp_path), "id bigint")
    listings = []
    list_names = Folder.names
    for batch_id in range(10):
        log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert log.has(3)
    assert_rows(log.batch(3), make_number_rows(3))

    def record_listing(folder: Folder) -> list[str]:
        listings.append(list_names(folder))
        return listings[-1]

    monkeypatch.setattr(Folder, "names", record_listing)
    with sole_writer():
        log.append(10, log.read(before=10).agg(count("*").alias("id")))
        assert_rows(log.read(), make_number_rows(*range(11)))
    assert [len(listing) for listing in listings] == [3]


def test_change_table_stores_only_changed_rows(spark, tmp_path):
    schema = "key string, value bigint"
    table = ChangeTable(spark, str(tmp_path), schema)
    table.replace(
        0, everything, make_dataframe(spark, schema, [("a", 1), ("b", None), ("c", 3)])
    )
    table.replace(1, everything, make_dataframe(spark, schema, [("a", 2), ("b", None)]))
    assert_rows(table.changes(1), [("a", 1, -1), ("a", 2, 1), ("c", 3, -1)])
    assert_rows(table.read(), [("a", 2), ("b", None)])


def test_replace_by_key_preserves_other_rows(spark, tmp_path):
    schema = "key string, value bigint"
    table = ChangeTable(spark, str(tmp_path), schema)
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 2)], [("a", 3)], [("a", 4), ("c", 5)]]
    ):
        batch_df = make_dataframe(spark, schema, rows)
        table.replace(batch_id, filter_by_keys(batch_df, "key"), batch_df)
    assert_rows(table.read(), [("a", 4), ("b", 2), ("c", 5)])
    assert_rows(table.read(filter_by_keys(batch_df, "key"), before=2), [("a", 3)])


def test_scratch_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    outer = create_scratch_folder(spark)
    with pytest.raises(KeyError), scratch_scope():
        inner = create_scratch_folder(spark)
        raise KeyError
    assert inner.startswith(spark.conf.get(SHARED_FOLDER_CONF))
    assert Folder(spark, outer).exists()
    assert not Folder(spark, inner).exists()


def test_cluster_requires_shared_folder_conf():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONF):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_materialized_rows_are_computed_once(spark):
    table = materialize(spark.range(5).select(expr("uuid()").alias("token")))
    assert materialize(table) is table
    assert table.union(table).distinct().count() == 5
