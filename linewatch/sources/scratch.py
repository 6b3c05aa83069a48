"""Scratch space on the cluster's shared storage, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from linewatch.concurrency import run_concurrently
from linewatch.sources.folders import OwnedFolder
from linewatch.sources.parquet import write_table

SHARED_FOLDER_CONF = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_tables: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` or application ends."""
    return _create_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the `with` block on exit, even after an error."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return a DataFrame backed by that table.

    Use this to reuse a result or truncate lineage. Unlike a cache, the table survives executor
    loss and gives the optimizer accurate size statistics for join planning. A DataFrame already
    materialized by this function is returned unchanged.
    """
    return (
        rows
        if rows in _tables
        else _write_scratch_table(rows, _create_folder(rows.sparkSession))
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_only(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate scratch data."""
    folder = _create_folder(spark)
    with scratch_scope():
        return _write_scratch_table(build(), folder)


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that the caller materialized. They must not be read afterwards."""
    for df in dfs:
        _tables.pop(df).remove()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _write_scratch_table(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    materialized_df = write_table(rows, f"{folder.path}/rows")
    _tables[materialized_df] = folder
    return materialized_df


def _create_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(spark, f"{shared_folder(spark)}/linewatch-{uuid.uuid4().hex}")
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder
