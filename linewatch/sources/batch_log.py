"""An append-only Parquet table with exactly-once writes per batch ID.

`foreachBatch` and load jobs retry a batch after a failure, so their writes must be atomic and
idempotent, which a plain append is not. Each attempt writes to its own folder under `data/` and
is committed only once an empty marker file of the same name exists under `commits/`. No data is
overwritten, renamed or deleted, so this is also safe on object stores. Only one writer may be
active at a time. Markers of compacted folders are moved to `merged/`, which only needs to be
listed for historical lookups.

A table with `dated_by` partitions each folder by the day of that timestamp column. Readers can
then prune partitions and scan only the days they need, regardless of the length of the history.
"""

import sys
import uuid
from collections.abc import Callable, Container, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from linewatch.functions.instants import DAY
from linewatch.sources.folders import Folder
from linewatch.sources.parquet import (
    list_day_partitions,
    read_folders,
    write_by_day,
    write_table,
)

Transform = Callable[[DataFrame], DataFrame]
Days = Container[int]

ALL_DAYS = range(-sys.maxsize, sys.maxsize)


class _Commit(NamedTuple):
    """A data folder containing batches `first` through `last`, compacted `level` times."""

    first: int
    last: int
    level: int
    name: str


_commit_cache: ContextVar[dict[str, list[_Commit]] | None] = ContextVar(
    "listings", default=None
)


@contextmanager
def sole_writer() -> Iterator[None]:
    """Cache commit listings within the context. Assumes no other writer modifies the tables."""
    token = _commit_cache.set(_get_commit_cache())
    try:
        yield
    finally:
        _commit_cache.reset(token)


def days_between(first_micros: int | None, last_micros: int | None) -> Days:
    """Return the inclusive range of epoch days between two timestamps; None means unbounded."""
    day_micros = DAY * 1_000_000
    start = ALL_DAYS.start if first_micros is None else first_micros // day_micros
    return range(
        start, ALL_DAYS.stop if last_micros is None else last_micros // day_micros + 1
    )


class BatchLog:
    """An append-only table at `path`. `condense` can reduce the rows during compaction.

    A table with a `service_id` can set `dated_by` to a timestamp column to partition by day.
    """

    # Whenever this many folders of the same level accumulate, they are compacted into one, so the
    # number of folders that a reader opens grows logarithmically with the number of batches.
    MERGE_FACTOR = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        condense: Transform = lambda df: df,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._condense = condense
        self._dated_by = dated_by
        self._markers = Folder(spark, f"{path}/commits")
        self._merged_markers = Folder(spark, f"{path}/merged")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._commits_of(batch_id))

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the highest committed batch ID (below `before`, if given), or None."""
        return max((commit.last for commit in self._cover(before)), default=None)

    @sole_writer()
    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it has already been committed."""
        if self.has(batch_id):
            return
        last_id = self.last_batch()
        if batch_id < 0 or (last_id is not None and batch_id < last_id):
            raise ValueError(
                f"batch numbers must rise from 0, but got {batch_id} after {last_id}"
            )
        self._retire_markers()
        self._merge_small_folders()
        self._write(batch_id, batch_id, 0, df)

    def batch(self, batch_id: int | None) -> DataFrame:
        """Read a single batch. The result is empty if the batch has not been committed."""
        return self._read(self._commits_of(batch_id))

    def read(self, before: int | None = None, days: Days = ALL_DAYS) -> DataFrame:
        """Read all batches, or those below `before`, pruned to `days` plus rows with no date."""
        return self._read(self._cover(before), days)

    def is_one_folder(self) -> bool:
        """Return whether the table is a single folder, from one write or after compaction."""
        return len(self._cover()) == 1

    def _commits(self, since_batch_id: int | None = None) -> list[_Commit]:
        """List the active commits, plus archived ones if `since_batch_id` has been compacted."""
        active = _list_commits(self._markers)
        last_compacted_id = max(
            (commit.last for commit in active if commit.level), default=-1
        )
        if since_batch_id is None or since_batch_id > last_compacted_id:
            return active
        return list({*active, *_list_commits(self._merged_markers)})

    def _commits_of(self, batch_id: int | None) -> list[_Commit]:
        return [c for c in self._commits(batch_id) if c.first == c.last == batch_id]

    def _cover(self, before: int | None = None) -> list[_Commit]:
        """Return the minimal set of commits that covers each batch exactly once."""
        selected = []
        for commit in sorted(self._commits(before), key=lambda c: (c.first, -c.last)):
            in_range = before is None or commit.last < before
            if in_range and (not selected or commit.first > selected[-1].last):
                selected.append(commit)
        return selected

    def _read(self, commits: list[_Commit], days: Days = ALL_DAYS) -> DataFrame:
        folders = [f"{self.path}/data/{commit.name}" for commit in commits]
        if self._dated_by and days is not ALL_DAYS:
            folders = [
                f"{folder}/{partition}"
                for folder in folders
                for day, partition in list_day_partitions(self.spark, folder).items()
                if day is None or day in days
            ]
        return read_folders(self.spark, self.schema, folders)

    def _write(self, first: int, last: int, level: int, df: DataFrame) -> None:
        name = f"{first:08d}-{last:08d}-{level}-{uuid.uuid4().hex}"
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        if self._dated_by:
            write_by_day(typed_df, f"{self.path}/data/{name}", self._dated_by)
        else:
            write_table(typed_df, f"{self.path}/data/{name}")
        self._markers.touch(name)
        _get_commit_cache().get(self._markers.path, []).append(
            _Commit(first, last, level, name)
        )

    def _retire_markers(self) -> None:
        """Archive markers one batch after compaction, so readers never miss both old and new."""
        for commit in set(self._commits()) - set(self._cover()):
            self._merged_markers.create()
            Folder(self.spark, self.path).rename(
                f"commits/{commit.name}", f"merged/{commit.name}"
            )
            self._commits().remove(commit)
            _get_commit_cache().pop(self._merged_markers.path, None)

    def _merge_small_folders(self) -> None:
        while len(commits := self._cover()[-self.MERGE_FACTOR :]) == self.MERGE_FACTOR:
            head, tail = commits[0], commits[-1]
            if head.level != tail.level:
                return
            self._write(
                head.first,
                tail.last,
                head.level + 1,
                self._condense(self._read(commits)),
            )


def _list_commits(marker_dir: Folder) -> list[_Commit]:
    cache = _get_commit_cache()
    if marker_dir.path not in cache:
        names = marker_dir.names()
        cache[marker_dir.path] = [
            _Commit(*map(int, name.split("-")[:3]), name) for name in names
        ]
    return cache[marker_dir.path]


def _get_commit_cache() -> dict[str, list[_Commit]]:
    """Return the enclosing `sole_writer` context's commit cache, or an empty dict outside one."""
    cache = _commit_cache.get()
    return {} if cache is None else cache
