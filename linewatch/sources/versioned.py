"""A versioned event table whose history can be rewritten to physically delete rows."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linewatch.sources.batch_log import ALL_DAYS
from linewatch.sources.folders import Folder, OwnedFolder
from linewatch.sources.parquet import list_day_partitions, read_folders, write_by_day

_COMPLETE_MARKER = "_complete"


class VersionedTable:
    """A table with `service_id` and `time` columns, partitioned by version and day.

    Each version overwrites all partitions through a given day and becomes visible once its commit
    marker is written. Until then readers see the previous snapshot, so an interrupted rewrite
    loses no data. Concurrent writers are not supported.

    Partitions written by this instance are deleted as soon as they are superseded. The library
    never deletes partitions from earlier runs; `superseded` lists them for external cleanup.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._own_versions: dict[str, OwnedFolder] = {}

    def read(self, through_day: int = ALL_DAYS.stop) -> DataFrame:
        """Read rows up to and including the epoch day `through_day` (default: all rows)."""
        active_paths = [
            f"{version_path}/{partition}"
            for version_path, partition, day, is_active in self._days()
            if is_active and day <= through_day
        ]
        return read_folders(self.spark, self._schema, active_paths)

    def replace(self, df: DataFrame, through_day: int = ALL_DAYS.stop) -> None:
        """Overwrite all partitions up to and including `through_day` with `df`."""
        version_id = (
            max((existing_id for existing_id, *_ in self._versions()), default=-1) + 1
        )
        version_dir = OwnedFolder(
            self.spark, f"{self.path}/{version_id}_{through_day}_{uuid.uuid4().hex}"
        )
        write_by_day(df.select(self._schema.names), f"{version_dir.path}/rows", "time")
        version_dir.keep()
        version_dir.touch(_COMPLETE_MARKER)
        self._own_versions[version_dir.path] = version_dir
        for path, partition, _, is_active in self._days():
            if not is_active and path in self._own_versions:
                self._own_versions[path].remove_inside(partition)

    def superseded(self) -> list[str]:
        """List the paths of superseded partitions that are still in storage."""
        return [
            f"{path}/{partition}"
            for path, partition, _, is_active in self._days()
            if not is_active
        ]

    def _versions(self) -> Iterator[tuple[int, int, str]]:
        """Yield (version ID, last overwritten day, path) for each committed version."""
        for name in Folder(self.spark, self.path).names():
            version_id, through_day, _ = name.split("_")
            if _COMPLETE_MARKER in Folder(self.spark, f"{self.path}/{name}").names():
                yield int(version_id), int(through_day), f"{self.path}/{name}"

    def _days(self) -> Iterator[tuple[str, str, int, bool]]:
        """Yield (version path, relative path, epoch day, is active) for each stored partition."""
        replaced_through = ALL_DAYS.start
        for _, through_day, version_path in sorted(self._versions(), reverse=True):
            for day, partition in list_day_partitions(
                self.spark, f"{version_path}/rows"
            ).items():
                yield version_path, f"rows/{partition}", day, day > replaced_through
            replaced_through = max(replaced_through, through_day)
