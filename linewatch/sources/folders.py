"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import re
import time

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and authority resolved by Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not `file`."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the names of direct children. The list is empty if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        # Fetch all paths as one string to avoid a JVM round trip per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def size(self) -> int:
        """Return the recursive size in bytes, or 0 if the directory is missing."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def date_by_name(self) -> None:
        """Set file modification times 1 ms apart, ordered by the numbers in the file names."""
        names = sorted(
            self.names(), key=lambda name: [*map(int, re.findall(r"\d+", name))]
        )
        for mtime_ms, name in enumerate(names, start=time.time_ns() // 1_000_000):
            self._files.setTimes(self._path.suffix(f"/{name}"), mtime_ms, -1)

    def touch(self, name: str) -> None:
        """Create an empty file in the directory. Fails if the file already exists."""
        self._files.create(self._path.suffix(f"/{name}"), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child file or directory. Fails if the destination already exists."""
        src, dst = (self._path.suffix(f"/{entry}") for entry in (name, new_name))
        if self._files.exists(dst) or not self._files.rename(src, dst):
            raise OSError(f"could not rename {src} to {new_name}")


class OwnedFolder(Folder):
    """A directory created by the current run. A run may only delete directories it owns."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_inside(self, name: str) -> None:
        """Delete a child file or directory written by the current run."""
        self._files.delete(self._path.suffix(f"/{name}"), True)

    def keep(self) -> None:
        """Cancel delete-on-exit so the directory persists after the application ends."""
        self._files.cancelDeleteOnExit(self._path)
