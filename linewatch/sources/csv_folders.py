"""Readers and writers for the feeds' CSV landing folders."""

import uuid
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get

from linewatch.functions.text import split_leading_fields
from linewatch.schemas import Feed
from linewatch.session import tuned_conf
from linewatch.sources.folders import Folder

# The feeds' CSV dialect: a header line, quotes escaped by doubling, whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Read each line as a single column: the separator never occurs in a line and quoting is disabled.
# Without `maxColumns`, the parser would allocate space for 20,480 columns for every file.
_WHOLE_LINE_OPTIONS = {"sep": "\r", "quote": "", "maxColumns": "1"}

_SOURCE_DEFAULTS = {
    **CSV_DIALECT,
    # By default, Spark silently skips new files that are over a week older than the latest file.
    "maxFileAge": "36500d",
    # Split a large backlog into several micro-batches so that a failure does not lose all progress.
    "maxFilesPerTrigger": "50000",
    # The parser allocates this buffer for every file.
    "inputBufferSize": "65536",
}

# Lowercase names of the options that control file selection and do not affect parsing.
_FILE_OPTIONS = {
    "filenameonly",
    "ignorecorruptfiles",
    "ignoremissingfiles",
    "latestfirst",
    "maxfileage",
    "maxfilespertrigger",
    "pathglobfilter",
    "recursivefilelookup",
}

_FILES_PER_TASK = 1000
# A file with multiline values is not splittable, so a single task has to read it.
_ROWS_PER_EXPORTED_FILE = 2_000_000


def stream_csv(
    spark: SparkSession,
    feed: Feed,
    folder: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a feed's folder as string columns, with the file modification time as `arrived_at`.

    Each file's first line is skipped and fields are mapped by position, so both variants of the
    provisioning header load. Missing fields are null and any number of extra fields is ignored.
    Lines containing only spaces and control characters, such as tabs, are treated as blank.

    `options` are passed to Spark's CSV source: `maxFilesPerTrigger` limits the batch size,
    `mode="FAILFAST"` rejects lines with the wrong field count, and `enforceSchema="false"` rejects
    mismatched headers. If any parsing option is given, Spark's parser splits the lines and rejects
    those with more than `maxColumns` fields.
    """
    options = options or {}
    reader = spark.readStream.options(**_SOURCE_DEFAULTS).options(**options)
    arrived_at = col("_metadata.file_modification_time").alias("arrived_at")
    if not _FILE_OPTIONS.issuperset(map(str.lower, options)):
        return (
            reader.schema(feed.wire_schema).csv(folder).select(*feed.fields, arrived_at)
        )
    # Name the column after the expected header, since Spark logs a warning for every mismatch.
    line_col = f"`{','.join(feed.columns)}`"
    lines = (
        reader.options(**_WHOLE_LINE_OPTIONS).schema(f"{line_col} string").csv(folder)
    )
    parsed_df = lines.select(
        split_leading_fields(col(line_col), len(feed.fields)).alias("fields"),
        arrived_at,
    )
    field_cols = (
        get("fields", index).alias(name) for index, name in enumerate(feed.fields)
    )
    return parsed_df.select(*field_cols, "arrived_at")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one row: `file_id` (the path), `arrived_at` and `content`."""
    return spark.read.text(folder, wholetext=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").alias("content"),
    )


def land_files(deliveries: DataFrame, folder: str) -> None:
    """Write each row's `content` to a separate file in the folder, with a trailing newline."""
    # Cost scales with file count rather than size, so even a small table is worth repartitioning.
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, deliveries.count() // _FILES_PER_TASK)
    contents = deliveries.repartition(num_partitions, "file_id").select("content")
    target = Folder(deliveries.sparkSession, folder)
    if mounted_path := target.mounted_path():
        target.create()
        _write_to_mounted_folder(contents, mounted_path)
    else:
        contents.write.mode("append").options(maxRecordsPerFile=1).text(folder)


def export_csv(events: DataFrame, feed: Feed, folder: str) -> None:
    """Append raw events to the folder as CSV files, leaving all values unchanged."""
    writer = events.select(*feed.fields).write.mode("append")
    with tuned_conf(events.sparkSession):
        writer.options(maxRecordsPerFile=_ROWS_PER_EXPORTED_FILE, **CSV_DIALECT).csv(
            folder
        )


def _write_to_mounted_folder(contents: DataFrame, folder: str) -> None:
    """Write one file per row directly to a folder that is mounted on every executor.

    On such a filesystem, Spark's writer spawns a `chmod` process for every file unless Hadoop's
    native library is installed, and then moves the files into place sequentially. Here each file
    becomes visible as soon as it is fully written, and task retries are idempotent because the
    same contents get the same file names.
    """
    write_id = uuid.uuid4().hex[:16]

    # Nested so that it is pickled by value and the executors do not need this package.
    def write_partition(rows: Iterable[Row]) -> None:
        context = TaskContext.get()
        temp_path = Path(folder, f".{write_id}-{context.taskAttemptId()}")
        for index, (content,) in enumerate(rows):
            temp_path.write_bytes((content or b"") + b"\n")
            temp_path.replace(
                Path(folder, f"{write_id}-{context.partitionId()}-{index}.csv")
            )

    sorted_df = contents.sortWithinPartitions("content")
    sorted_df.select(col("content").cast("binary")).foreachPartition(write_partition)
