"""Data quality checks on raw CSV deliveries, before permissive parsing can hide errors.

A deliveries DataFrame has one row per file, with `file_id`, `arrived_at` and the full `content`.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from linewatch.feeds import normalize_feed
from linewatch.functions.instants import parse_instant, seconds_between
from linewatch.functions.rules import has_documented_values
from linewatch.functions.text import is_blank, split_fields, split_lines
from linewatch.operators.lookup import join_aggregate
from linewatch.schemas import TABLE_NAMES, Feed
from linewatch.sources.scratch import materialize

# Lines per block when repartitioning, so a very large file is distributed across tasks.
_BLOCK_LINES = 1000


def check_headers(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Validate each file's header and return its `verdict` and `data_lines` count.

    'ok' and 'extra_columns' load correctly by position. 'reordered' silently misaligns columns,
    and 'no_header' loses the first row. The remaining verdicts are 'empty' and 'unknown'.
    """
    files = _with_header_verdict(_with_lines(deliveries), feed)
    return files.select("file_id", "verdict", _data_line_count())


def check_lines(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Parse each data line into a typed row with its first rejection `reason`, or null if valid.

    `line_no` is 1-based. Header and blank lines are counted but excluded from the output.
    """
    lines = _explode_lines(_with_lines(deliveries)).where(
        col("line_no") > col("header_no")
    )
    rows = lines.withColumns(
        {name: get("fields", i) for i, name in enumerate(feed.fields)}
    )
    reason = (
        when(size("fields") != len(feed.fields), "field_count")
        .when(col("time").isNull(), "bad_time")
        .when(col("service_id").isNull(), "no_service")
        .when(~has_documented_values(feed), f"bad_{feed.statement}")
    )
    return normalize_feed(rows, feed).select(
        "file_id", "line_no", "raw_line", reason.alias("reason"), *feed.columns
    )


def recover_misread_rows(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Recover rows that a positional load misreads or skips, parsed into the feed's schema.

    Returns all rows of 'reordered' files, mapped by header name, and the first row of 'no_header'
    files, which the loader mistakes for a header.
    """
    is_reordered = col("verdict") == "reordered"
    line_no = col("line_no")
    header_no = col("header_no")
    files = _with_header_verdict(_with_lines(deliveries), feed)
    lines = _explode_lines(files.where(col("verdict").isin("reordered", "no_header")))
    misread_lines = lines.where(
        when(is_reordered, line_no > header_no).otherwise(line_no == header_no)
    )
    column_order = when(is_reordered, col("names")).otherwise(lit(feed.columns))
    values = {
        name: get("fields", array_position(column_order, name) - 1)
        for name in feed.columns
    }
    rows = normalize_feed(misread_lines.withColumns(values), feed)
    return rows.select("file_id", "line_no", "verdict", *feed.columns)


def resent_files(deliveries: DataFrame) -> DataFrame:
    """Find files with the same content as an earlier delivery, which would load duplicate rows.

    `original_id` identifies the earliest copy. Files without data lines match trivially and are
    excluded. Files are compared by digest to avoid shuffling their content.
    """
    files = materialize(
        _with_lines(deliveries)
        .select(
            "file_id",
            "arrived_at",
            _data_line_count(),
            sha2("content", 256).alias("digest"),
        )
        .where(col("data_lines") > 0)
    )
    originals = files.groupBy("digest").agg(
        F.min(struct("arrived_at", "file_id")).alias("first")
    )
    return (
        join_aggregate(files, originals, "digest")
        .where(col("file_id") != col("first.file_id"))
        .select(
            "file_id",
            col("first.file_id").alias("original_id"),
            seconds_between("first.arrived_at", "arrived_at").alias("later_by_seconds"),
            "data_lines",
        )
    )


def _with_lines(deliveries: DataFrame) -> DataFrame:
    """Add `lines` and `header_no`, the 1-based position of the first non-blank line (0 if none)."""
    files = deliveries.withColumn("lines", split_lines(col("content")))
    return files.withColumn(
        "header_no", array_position(transform("lines", is_blank), False)
    )


def _data_line_count() -> Column:
    non_blank_count = size(F.filter("lines", lambda line: ~is_blank(line)))
    return greatest(non_blank_count - 1, lit(0)).cast("long").alias("data_lines")


def _with_header_verdict(files: DataFrame, feed: Feed) -> DataFrame:
    """Add the header's normalized column `names` and its validation `verdict`."""
    actual_names = col("names")
    expected_names = lit(feed.columns)
    verdict = (
        when(col("header_no") == 0, "empty")
        .when(actual_names == expected_names, "ok")
        .when(sort_array(actual_names) == sort_array(expected_names), "reordered")
        .when(
            F.slice(actual_names, 1, len(feed.columns)) == expected_names,
            "extra_columns",
        )
        .when(parse_instant("get(header, 0)").isNotNull(), "no_header")
        .otherwise("unknown")
    )
    return (
        files.withColumn("header", split_fields(get("lines", col("header_no") - 1)))
        .withColumn("names", transform("header", _normalize_column_name))
        .withColumn("verdict", verdict)
    )


def _normalize_column_name(name: Column) -> Column:
    """Lowercase a header name (ASCII only) and map it to its table column name."""
    normalized = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    for source_name, target_name in TABLE_NAMES.items():
        normalized = when(normalized == source_name, target_name).otherwise(normalized)
    return normalized


def _explode_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-blank line, with `line_no`, `raw_line` and `fields`."""
    return (
        files.select("*", posexplode("lines").alias("index", "raw_line"))
        .drop("content", "lines")
        .where(~is_blank(col("raw_line")))
        .withColumn("line_no", col("index").cast("long") + 1)
        .repartition("file_id", floor(col("line_no") / _BLOCK_LINES))
        .withColumn("fields", split_fields(col("raw_line")))
    )
