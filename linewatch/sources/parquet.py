"""Helpers for reading and writing Parquet tables."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linewatch.functions.instants import DAY, period_number
from linewatch.session import tuned_conf
from linewatch.sources.folders import Folder

# A page is the smallest unit a pushed-down filter can skip. Default pages would span many services.
_PAGE_ROWS = 1024
# Spark's partition name for null values.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. Fails if the path already exists."""
    spark = df.sparkSession
    with tuned_conf(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_by_day(df: DataFrame, path: str, time_col: str) -> None:
    """Write a new table partitioned by `day=<epoch day>` and sorted by service and time."""
    by_day_df = df.withColumn("day", period_number(time_col, DAY)).hint(
        "rebalance", "day"
    )
    writer = by_day_df.sortWithinPartitions(
        "day", "service_id", time_col
    ).write.partitionBy("day")
    with tuned_conf(df.sparkSession):
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)


def list_day_partitions(spark: SparkSession, path: str) -> dict[int | None, str]:
    """Map each epoch day to its `write_by_day` directory name. Null timestamps use the key None."""
    partitions = (
        name for name in Folder(spark, path).names() if name.startswith("day=")
    )
    days = {name.removeprefix("day="): name for name in partitions}
    return {
        None if day == _NULL_DAY_PARTITION else int(day): name
        for day, name in days.items()
    }


def read_folders(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    """Read Parquet files recursively, or return an empty DataFrame if `paths` is empty."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Append a DataFrame to a table partitioned by `partition_col`."""
    # Rebalance to write few files per partition while splitting partitions too large for one task.
    writer = (
        df.hint("rebalance", partition_col)
        .write.mode("append")
        .partitionBy(partition_col)
    )
    # Hadoop commits all pending output under an attempt ID, including files left by a killed job.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    with tuned_conf(df.sparkSession):
        writer.parquet(path)
