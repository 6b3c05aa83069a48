"""Readers for a recorded dataset, which stores each table below as `<name>.parquet`.

- `monitoring_events`, `provisioning_events`: raw feed fields plus `arrived_at`.
- `monitoring_files`, `provisioning_files`: delivered CSV files, one per row.
- `query_times`, `customer_inquiries`: timestamps and customers to generate reports for.
"""

from pyspark.sql import DataFrame, SparkSession

from linewatch.schemas import Feed

DELIVERY_SCHEMA = "file_id bigint, arrived_at timestamp, content string"
QUERY_TIME_SCHEMA = "query_id bigint, query_time string"
INQUIRY_SCHEMA = "inquiry_id bigint, customer_id string, query_time string"


def read_events(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's events as raw string columns with an arrival timestamp."""
    return _read(spark, data_dir, f"{feed.name}_events", feed.recorded_schema)


def read_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw CSV deliveries: `file_id`, `arrived_at` and `content`."""
    return _read(spark, data_dir, f"{feed.name}_files", DELIVERY_SCHEMA)


def read_query_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read report requests: `query_id` and the unparsed `query_time`."""
    return _read(spark, data_dir, "query_times", QUERY_TIME_SCHEMA)


def read_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read point-in-time customer inquiries: `inquiry_id`, `customer_id` and `query_time`."""
    return _read(spark, data_dir, "customer_inquiries", INQUIRY_SCHEMA)


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
