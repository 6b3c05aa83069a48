"""Report customers in downtime and outage durations from two directories of CSV files."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linewatch.analytics.attribution import business_downtimes, duration_stats
from linewatch.analytics.state import customers_in_downtime
from linewatch.concurrency import run_concurrently
from linewatch.feeds import Feeds
from linewatch.functions.instants import Instant, to_instant
from linewatch.schemas import MONITORING, PROVISIONING
from linewatch.sources.parquet import write_table
from linewatch.sources.scratch import create_scratch_folder, scratch_scope
from linewatch.streaming.ingest import FeedStore


@dataclass(frozen=True)
class DowntimeReport:
    """The report's Parquet tables, each in a subdirectory of `path` named after its field."""

    path: str
    customers_in_downtime: DataFrame
    business_downtimes: DataFrame
    summary: DataFrame


def run_report(
    spark: SparkSession,
    monitoring_dir: str,
    provisioning_dir: str,
    query_time: Instant,
    *,
    output_dir: str | None = None,
    store_dir: str | None = None,
    csv_options: Mapping[str, str] | None = None,
) -> DowntimeReport:
    """Ingest both feeds and write the report as of `query_time`.

    The report is written to a new subdirectory of `output_dir`, or by default to scratch storage
    that lasts until the application exits. If `store_dir` is set, the ingested tables are persisted
    there and later runs load only new files. Otherwise they are temporary, and are removed whether
    or not the run succeeds.
    """
    if not monitoring_dir or not provisioning_dir:
        raise ValueError("both a monitoring and a provisioning folder are needed")
    as_of = to_instant(query_time)
    path = f"{output_dir or create_scratch_folder(spark)}/{as_of:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"

    with scratch_scope():
        store = FeedStore(spark, store_dir or create_scratch_folder(spark))
        input_dirs = {MONITORING: monitoring_dir, PROVISIONING: provisioning_dir}
        store.catch_up(input_dirs, csv_options, keep_sample=store_dir is not None)
        feeds = store.feeds(as_of)
        customers, outages = run_concurrently(
            spark,
            lambda: write_table(
                customers_in_downtime(feeds), f"{path}/customers_in_downtime"
            ),
            lambda: write_table(
                business_downtimes(feeds), f"{path}/business_downtimes"
            ),
        )
        summary = write_table(_summarize(feeds, customers, outages), f"{path}/summary")
    return DowntimeReport(path, customers, outages, summary)


def _summarize(feeds: Feeds, customers: DataFrame, outages: DataFrame) -> DataFrame:
    """Return one row with the input and output row counts and business outage statistics."""
    dfs_by_metric = {f"{feed.name}_rows": df for feed, df in feeds.events.items()}
    dfs_by_metric["customers_in_downtime"] = customers
    counts = (
        df.agg(count("*")).scalar().alias(name) for name, df in dfs_by_metric.items()
    )
    stats = outages.agg(count("*").alias("business_outages"), *duration_stats())
    return stats.select(*counts, "*")
