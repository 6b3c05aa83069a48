"""Ingestion of CSV folders into tables and reports. Inputs are first staged in scratch space."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from linewatch.analytics.state import customers_in_downtime
from linewatch.concurrency import run_concurrently
from linewatch.feeds import arrival_ranges
from linewatch.functions.instants import Instant
from linewatch.jobs.report import run_report
from linewatch.plans.defaults import REPORT_TIME, STREAM_STOPS
from linewatch.schemas import BOTH_FEEDS, MONITORING, PROVISIONING, Feed
from linewatch.sources.csv_folders import export_csv, land_files
from linewatch.sources.recorded import read_deliveries, read_events
from linewatch.sources.scratch import create_scratch_folder, scratch_scope
from linewatch.streaming.ingest import FeedStore


def downtime_report_job(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Export the recorded events to CSV, run the full downtime report and return its summary."""
    output_dir = create_scratch_folder(spark)
    with scratch_scope():
        inbox = _create_inbox(spark, BOTH_FEEDS)
        _export_events(spark, data_dir, inbox)
        report = run_report(
            spark,
            inbox[MONITORING],
            inbox[PROVISIONING],
            as_of,
            output_dir=output_dir,
            # Unlike values in delivered files, recorded values may contain line breaks.
            csv_options={"multiLine": "true"},
        )
    return report.summary


def ingest_monitoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered monitoring files as a stream and return the typed table."""
    return (
        _ingest_feeds(spark, data_dir, [MONITORING]).read(MONITORING).drop("arrived_at")
    )


def ingest_provisioning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered provisioning files as a stream and return the typed table."""
    return (
        _ingest_feeds(spark, data_dir, [PROVISIONING])
        .read(PROVISIONING)
        .drop("arrived_at")
    )


def customers_in_downtime_from_files(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Ingest both feeds' files, including malformed ones, and return the customers in downtime."""
    return customers_in_downtime(
        _ingest_feeds(spark, data_dir, BOTH_FEEDS).feeds(as_of)
    )


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, stops: Sequence[Instant] = STREAM_STOPS
) -> DataFrame:
    """Run ingestion at each stop time, after the last delivery, and again with no new files.

    Returns the number of rows added and the cumulative row count for each feed and run.
    """
    store_dir = create_scratch_folder(spark)
    count_dfs = []
    with scratch_scope():
        inbox = _create_inbox(spark, BOTH_FEEDS)
        for run_no, arrival_filter in enumerate(
            [*arrival_ranges(stops), None], start=1
        ):
            if arrival_filter is not None:
                _land_deliveries(spark, data_dir, inbox, arrival_filter)
            store = FeedStore(spark, store_dir)
            store.catch_up(inbox, keep_sample=False)
            count_dfs.append(store.row_counts().withColumn("run_no", lit(run_no)))
    prev_total = lag("rows_total", default=0).over(
        Window.partitionBy("feed").orderBy("run_no")
    )
    return reduce(DataFrame.union, count_dfs).select(
        "feed",
        "run_no",
        (col("rows_total") - prev_total).alias("rows_added"),
        "rows_total",
    )


def _ingest_feeds(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> FeedStore:
    store = FeedStore(spark, create_scratch_folder(spark))
    with scratch_scope():
        inbox = _create_inbox(spark, feeds)
        _land_deliveries(spark, data_dir, inbox, lit(True))
        store.catch_up(inbox, keep_sample=False)
    return store


def _create_inbox(spark: SparkSession, feeds: Sequence[Feed]) -> dict[Feed, str]:
    return {feed: create_scratch_folder(spark) for feed in feeds}


def _land_deliveries(
    spark: SparkSession, data_dir: str, inbox: dict[Feed, str], arrived: Column
) -> None:
    """Write the deliveries matching the `arrived` predicate to each feed's landing folder."""

    def land_feed(feed: Feed) -> None:
        land_files(read_deliveries(spark, data_dir, feed).where(arrived), inbox[feed])

    run_concurrently(spark, *(partial(land_feed, feed) for feed in inbox))


def _export_events(spark: SparkSession, data_dir: str, inbox: dict[Feed, str]) -> None:
    """Export the recorded events to each feed's landing folder as CSV files."""

    def export_feed(feed: Feed) -> None:
        export_csv(read_events(spark, data_dir, feed), feed, inbox[feed])

    run_concurrently(spark, *(partial(export_feed, feed) for feed in inbox))
