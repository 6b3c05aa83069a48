"""Data quality checks for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.analytics import deliveries, quality
from linewatch.feeds import union_feed_checks
from linewatch.functions.instants import Instant
from linewatch.jobs.spelling import repair_spellings
from linewatch.jobs.strict_load import load_strictly
from linewatch.plans.defaults import REPORT_TIME
from linewatch.plans.inputs import read_feeds
from linewatch.schemas import BOTH_FEEDS, Feed
from linewatch.sources.recorded import read_deliveries
from linewatch.sources.scratch import create_scratch_folder


def event_counts(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Count each feed's total rows and the rows usable for reporting."""
    return quality.event_counts(read_feeds(spark, data_dir, as_of))


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's daily volume and format violations."""
    return quality.feed_quality_profile(read_feeds(spark, data_dir))


def event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps at which a feed has conflicting events for the same service."""
    return quality.event_conflicts(read_feeds(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's arrival latency, which indicates when a report can be finalized."""
    return quality.delivery_delays(read_feeds(spark, data_dir))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the services with out-of-order events in each feed."""
    return quality.out_of_order_events(read_feeds(spark, data_dir))


def service_coverage_check(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Find services that the downtime reports do not cover or that have no customer."""
    return quality.service_coverage_check(read_feeds(spark, data_dir, as_of))


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header to determine whether the file loads correctly."""
    files = _read_all_deliveries(spark, data_dir)
    return union_feed_checks(
        files, lambda feed: deliveries.check_headers(files[feed], feed)
    )


def misread_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows that ingestion misparses because of swapped columns or a missing header."""
    files = _read_all_deliveries(spark, data_dir)
    return union_feed_checks(
        files, lambda feed: deliveries.recover_misread_rows(files[feed], feed)
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery and therefore inflate row counts."""
    files = _read_all_deliveries(spark, data_dir)
    return union_feed_checks(files, lambda feed: deliveries.resent_files(files[feed]))


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files with strict validation and return the quarantined lines."""
    return load_strictly(
        spark, _read_all_deliveries(spark, data_dir), create_scratch_folder(spark)
    )


def id_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds with canonical ID spellings and return the replaced variants."""
    return repair_spellings(
        read_feeds(spark, data_dir).events, create_scratch_folder(spark)
    )


def _read_all_deliveries(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_deliveries(spark, data_dir, feed) for feed in BOTH_FEEDS}
