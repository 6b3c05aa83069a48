"""Queries that build tables in scratch space from the recorded events and read them back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linewatch.analytics.state import deduplicate_assignments
from linewatch.feeds import union_feed_checks
from linewatch.functions.instants import Instant
from linewatch.jobs.retention import erase_former_customers, expire
from linewatch.plans.defaults import LOAD_ENDS, REPORT_TIME, RETENTION_HORIZON
from linewatch.plans.inputs import read_feeds, read_monitoring, read_provisioning
from linewatch.schemas import BOTH_FEEDS, MONITORING, PROVISIONING, Feed
from linewatch.sources.scratch import create_scratch_folder
from linewatch.sources.versioned import VersionedTable
from linewatch.tables.archive import ReportArchive
from linewatch.tables.outage_ledger import OutageLedger
from linewatch.tables.service_state import ServiceStateTable
from linewatch.tables.snapshots import write_assignment_history, write_daily_downtime


def assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each service's customer and segment history with validity intervals (SCD Type 2)."""
    feeds = read_provisioning(spark, data_dir)
    return write_assignment_history(
        feeds, f"{create_scratch_folder(spark)}/assignment_history"
    )


def service_daily_downtime(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Build a table of each service's downtime per calendar day."""
    feeds = read_monitoring(spark, data_dir, as_of)
    return write_daily_downtime(feeds, f"{create_scratch_folder(spark)}/daily_downtime")


def monitoring_daily_archive(
    spark: SparkSession, data_dir: str, load_ends: Sequence[Instant] = LOAD_ENDS
) -> DataFrame:
    """Archive the reports incrementally and return the archive's counts per date."""
    archive = ReportArchive(spark, f"{create_scratch_folder(spark)}/archive")
    for batch in read_monitoring(spark, data_dir).loads(load_ends):
        archive.load(batch.reports)
    return archive.daily_counts()


def service_state_upsert(
    spark: SparkSession, data_dir: str, load_ends: Sequence[Instant] = LOAD_ENDS
) -> DataFrame:
    """Upsert both feeds incrementally and return each service's current status and customer."""
    table = ServiceStateTable(spark, f"{create_scratch_folder(spark)}/service_state")
    for batch_id, batch in enumerate(read_feeds(spark, data_dir).loads(load_ends)):
        table.load(batch_id, batch)
    return table.read()


def outage_table_merge(
    spark: SparkSession, data_dir: str, load_ends: Sequence[Instant] = LOAD_ENDS
) -> DataFrame:
    """Merge each batch into the outage table and return it. Open outages have no end time."""
    ledger = OutageLedger(spark, f"{create_scratch_folder(spark)}/outage_ledger")
    for batch_id, batch in enumerate(read_monitoring(spark, data_dir).loads(load_ends)):
        ledger.load(batch_id, batch.reports)
    return ledger.read()


def feed_retention(
    spark: SparkSession, data_dir: str, horizon: Instant = RETENTION_HORIZON
) -> DataFrame:
    """Return both feeds after expiring old rows, except those that later results depend on."""
    feeds = read_feeds(spark, data_dir)
    tables = {
        feed: _create_versioned_table(feeds.usable(feed), feed) for feed in BOTH_FEEDS
    }
    expire(tables[MONITORING], tables[PROVISIONING], horizon)
    return union_feed_checks(tables, lambda feed: tables[feed].read())


def former_customer_erasure(
    spark: SparkSession, data_dir: str, horizon: Instant = RETENTION_HORIZON
) -> DataFrame:
    """Erase former customers' IDs from the provisioning table and return the result."""
    assignments = deduplicate_assignments(
        read_provisioning(spark, data_dir).assignments
    )
    table = _create_versioned_table(assignments, PROVISIONING)
    erase_former_customers(table, horizon)
    return table.read().select(assignments.columns)


def _create_versioned_table(events: DataFrame, feed: Feed) -> VersionedTable:
    spark = events.sparkSession
    table = VersionedTable(
        spark, f"{create_scratch_folder(spark)}/{feed.name}", feed.table_schema
    )
    table.replace(events)
    return table
