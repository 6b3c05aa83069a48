"""Core queries on point-in-time downtime and business outage durations."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.analytics import attribution, backfill, outages, state
from linewatch.functions.instants import Instant
from linewatch.plans.defaults import REPORT_TIME
from linewatch.plans.inputs import read_feeds, read_monitoring, read_provisioning
from linewatch.sources.recorded import read_inquiries, read_query_times


def latest_service_status(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the latest reported status of each service."""
    return state.latest_service_status(read_monitoring(spark, data_dir, as_of))


def services_down(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return services whose latest status is DOWN, whether or not they have a customer."""
    return state.services_down(read_monitoring(spark, data_dir, as_of))


def active_provisioning(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the customer and segment of each actively provisioned service."""
    return state.active_provisioning(read_provisioning(spark, data_dir, as_of))


def customers_in_downtime(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return one row for each service that is down and assigned to a customer."""
    return state.customers_in_downtime(read_feeds(spark, data_dir, as_of))


def downtime_periods(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the start, end and duration of every outage; open outages end at `as_of`."""
    return outages.downtime_periods(read_monitoring(spark, data_dir, as_of))


def status_transitions(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the reports that start or end an outage, numbered per service."""
    return outages.status_transitions(read_monitoring(spark, data_dir, as_of))


def open_downtimes(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return open outages awaiting repair, with their age and current customer."""
    return outages.open_downtimes(read_feeds(spark, data_dir, as_of))


def outage_restatements(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the changes that late-arriving reports made to the outages reported at `as_of`."""
    return outages.outage_restatements(read_monitoring(spark, data_dir, as_of))


def provisioning_at_downtime(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Join each outage to the provisioning record in effect at its start."""
    return attribution.provisioning_at_downtime(read_feeds(spark, data_dir, as_of))


def business_downtimes(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return outages that started while the service was assigned to a business customer."""
    return attribution.business_downtimes(read_feeds(spark, data_dir, as_of))


def business_downtime_stats(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return a single row with the mean and maximum business outage duration."""
    return attribution.business_downtime_stats(read_feeds(spark, data_dir, as_of))


def monitoring_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report with the service's customer and segment as of its event time."""
    return attribution.monitoring_with_customer(read_feeds(spark, data_dir))


def customers_in_downtime_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in downtime at each recorded query time."""
    query_times_df = read_query_times(spark, data_dir)
    return backfill.customers_in_downtime_at_times(
        read_feeds(spark, data_dir), query_times_df
    )


def business_downtime_stats_at_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business outage count, mean and maximum duration as of each recorded query time."""
    query_times_df = read_query_times(spark, data_dir)
    return backfill.business_downtime_stats_at_times(
        read_feeds(spark, data_dir), query_times_df
    )


def customer_inquiry_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's active services at each inquiry time, and how many were down."""
    inquiries_df = read_inquiries(spark, data_dir)
    return backfill.customer_inquiry_answers(read_feeds(spark, data_dir), inquiries_df)
