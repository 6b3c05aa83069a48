"""Queries on the impact of outages on customers and segments."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.analytics import accounts, customers, durations, holdings, sketches
from linewatch.functions.instants import Instant
from linewatch.jobs.disruptions import report_disruptions
from linewatch.plans.defaults import REPORT_TIME
from linewatch.plans.inputs import read_feeds, read_provisioning
from linewatch.sources.scratch import create_scratch_folder


def downtime_by_customer(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return outage statistics per customer."""
    return customers.downtime_by_customer(read_feeds(spark, data_dir, as_of))


def outage_customer_slices(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Split outages at customer or segment changes and attribute each interval to its customer."""
    return customers.outage_customer_slices(read_feeds(spark, data_dir, as_of))


def customer_disturbance_periods(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the periods in which any of a customer's services was down."""
    return customers.customer_disturbance_periods(read_feeds(spark, data_dir, as_of))


def customer_blackouts(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the periods in which a customer with multiple services had all of them down."""
    return customers.customer_blackouts(read_feeds(spark, data_dir, as_of))


def segment_daily_availability(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return daily availability per segment, weighted by provisioned service time."""
    return customers.segment_daily_availability(read_feeds(spark, data_dir, as_of))


def service_level_breaches(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return business services below 99.9% monthly availability, with the downtime to credit."""
    return accounts.sla_breaches(read_feeds(spark, data_dir, as_of))


def office_hours_downtime(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return each business customer's downtime, in total and on weekdays 08:00-18:00 UTC."""
    return accounts.office_hours_downtime(read_feeds(spark, data_dir, as_of))


def churn_by_downtime(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return service churn grouped by prior downtime, to show whether downtime drives churn."""
    return accounts.churn_by_downtime(read_feeds(spark, data_dir, as_of))


def downtime_stats_by_segment(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return outage counts and durations per segment and week, with subtotals."""
    return durations.downtime_stats_by_segment(read_feeds(spark, data_dir, as_of))


def longest_business_outages(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the ten longest business outages per start date."""
    return durations.longest_business_outages(read_feeds(spark, data_dir, as_of))


def business_downtime_trend(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the mean business outage duration by day, by trailing week and to date."""
    return durations.business_downtime_trend(read_feeds(spark, data_dir, as_of))


def duration_percentiles(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the exact median and tail percentiles of outage duration per segment."""
    return durations.duration_percentiles(read_feeds(spark, data_dir, as_of))


def business_recovery_curve(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the fraction of business outages still unresolved after each duration."""
    return durations.business_recovery_curve(read_feeds(spark, data_dir, as_of))


def approx_affected_customers(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return the approximate distinct count of affected customers per day and trailing week."""
    return sketches.approx_affected_customers(read_feeds(spark, data_dir, as_of))


def provisioning_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily activations, cancellations, transfers, segment changes and active services."""
    return holdings.provisioning_daily_movements(read_provisioning(spark, data_dir))


def major_disruption_report(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return periods with over 5% of customers down for at least 15 minutes, and their impact."""
    return report_disruptions(
        read_feeds(spark, data_dir, as_of), create_scratch_folder(spark)
    ).disruptions
