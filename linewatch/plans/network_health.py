"""Service reliability and network health queries."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.analytics import (
    correlation,
    holdings,
    network,
    outages,
    reliability,
    sketches,
)
from linewatch.functions.instants import Instant
from linewatch.plans.defaults import REPORT_TIME
from linewatch.plans.inputs import read_feeds, read_monitoring


def service_reliability(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Compute each service's availability, mean time to repair and mean time between failures."""
    return reliability.service_reliability(read_monitoring(spark, data_dir, as_of))


def repeat_faults(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Report, per day, the repaired services that failed again within a week."""
    return reliability.repeat_faults(read_monitoring(spark, data_dir, as_of))


def outage_detection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each outage's start and the first arrival of a report of it."""
    return outages.outage_detection_delays(read_monitoring(spark, data_dir))


def flapping_services(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Find services that went down at least five times within an hour."""
    return reliability.flapping_services(read_monitoring(spark, data_dir, as_of))


def monitoring_gaps(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Find reporting gaps of over 36 hours, during which a service's last status is stale."""
    return reliability.monitoring_gaps(read_monitoring(spark, data_dir, as_of))


def first_outage_after_change(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Return each provisioning change with the first outage in the following hour, if any."""
    return holdings.first_outage_after_change(read_feeds(spark, data_dir, as_of))


def hourly_peak_outages(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Compute the peak number of concurrent outages in each hour."""
    return network.hourly_peak_outages(read_monitoring(spark, data_dir, as_of))


def outage_surges(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Find 10-minute windows in which service failures spike above the previous day's baseline."""
    return network.outage_surges(read_monitoring(spark, data_dir, as_of))


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Estimate the daily median and tail quantiles of outage duration."""
    return sketches.approx_duration_quantiles(read_monitoring(spark, data_dir, as_of))


def approx_noisiest_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that account for at least 0.1% of all DOWN reports."""
    return sketches.approx_noisiest_services(read_monitoring(spark, data_dir))


def co_failing_service_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services that repeatedly fail and recover together, to the second."""
    return correlation.co_failing_service_pairs(read_monitoring(spark, data_dir))


def shared_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group services that are linked, directly or transitively, by simultaneous failures."""
    return correlation.shared_fault_groups(read_monitoring(spark, data_dir))


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outages into incidents so that recurring and simultaneous failures count once."""
    return correlation.outage_incidents(read_monitoring(spark, data_dir))
