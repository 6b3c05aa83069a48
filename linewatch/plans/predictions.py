"""Models fitted to the recorded outages."""

from pyspark.sql import DataFrame, SparkSession

from linewatch.functions.instants import Instant
from linewatch.models import behaviour, repair_time, risk, volume
from linewatch.plans.defaults import FORECAST_START, REPORT_TIME, TRAINING_END
from linewatch.plans.inputs import read_feeds, read_monitoring


def repair_time_weibull_fit(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Fit a Weibull distribution to each segment's repair times, right-censoring open outages."""
    return repair_time.repair_time_weibull_fit(read_feeds(spark, data_dir, as_of))


def outage_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = REPORT_TIME,
    trained_through: Instant = TRAINING_END,
) -> DataFrame:
    """Predict each service's outage risk for the week after `trained_through`."""
    return risk.outage_risk_model(
        read_monitoring(spark, data_dir, as_of), trained_through
    )


def outage_duration_model(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = REPORT_TIME,
    trained_through: Instant = TRAINING_END,
) -> DataFrame:
    """Return the predicted and actual duration of each outage after `trained_through`."""
    feeds = read_monitoring(spark, data_dir, as_of)
    return repair_time.outage_duration_model(feeds, trained_through)


def outage_volume_forecast(
    spark: SparkSession, data_dir: str, start: Instant = FORECAST_START
) -> DataFrame:
    """Return forecast and actual hourly counts of failing services over a three-day horizon."""
    return volume.outage_volume_forecast(read_monitoring(spark, data_dir), start)


def service_behaviour_clusters(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Group services into five clusters, ordered from most to least reliable."""
    return behaviour.service_behaviour_clusters(read_monitoring(spark, data_dir, as_of))


def unusual_service_days(
    spark: SparkSession, data_dir: str, as_of: Instant = REPORT_TIME
) -> DataFrame:
    """Find days on which a service's reports and failures deviate sharply from its baseline."""
    return behaviour.unusual_service_days(read_monitoring(spark, data_dir, as_of))
