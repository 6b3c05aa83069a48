"""Hourly forecast of the number of failing services."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, pmod, sqrt

from linewatch.analytics.network import count_failing_services
from linewatch.feeds import Feeds
from linewatch.functions.instants import HOUR, Instant, period_start, to_instant
from linewatch.operators.series import fill_missing_periods
from linewatch.sources.scratch import materialize

# An hour more than this many Poisson standard deviations above the median is an outlier (a storm).
_OUTLIER_DEVIATIONS = 4
_HALF_LIFE_HOURS = 21 * 24


def outage_volume_forecast(feeds: Feeds, start: Instant, hours: int = 72) -> DataFrame:
    """Return forecast and actual failing service counts per hour, from the hour containing `start`.

    The forecast is an exponentially weighted mean of all earlier values for the same hour of day.
    Outliers are clipped first: storms have no daily seasonality, and a single one would otherwise
    inflate that hour's forecast for weeks.
    """
    first_hour = int(to_instant(start).timestamp() // HOUR)
    hour = col("period")
    n_services = col("services")
    hour_of_day = pmod(hour, lit(24))
    volumes = materialize(count_failing_services(feeds, HOUR))
    history = fill_missing_periods(
        volumes.where(hour < first_hour), "period", through=lit(first_hour - 1)
    )

    median = F.median(n_services).over(Window.partitionBy("hour_of_day"))
    weight = F.pow(0.5, (first_hour - hour) / _HALF_LIFE_HOURS)
    hourly_profile = (
        history.withColumn("hour_of_day", hour_of_day)
        .withColumn(
            "clipped",
            least(n_services, median + _OUTLIER_DEVIATIONS * sqrt(median + 1)),
        )
        .groupBy("hour_of_day")
        .agg((F.sum(col("clipped") * weight) / F.sum(weight)).alias("forecast"))
    )
    forecast_hours = volumes.sparkSession.range(
        first_hour, first_hour + hours, numPartitions=1
    )
    return (
        forecast_hours.toDF("period")
        .withColumn("hour_of_day", hour_of_day)
        .join(hourly_profile, "hour_of_day", "left")
        .join(volumes, "period", "left")
        .select(
            period_start(hour, HOUR).alias("hour_start"),
            coalesce(n_services, lit(0)).alias("actual_services"),
            F.round(coalesce("forecast", lit(0.0)), 6).alias("forecast_services"),
        )
    )
