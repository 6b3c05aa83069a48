"""Service behaviour models: reliability clustering and daily anomaly detection."""

from math import sqrt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    greatest,
    lead,
    lit,
    log1p,
    percentile_approx,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from linewatch.analytics.outages import outages_as_of_cutoff
from linewatch.analytics.reliability import service_daily_downtime
from linewatch.feeds import Feeds
from linewatch.functions.instants import DAY, HOUR, date_of_day, period_number, utc_date
from linewatch.functions.rules import has_documented_values
from linewatch.operators.series import explode_range
from linewatch.schemas import MONITORING
from linewatch.sources.scratch import materialize

_FEATURE_COLUMNS = ("outages", "down_seconds", "outage_days")
_KMEANS_ATTEMPTS = 5

# Daily metrics monitored per service, each mapped to the amount that counts as one event.
_DAILY_UNITS = {"reports": 1, "odd_reports": 1, "outages": 1, "down_seconds": HOUR}
# Standard deviation of the square root of a Poisson count, regardless of the rate.
_NOISE_STDDEV = 0.5
# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_TO_STDDEV = 1.4826
# A service becomes operational once it has this many reporting days within a window of this length.
_OPENING_REPORT_DAYS, _OPENING_DAYS = 3, 15
# Longer reporting gaps are anomalies to flag, and are excluded from the baseline.
_MAX_BASELINE_GAP_DAYS = 7


def service_behaviour_clusters(feeds: Feeds, n_clusters: int = 5) -> DataFrame:
    """Cluster services that had outages by outage count, downtime and number of outage days.

    Runs k-means on the standardised logarithms of the three features. `cluster_id` is ordered from
    the most reliable cluster, 0, to the least reliable.
    """
    services = materialize(
        outages_as_of_cutoff(feeds)
        .groupBy("service_id")
        .agg(
            count("*").alias("outages"),
            F.sum("duration_seconds").alias("down_seconds"),
            count_distinct(utc_date("since")).alias("outage_days"),
        )
    )
    points = materialize(services.groupBy(*_FEATURE_COLUMNS).count())
    n_clusters = min(n_clusters, points.count())
    if n_clusters < 2:
        return services.withColumn("cluster_id", lit(0))

    features = _standardise_features(services)
    model = _fit_kmeans(points.withColumn("features", features), n_clusters)
    severities = [sum(centre) for centre in model.clusterCenters()]
    ranking = sorted(range(len(severities)), key=severities.__getitem__)
    cluster_id = array_position(lit(ranking), F.col("prediction")) - 1
    return model.transform(services.withColumn("features", features)).select(
        *services.columns, cluster_id.cast("int").alias("cluster_id")
    )


def _standardise_features(services: DataFrame) -> Column:
    """Return a vector of log features, each scaled to zero mean and, unless constant, unit variance."""
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    moments = services.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = (
        (col - mean) / (stddev or 1)
        for col, (mean, stddev) in zip(log_features, moments)
    )
    return array_to_vector(array(*scaled))


def _fit_kmeans(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit weighted k-means, retrying with a new seed and more init steps if any cluster is empty."""
    for attempt in range(_KMEANS_ATTEMPTS):
        model = KMeans(
            k=n_clusters,
            weightCol="count",
            maxIter=200,
            tol=1e-3,
            initSteps=2 + attempt * n_clusters,
            seed=attempt,
        ).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left one of {n_clusters} clusters empty {_KMEANS_ATTEMPTS} times"
    )


def unusual_service_days(
    feeds: Feeds, min_score: float = 6.0, min_days: int = 7
) -> DataFrame:
    """Return the days on which a service deviated from its baseline, with the top-scoring `measure`.

    Scores every complete day that has a report, and every day without one since the service became
    operational. A day's `score` is the largest absolute robust z-score (median and MAD) across its
    square-root-transformed metrics, so anomalies do not distort the baseline. `observed` and
    `usual` are the day's value and the baseline median of that metric.

    Isolated early reports and long reporting gaps are excluded from the baseline. A service with
    fewer than `min_days` baseline days falls back to the network-wide baseline.
    """
    daily_metrics = materialize(_build_daily_service_metrics(feeds))
    service_window = Window.partitionBy("service_id")
    has_baseline = count_if("is_habit").over(service_window) >= min_days

    def baseline_median(value: Column, network_median: float) -> Column:
        service_median = F.median(when(F.col("is_habit"), value)).over(service_window)
        return when(has_baseline, service_median).otherwise(network_median)

    roots = {name: F.sqrt(F.col(name) / unit) for name, unit in _DAILY_UNITS.items()}
    network_medians = _compute_network_medians(
        daily_metrics, {name: F.col(name) for name in roots}
    )
    centres = {
        name: sqrt(network_medians[name] / unit) for name, unit in _DAILY_UNITS.items()
    }
    network_mads = _compute_network_medians(
        daily_metrics, {n: F.abs(root - centres[n]) for n, root in roots.items()}
    )
    metric_scores = []
    for name, root in roots.items():
        daily_metrics = daily_metrics.withColumn(
            f"{name}_distance", F.abs(root - baseline_median(root, centres[name]))
        )
        distance = F.col(f"{name}_distance")
        robust_stddev = baseline_median(distance, network_mads[name]) * _MAD_TO_STDDEV
        metric_score = struct(
            (distance / greatest(robust_stddev, lit(_NOISE_STDDEV))).alias("score"),
            lit(name).alias("measure"),
            F.col(name).alias("observed"),
            baseline_median(F.col(name), network_medians[name]).alias("usual"),
        )
        metric_scores.append(metric_score)

    return (
        daily_metrics.withColumn("worst", greatest(*metric_scores))
        .where(F.col("worst.score") >= min_score)
        .withColumn("report_date", date_of_day(F.col("day")))
        .select("service_id", "report_date", *_DAILY_UNITS, "worst.*")
    )


def _compute_network_medians(
    daily_metrics: DataFrame, columns: dict[str, Column]
) -> dict[str, float]:
    """Return each column's median over the baseline days of all services, or 0 if there are none."""
    medians = daily_metrics.where("is_habit").agg(
        *(percentile_approx(c, 0.5) for c in columns.values())
    )
    return {name: median or 0.0 for name, median in zip(columns, medians.first())}


def _build_daily_service_metrics(feeds: Feeds) -> DataFrame:
    """Return metrics for each service and complete `day` to score; `is_habit` marks baseline days."""
    day = F.col("day")
    cutoff_day = period_number(feeds.cutoff, DAY)
    day_window = Window.partitionBy("service_id").orderBy("day")
    opening_span = (
        coalesce(lead(day, _OPENING_REPORT_DAYS - 1).over(day_window), cutoff_day) - day
    )
    gap_days = coalesce(lead(day).over(day_window), cutoff_day) - day - 1
    in_operation = bool_or(F.col("opens") < _OPENING_DAYS).over(day_window)
    report_days = (
        feeds.reports.groupBy("service_id", period_number("time", DAY).alias("day"))
        .agg(
            count("*").alias("reports"),
            count_if(~has_documented_values(MONITORING)).alias("odd_reports"),
        )
        .where(day < cutoff_day)
        .withColumns({"opens": opening_span, "pause": gap_days})
        .withColumn("in_operation", in_operation)
    )

    days_to_fill = when(F.col("in_operation"), F.col("pause")).otherwise(0)
    has_reports = F.col("later") == 0
    is_short_gap = F.col("pause") <= _MAX_BASELINE_GAP_DAYS
    filled_days = explode_range(report_days, "later", lit(0), days_to_fill).select(
        "service_id",
        (day + F.col("later")).alias("day"),
        *(
            when(has_reports, F.col(name)).alias(name)
            for name in ("reports", "odd_reports")
        ),
        (F.col("in_operation") & (has_reports | is_short_gap)).alias("is_habit"),
    )
    epoch_day = unix_date("report_date").cast("long").alias("day")
    downtime = service_daily_downtime(feeds).select(
        "service_id", epoch_day, "outages", "down_seconds"
    )
    return filled_days.join(downtime, ["service_id", "day"], "left").fillna(
        0, list(_DAILY_UNITS)
    )
