"""Near-term outage risk prediction per service."""

from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    exp,
    lit,
    log1p,
    var_pop,
)

from linewatch.analytics.outages import status_runs
from linewatch.feeds import Feeds
from linewatch.functions.instants import WEEK, Instant, to_instant
from linewatch.sources.scratch import materialize

_RIDGE_PENALTY = 1e-3
# Round for reproducibility: further digits depend on Spark's floating-point summation order.
_ROUNDING_DIGITS = 6
# Fallback without usable training data: even odds for the average service, rising with outages.
_DEFAULT_COEFFICIENTS = (0.0, 1.0)
# More outages should never lower the risk, so a week that suggests otherwise is treated as noise.
_MIN_SLOPE = 0.01


def outage_risk_model(
    feeds: Feeds, trained_through: Instant, horizon_seconds: int = WEEK
) -> DataFrame:
    """Predict each known service's `risk` of an outage within the horizon after `trained_through`.

    Trains a logistic regression with labels from the last horizon and features from the history
    before it, then scores the history up to `trained_through`. No later data leaks into the model.
    `had_outage` is the actual outcome between `trained_through` and the feeds' cut-off.

    Outage count is the only feature. Outage recency and service age add little in normal weeks,
    and after a storm they would flag every affected service as unreliable.
    """
    train_end = lit(to_instant(trained_through))
    feature_cutoff = lit(
        to_instant(trained_through) - timedelta(seconds=horizon_seconds)
    )
    is_outage, since = col("state"), col("since")
    services = materialize(
        status_runs(feeds.reports, feeds.slicing)
        .groupBy("service_id")
        .agg(
            F.min(since).alias("first_seen"),
            count_if(is_outage & (since <= feature_cutoff)).alias("earlier_outages"),
            count_if(is_outage & (since <= train_end)).alias("past_outages"),
            bool_or(is_outage & (since > train_end)).alias("had_outage"),
        )
        .where(col("first_seen") <= train_end)
    )
    intercept, slope = _fit_logistic_regression(
        services.where(col("first_seen") <= feature_cutoff)
    )
    risk = 1 / (
        1 + exp(-intercept - slope * _centre_log_outages(services, "past_outages"))
    )
    return services.select(
        "service_id", "past_outages", "had_outage", risk.alias("risk")
    )


def _fit_logistic_regression(services: DataFrame) -> tuple[float, float]:
    """Return the intercept and slope of the log odds of another outage, given `earlier_outages`."""
    label = (col("past_outages") > col("earlier_outages")).cast("double").alias("label")
    has_variance = services.agg(
        var_pop(label) > 0, var_pop("earlier_outages") > 0
    ).first()
    if not all(has_variance):
        return _DEFAULT_COEFFICIENTS
    features = array_to_vector(
        array(_centre_log_outages(services, "earlier_outages"))
    ).alias("features")
    estimator = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY)
    model = estimator.fit(services.select(features, label))
    slope = max(float(model.coefficients[0]), _MIN_SLOPE)
    return round(model.intercept, _ROUNDING_DIGITS), round(slope, _ROUNDING_DIGITS)


def _centre_log_outages(services: DataFrame, count_col: str) -> Column:
    """Mean-centre the log outage counts so that histories of different lengths are comparable."""
    (mean,) = services.agg(avg(log1p(count_col))).first()
    return log1p(count_col) - round(mean or 0.0, _ROUNDING_DIGITS)
