"""Repair time models: per-outage predictions and per-segment distributions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from linewatch.analytics.attribution import customer_outages
from linewatch.analytics.outages import closed_outages
from linewatch.feeds import Feeds
from linewatch.functions.instants import Instant, seconds_between, to_instant
from linewatch.operators.lookup import sliced_join
from linewatch.sources.scratch import materialize, release

# Maximum shrinkage of a service's mean, in standard errors. With this cap, even a completely wrong
# shift adds only about 4% to the prediction error.
_MAX_SHIFT = 0.4

# Bounds on ln(shape) that hold for any whole-second durations, and the convergence tolerance.
_LOG_SHAPE_RANGE = (-10.0, 60.0)
_LOG_SHAPE_TOLERANCE = 1e-7


def outage_duration_model(feeds: Feeds, trained_through: Instant) -> DataFrame:
    """Return `predicted_seconds` for each closed outage that started after `trained_through`.

    Fits a random-effects model of log durations to the outages that had ended by then. Each
    service's mean is shrunk towards the network mean, more strongly the fewer outages it has had.
    Shrinkage is capped (Efron and Morris, 1972), because one storm can make all services look
    alike. Services with no history fall back to the mean over all outages.
    """
    train_end = lit(to_instant(trained_through))
    outages = materialize(
        closed_outages(feeds).withColumn(
            "duration_seconds", seconds_between("since", "until")
        )
    )
    log_duration = log1p("duration_seconds")
    service_stats = materialize(
        outages.where(col("until") <= train_end)
        .groupBy("service_id")
        .agg(
            count("*").alias("seen"),
            avg(log_duration).alias("mean"),
            var_pop(log_duration).alias("variance"),
        )
    )
    estimate, overall_mean = _compute_shrunken_mean(service_stats)
    estimates = service_stats.select("service_id", estimate.alias("estimate"))
    predicted = expm1(coalesce("estimate", lit(overall_mean)))
    holdout = outages.where(col("since") > train_end)
    return sliced_join(holdout, estimates, feeds.slicing, "since", "left").select(
        "service_id",
        col("since").alias("downtime_start"),
        "duration_seconds",
        F.round(greatest(predicted, lit(0.0)), 3).alias("predicted_seconds"),
    )


def _compute_shrunken_mean(service_stats: DataFrame) -> tuple[Column, float]:
    """Return each service's `mean` shrunk towards the mean of means, and the mean over all outages."""
    n_outages, mean = col("seen"), col("mean")
    overall_mean, mean_of_means, var_of_means, within_var, mean_inverse_n = (
        service_stats.agg(
            F.sum(n_outages * mean) / F.sum(n_outages),
            avg(mean),
            var_pop(mean),
            try_divide(F.sum(n_outages * col("variance")), F.sum(n_outages - 1)),
            avg(1 / n_outages),
        ).first()
    )
    if not within_var:
        return mean, overall_mean or 0.0
    between_var = max(var_of_means - within_var * mean_inverse_n, 0.0)
    sampling_var = within_var / n_outages
    shift = (mean_of_means - mean) * sampling_var / (sampling_var + between_var)
    return (
        mean + signum(shift) * least(F.abs(shift), _MAX_SHIFT * sqrt(sampling_var)),
        overall_mean,
    )


def repair_time_weibull_fit(feeds: Feeds) -> DataFrame:
    """Fit a Weibull `shape` and `scale_seconds` to each segment's repair times by maximum likelihood.

    Open outages are right-censored: their duration is only a lower bound on the repair time.
    Zero-duration outages and segments with fewer than two distinct repair times are excluded.

    The scale is derived from the shape, which is the root of an increasing function. Newton's method
    runs on all segments at once, with one aggregation over a duration histogram per iteration.
    """
    histogram = materialize(
        customer_outages(feeds)
        .where(col("duration_seconds") > 0)
        .groupBy(struct("segment").alias("group"), log("duration_seconds").alias("x"))
        .agg(count("*").alias("all"), count_if(~col("is_open")).alias("ended"))
    )
    fits = materialize(_initialise_fits(histogram))
    while not fits.where(col("step") > _LOG_SHAPE_TOLERANCE).isEmpty():
        previous_fits = fits
        fits = materialize(_newton_step(histogram, fits))
        release(previous_fits)
    release(histogram)
    return fits.select(
        "group.segment",
        "totals.outages",
        (col("totals.outages") - col("totals.ended")).alias("open_outages"),
        exp("log_shape").alias("shape"),
        exp("log_scale").alias("scale_seconds"),
    )


def _initialise_fits(histogram: DataFrame) -> DataFrame:
    """Compute per-segment likelihood totals and an initial shape from the log-duration variance."""
    log_duration = col("x")
    n_closed = col("ended")
    mean, variance = _compute_weighted_moments(log_duration, n_closed)
    totals = struct(
        F.sum("all").alias("outages"),
        F.sum(n_closed).alias("ended"),
        mean.alias("mean_ended"),
        F.max(log_duration).alias("top"),
    )
    low, high = _LOG_SHAPE_RANGE
    initial_state = {"low": low, "high": high, "step": high - low, "log_scale": 0.0}
    return (
        histogram.groupBy("group")
        .agg(
            totals.alias("totals"),
            log(math.pi / sqrt(6 * greatest(variance, lit(1e-12)))).alias("log_shape"),
            count_if(n_closed > 0).alias("repair_times"),
        )
        .where(col("repair_times") >= 2)
        .withColumns({name: lit(value) for name, value in initial_state.items()})
    )


def _newton_step(histogram: DataFrame, fits: DataFrame) -> DataFrame:
    """Apply one Newton step to each `log_shape`, falling back to bisection if it leaves the bracket."""
    log_shape = col("log_shape")
    max_log_duration = col("totals.top")
    shape = exp(log_shape)
    # Scale durations by the maximum so that their powers cannot overflow.
    log_ratio = col("x") - max_log_duration
    weight = col("all") * exp(shape * log_ratio)
    mean, variance = _compute_weighted_moments(log_ratio, weight)
    moments = (
        histogram.join(fits, "group")
        .groupBy("group", "totals", "log_shape", "low", "high")
        .agg(
            F.sum(weight).alias("mass"), mean.alias("mean"), variance.alias("variance")
        )
    )
    score = col("mean") + (max_log_duration - col("totals.mean_ended")) - 1 / shape
    low = when(score <= 0, log_shape).otherwise(col("low"))
    high = when(score >= 0, log_shape).otherwise(col("high"))
    candidate = log_shape - score / (shape * col("variance") + 1 / shape)
    next_log_shape = when(
        (low < candidate) & (candidate < high) | (candidate == log_shape), candidate
    )
    next_log_shape = next_log_shape.otherwise((low + high) / 2)
    log_mass_delta = col("mean") * (exp(next_log_shape) - shape)
    log_mass = log(col("mass") / col("totals.ended")) + log_mass_delta
    return moments.select(
        "group",
        "totals",
        next_log_shape.alias("log_shape"),
        (max_log_duration + log_mass / exp(next_log_shape)).alias("log_scale"),
        low.alias("low"),
        high.alias("high"),
        F.abs(next_log_shape - log_shape).alias("step"),
    )


def _compute_weighted_moments(value: Column, weight: Column) -> tuple[Column, Column]:
    """Return weighted mean and variance aggregates, which are null if the total weight is zero."""
    mean = try_divide(F.sum(weight * value), F.sum(weight))
    return mean, try_divide(F.sum(weight * value * value), F.sum(weight)) - mean * mean
