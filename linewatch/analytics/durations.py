"""Customer outage durations: breakdowns, rankings, trends and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    product,
    row_number,
    try_divide,
    when,
)

from linewatch.analytics.attribution import business_outages, customer_outages
from linewatch.feeds import Feeds
from linewatch.functions.instants import (
    DAY,
    date_of_day,
    period_number,
    utc_date,
    utc_week,
)
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.series import fill_missing_periods
from linewatch.operators.slicing import Slicing
from linewatch.sources.scratch import materialize

# Level labels for the (segment, week) cube, indexed by Spark's grouping id.
_GROUPING_LEVELS = ["segment_week", "segment", "week", "all"]


def downtime_stats_by_segment(feeds: Feeds) -> DataFrame:
    """Aggregate outages, customers and durations by segment and week, with subtotals and total."""
    # Pre-aggregate by customer and week, because the cube replicates its input once per level.
    weekly_stats = (
        customer_outages(feeds)
        .groupBy("segment", utc_week("since").alias("week_start"), "customer_id")
        .agg(
            count("*").alias("outages"),
            F.sum("duration_seconds").alias("seconds"),
            F.max("duration_seconds").alias("longest"),
        )
    )
    cube = weekly_stats.cube("segment", "week_start").agg(
        lit(_GROUPING_LEVELS)[grouping_id().cast("int")].alias("grouping_level"),
        F.sum("outages").alias("outages"),
        count_distinct("customer_id").alias("customers"),
        (F.sum("seconds") / F.sum("outages")).alias("mean_duration_seconds"),
        F.max("longest").alias("max_duration_seconds"),
    )
    other_cols = [name for name in cube.columns if name != "grouping_level"]
    return cube.select("grouping_level", *other_cols).where(col("outages") > 0)


def longest_business_outages(feeds: Feeds, top_n: int = 10) -> DataFrame:
    """Return the `top_n` longest business outages per start date, breaking ties by earliest start.

    Spark applies the rank limit in each task before the shuffle, limiting skew on mass outage days.
    """
    rank_window = Window.partitionBy("start_date").orderBy(
        desc("duration_seconds"), "since", "service_id"
    )
    return (
        business_outages(feeds)
        .withColumn("start_date", utc_date("since"))
        .withColumn("day_rank", row_number().over(rank_window))
        .where(col("day_rank") <= top_n)
        .select(
            "start_date",
            "day_rank",
            "service_id",
            "customer_id",
            col("since").alias("downtime_start"),
            "duration_seconds",
        )
    )


def business_downtime_trend(feeds: Feeds) -> DataFrame:
    """Compute daily, trailing 7-day and cumulative mean business outage duration by start date."""
    daily_stats = (
        business_outages(feeds)
        .groupBy(period_number("since", DAY).alias("day"))
        .agg(count("*").alias("outages"), F.sum("duration_seconds").alias("seconds"))
    )

    def compute_window_mean(frame_start: int) -> Column:
        window = Window.orderBy("day").rowsBetween(frame_start, Window.currentRow)
        return try_divide(F.sum("seconds").over(window), F.sum("outages").over(window))

    return fill_missing_periods(
        daily_stats, "day", through=period_number(feeds.cutoff, DAY)
    ).select(
        date_of_day(col("day")).alias("start_date"),
        "outages",
        try_divide("seconds", "outages").alias("mean_day_seconds"),
        compute_window_mean(-6).alias("mean_week_seconds"),
        compute_window_mean(Window.unboundedPreceding).alias("mean_to_date_seconds"),
    )


def duration_percentiles(
    feeds: Feeds, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of customer outage duration per segment.

    Uses a cumulative histogram, so no single task has to hold all of a segment's durations.
    """
    histogram = materialize(
        customer_outages(feeds).groupBy("segment", "duration_seconds").count()
    )
    slicing = Slicing.measure("segment", "duration_seconds", histogram)
    cumulative = compute_running_aggregates(
        histogram, slicing, "duration_seconds", {"count": F.sum}
    )
    totals = histogram.groupBy(col("segment").alias("group")).agg(
        F.sum("count").alias("outages")
    )

    def compute_percentile(percentile: int) -> Column:
        meets_rank = col("count") * 100 >= col("outages") * percentile
        return F.min(when(meets_rank, col("duration_seconds"))).alias(
            f"p{percentile}_seconds"
        )

    return (
        cumulative.join(totals, col("segment").eqNullSafe(col("group")))
        .groupBy("segment", "outages")
        .agg(*map(compute_percentile, percentiles))
    )


def business_recovery_curve(feeds: Feeds) -> DataFrame:
    """Compute the Kaplan-Meier fraction of business outages still unresolved after each duration.

    Open outages are right-censored: at risk for their observed duration, but never recovered.
    """
    histogram = materialize(
        business_outages(feeds)
        .groupBy("duration_seconds")
        .agg(count("*").alias("at_risk"), count_if(~col("is_open")).alias("recovered"))
    )
    slicing = Slicing.along("duration_seconds", histogram)
    at_risk = compute_running_aggregates(
        histogram, slicing, "duration_seconds", {"at_risk": F.sum}, reverse=True
    )
    survival_factors = at_risk.where(col("recovered") > 0).withColumn(
        "still_down_share", 1 - col("recovered") / col("at_risk")
    )
    return compute_running_aggregates(
        survival_factors, slicing, "duration_seconds", {"still_down_share": product}
    )
