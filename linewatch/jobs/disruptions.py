"""Report major disruptions: sustained periods in which a large share of customers was down."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from linewatch.analytics.customers import (
    intersect_outages_with_holdings,
    count_services_over_time,
)
from linewatch.analytics.holdings import holding_intervals
from linewatch.feeds import Feeds
from linewatch.functions.instants import (
    DAY,
    MINUTE,
    period_number,
    seconds_between,
    add_seconds,
)
from linewatch.operators.intervals import explode_endpoints
from linewatch.operators.running import compute_running_aggregates
from linewatch.operators.runs import compute_runs
from linewatch.operators.series import explode_range
from linewatch.operators.slicing import Slicing
from linewatch.sources.parquet import write_table
from linewatch.sources.scratch import materialize, scratch_scope

_DISRUPTION_COLUMNS = ["disruption_start", "disruption_end"]


@dataclass(frozen=True)
class DisruptionReport:
    """The report's two Parquet tables, each stored in a directory named after its field."""

    disruptions: DataFrame
    customers: DataFrame


@scratch_scope()
def report_disruptions(
    feeds: Feeds, output_dir: str, percent: int = 5, min_seconds: int = 15 * MINUTE
) -> DisruptionReport:
    """Write the disruptions and each affected customer's `down_seconds` per disruption.

    A customer is down while any of their services is down. A disruption is a period of at least
    `min_seconds` in which more than `percent` percent of customers with a service are down. Each
    one records the peak number of customers down concurrently (`peak_customers`), the total number
    affected (`customers`) and their combined downtime. All timestamps are floored to seconds.
    """
    status_intervals = materialize(_customer_status_intervals(feeds))
    customer_counts, time_slicing = _count_customers_over_time(status_intervals)
    threshold_runs = compute_runs(
        customer_counts, time_slicing, col("down") * 100 > col("holders") * percent
    )
    sustained_runs = threshold_runs.where(
        col("state") & (seconds_between("since", "until") >= min_seconds)
    )
    disruption_intervals = materialize(
        sustained_runs.select("since", "until").toDF(*_DISRUPTION_COLUMNS)
    )

    overlap_seconds = seconds_between(
        greatest("since", _DISRUPTION_COLUMNS[0]),
        least("until", _DISRUPTION_COLUMNS[1]),
    )
    grouped_outages = _join_overlapping_disruptions(
        disruption_intervals, status_intervals.where("state.is_down")
    ).groupBy(*_DISRUPTION_COLUMNS, "customer_id")
    customers = write_table(
        grouped_outages.agg(F.sum(overlap_seconds).alias("down_seconds")),
        f"{output_dir}/customers",
    )

    count_intervals = customer_counts.withColumns(
        {"since": col("time"), "until": add_seconds("time", 1)}
    )
    peaks = (
        _join_overlapping_disruptions(disruption_intervals, count_intervals)
        .groupBy(_DISRUPTION_COLUMNS)
        .agg(F.max("down").alias("peak_customers"))
    )
    totals = customers.groupBy(_DISRUPTION_COLUMNS).agg(
        count("*").alias("customers"), F.sum("down_seconds").alias("customer_seconds")
    )
    disruptions = write_table(
        peaks.join(totals, _DISRUPTION_COLUMNS), f"{output_dir}/disruptions"
    )
    return DisruptionReport(disruptions, customers)


def _customer_status_intervals(feeds: Feeds) -> DataFrame:
    """Return the intervals in which a customer has services, split on `state.is_down` changes."""
    holdings = materialize(holding_intervals(feeds))
    floored_bounds = {
        bound: timestamp_seconds(unix_seconds(bound)) for bound in ("since", "until")
    }
    service_counts, customer_slicing = count_services_over_time(
        holdings.withColumns(floored_bounds),
        intersect_outages_with_holdings(feeds, holdings).withColumns(floored_bounds),
    )
    state = struct(
        (col("active_services") > 0).alias("holds"),
        (col("down_services") > 0).alias("is_down"),
    )
    return compute_runs(
        service_counts, customer_slicing, state, only=col("state.holds")
    ).drop("previous")


def _count_customers_over_time(
    status_intervals: DataFrame,
) -> tuple[DataFrame, Slicing]:
    """Return the running `holders` and `down` counts at each `time`, and the time slicing used."""
    step = col("step")
    deltas = materialize(
        explode_endpoints(status_intervals)
        .groupBy("time")
        .agg(
            F.sum(step).alias("holders"),
            F.sum(when(col("state.is_down"), step).otherwise(0)).alias("down"),
        )
    )
    time_slicing = Slicing.along("time", deltas)
    return (
        materialize(
            compute_running_aggregates(
                deltas, time_slicing, "time", {"holders": F.sum, "down": F.sum}
            )
        ),
        time_slicing,
    )


def _join_overlapping_disruptions(
    disruptions: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Range join intervals to overlapping disruptions, binning by day as each day has only a few."""

    def explode_days(df: DataFrame, *bounds: str) -> DataFrame:
        return explode_range(
            df, "day", *(period_number(bound, DAY) for bound in bounds)
        )

    overlap_start = greatest("since", _DISRUPTION_COLUMNS[0])
    overlap_end = least("until", _DISRUPTION_COLUMNS[1])
    joined = explode_days(intervals, "since", "until").join(
        explode_days(disruptions, *_DISRUPTION_COLUMNS), "day"
    )
    return joined.where(
        (overlap_start < overlap_end)
        & (col("day") == period_number(overlap_start, DAY))
    )
