"""Column expressions for interpreting feed rows and ordering the events of a service."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from linewatch.schemas import BUSINESS, DOWN, MONITORING, RESIDENTIAL, UP, Feed


def has_status(status: str) -> Column:
    """Check whether a report has the given status. A null status yields false, not null."""
    return col("status").eqNullSafe(status)


def has_customer() -> Column:
    """Check whether an assignment has a customer. A null customer unprovisions the service."""
    return col("customer_id").isNotNull()


def has_documented_values(feed: Feed) -> Column:
    """Check whether a row's status, or its customer and segment, match the documented format."""
    if feed == MONITORING:
        return has_status(UP) | has_status(DOWN)
    segment = col("segment")
    is_valid_segment = segment.isNotNull() & segment.isin(BUSINESS, RESIDENTIAL)
    return when(has_customer(), is_valid_segment).otherwise(segment.isNull())


def report_rank() -> Column:
    """Build a sort key whose maximum identifies the latest report, with DOWN winning ties.

    Using a long instead of a struct lets Spark use hash aggregation and avoid a sort.
    """
    return unix_micros("time") * 2 + has_status(DOWN).cast("long")


def rank_time(rank: Column | str) -> Column:
    """Extract the report timestamp from a `report_rank` value."""
    return timestamp_micros(shiftright(rank, 1))


def rank_is_down(rank: Column | str) -> Column:
    """Check whether a `report_rank` value encodes a DOWN status."""
    return pmod(rank, lit(2)) == 1


def status_precedence(time_col: str = "time") -> Column:
    """Build a struct with `status` and time whose minimum identifies the latest report.

    Ties on time prefer DOWN, then the smallest status, with nulls last.
    """
    return struct(
        (-unix_micros(time_col)).alias("age"),
        (~has_status(DOWN)).alias("not_down"),
        col("status").isNull().alias("no_status"),
        "status",
        time_col,
    )


def assignment_rank(time_col: str = "time") -> Column:
    """Build a sort key that orders assignments by time, customer and segment, with nulls first."""
    return struct(time_col, "customer_id", "segment")
