"""Prune table scans to the rows that a load of events can affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from linewatch.sources.batch_log import days_between
from linewatch.sources.scratch import materialize

# How many of the services with the longest lookback get their own pushed-down predicate.
_MAX_LATE_OUTLIERS = 32


class LoadLookback:
    """The earliest event `time` of each service in a load.

    `days` holds the date partitions that the load can affect. A few very late rows do not widen
    the scan for all services: files are sorted by service, so Parquet skips the other services'
    pages.
    """

    def __init__(self, df: DataFrame):
        self.services = materialize(
            df.groupBy("service_id").agg(F.min("time").alias("earliest"))
        )
        min_times = self.services.select(
            "service_id", unix_micros("earliest").alias("micros")
        )
        self._furthest = min_times.orderBy("micros").take(_MAX_LATE_OUTLIERS + 1)
        self.days = (
            days_between(self._furthest[0].micros, None) if self._furthest else ()
        )

    def narrow(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter to rows of the load's services at or after each service's earliest time.

        That time is added as the `earliest` column. A null time is treated as in the future.
        """
        time = col(time_col)
        scan_filter = lit(False)
        for rank, (service_id, micros) in enumerate(self._furthest):
            is_service = (
                col("service_id") == service_id
                if rank < _MAX_LATE_OUTLIERS
                else lit(True)
            )
            scan_filter |= is_service & (
                time.isNull() | (time >= timestamp_micros(lit(micros)))
            )
        return (
            df.where(scan_filter)
            .join(self.services, "service_id")
            .where(time.isNull() | (time >= col("earliest")))
        )
