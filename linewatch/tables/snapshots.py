"""Snapshot tables recomputed from the full feeds on each run. A rerun writes only the changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linewatch.analytics.holdings import assignment_history
from linewatch.analytics.reliability import service_daily_downtime
from linewatch.feeds import Feeds
from linewatch.functions.instants import utc_date
from linewatch.sources.batch_log import Transform
from linewatch.sources.change_table import ChangeTable, everything


def write_assignment_history(feeds: Feeds, path: str) -> DataFrame:
    """Refresh and return the table of each service's assignment history."""
    return _refresh_snapshot(path, everything, assignment_history(feeds))


def write_daily_downtime(feeds: Feeds, path: str) -> DataFrame:
    """Refresh and return the table of daily downtime per service.

    All dates up to and including the cutoff date are overwritten, which also removes downtime
    invalidated by late reports. Later dates are left unchanged.
    """
    within_cutoff = col("report_date") <= utc_date(feeds.cutoff)
    return _refresh_snapshot(
        path, lambda df: df.where(within_cutoff), service_daily_downtime(feeds)
    )


def _refresh_snapshot(path: str, replace_filter: Transform, df: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    table = ChangeTable(df.sparkSession, path, schema)
    table.replace(0 if table.is_new() else table.last_batch() + 1, replace_filter, df)
    return table.read()
