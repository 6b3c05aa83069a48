"""The long-term archive of status reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    unix_date,
)

from linewatch.functions.instants import utc_date
from linewatch.schemas import DOWN, MONITORING
from linewatch.sources.folders import Folder
from linewatch.sources.parquet import append_partitioned
from linewatch.sources.scratch import materialize, scratch_scope


class ReportArchive:
    """Deduplicated reports in a plain Parquet table partitioned by `event_date`.

    A load appends only rows missing from the table. It is therefore idempotent, safe to retry
    after an interruption, and needs no state besides the table itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._folder.create()

    def load(self, reports: DataFrame) -> None:
        """Merge valid reports into the archive; late ones go to their event date's partition."""
        deduplicated = reports.select(*MONITORING.columns).distinct()
        incoming = deduplicated.withColumn("event_date", utc_date("time"))
        with scratch_scope():
            if self._folder.names():
                incoming = self._not_stored(materialize(incoming))
            append_partitioned(incoming, self.path, "event_date")

    def read(self) -> DataFrame:
        """Return the archived reports with `time`, `service_id`, `status` and `event_date`."""
        schema = f"{MONITORING.table_schema}, event_date date"
        return self.spark.read.schema(schema).parquet(self.path)

    def daily_counts(self) -> DataFrame:
        """Count the reports, DOWN reports and distinct services per date."""
        return (
            self.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("reports"),
                count_if(col("status") == DOWN).alias("down_reports"),
                count_distinct("service_id").alias("services"),
            )
        )

    def _not_stored(self, incoming: DataFrame) -> DataFrame:
        """Return the rows not yet archived, reading only the matching date partitions."""
        day = unix_date("event_date")
        (days,) = incoming.agg(collect_set(day)).first()
        existing = self.read().where(day.isin(days))
        # An anti-join always shuffles or broadcasts its right side. Semi-joining first keeps that
        # side no larger than the load.
        return _join_identical_reports(
            incoming,
            _join_identical_reports(existing, incoming, "left_semi"),
            "left_anti",
        )


def _join_identical_reports(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    conditions = [
        col(f"a.{name}").eqNullSafe(col(f"b.{name}")) for name in MONITORING.columns
    ]
    return left.alias("a").join(right.alias("b"), conditions, how)
