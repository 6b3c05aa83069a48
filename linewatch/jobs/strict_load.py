"""Strict loading: accept lines that match the documented format and quarantine the rest."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linewatch.analytics.deliveries import check_lines
from linewatch.concurrency import run_concurrently
from linewatch.feeds import union_feed_checks
from linewatch.schemas import Feed
from linewatch.sources.parquet import write_table
from linewatch.sources.scratch import materialize, scratch_scope


def load_strictly(
    spark: SparkSession, deliveries: Mapping[Feed, DataFrame], output_dir: str
) -> DataFrame:
    """Write a typed table of valid lines per feed, and write and return the `quarantine` table.

    Lenient loading treats a truncated provisioning line as an unprovisioning. This job quarantines
    it instead, with its location and rejection reason. Malformed lines never fail the job.
    """
    is_valid = col("reason").isNull()

    def load_feed(feed: Feed) -> DataFrame:
        lines = materialize(check_lines(deliveries[feed], feed))
        write_table(
            lines.where(is_valid).select(feed.columns), f"{output_dir}/{feed.name}"
        )
        return lines.where(~is_valid).drop(*feed.columns)

    with scratch_scope():
        load_tasks = (partial(load_feed, feed) for feed in deliveries)
        rejected = dict(zip(deliveries, run_concurrently(spark, *load_tasks)))
        return write_table(
            union_feed_checks(rejected, rejected.get), f"{output_dir}/quarantine"
        )
