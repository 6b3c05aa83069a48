"""Event readers for a query's `data_dir`, which holds either recorded tables or a `FeedStore`."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from linewatch.feeds import Feeds
from linewatch.functions.instants import Instant
from linewatch.schemas import BOTH_FEEDS, MONITORING, PROVISIONING, Feed
from linewatch.sources.recorded import read_events
from linewatch.streaming.ingest import FeedStore


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant | None = None,
    feeds: Sequence[Feed] = BOTH_FEEDS,
) -> Feeds:
    """Read the events of the given feeds (both by default)."""
    store = FeedStore(spark, data_dir)
    if store.exists():
        return store.feeds(as_of, feeds)
    return Feeds.of({feed: read_events(spark, data_dir, feed) for feed in feeds}, as_of)


def read_monitoring(
    spark: SparkSession, data_dir: str, as_of: Instant | None = None
) -> Feeds:
    """Read only the monitoring events."""
    return read_feeds(spark, data_dir, as_of, [MONITORING])


def read_provisioning(
    spark: SparkSession, data_dir: str, as_of: Instant | None = None
) -> Feeds:
    """Read only the provisioning events."""
    return read_feeds(spark, data_dir, as_of, [PROVISIONING])
