"""Replay recorded events through a streaming job to backfill or rebuild its tables."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linewatch.concurrency import run_concurrently
from linewatch.feeds import Feeds, normalize_feed
from linewatch.functions.instants import Instant
from linewatch.schemas import Feed
from linewatch.sources.folders import Folder
from linewatch.sources.parquet import write_table
from linewatch.sources.scratch import create_scratch_folder, scratch_scope
from linewatch.streaming.job import StreamJob, create_event_reader


def replay(feeds: Feeds, job: StreamJob, restart_times: Sequence[Instant] = ()) -> None:
    """Run a new job over recorded events, restarting it at each of the given arrival times."""
    with scratch_scope():
        landing_zone = LandingZone(
            job.spark,
            create_scratch_folder(job.spark),
            job.reads,
            job.needs_arrival_order,
        )
        staging_tasks = (
            partial(landing_zone.stage, load) for load in feeds.loads(restart_times)
        )
        for load_name in run_concurrently(job.spark, *staging_tasks):
            landing_zone.release(load_name)
            job.catch_up(landing_zone.streams())
    job.settle()


class LandingZone:
    """File stream source folders under `path`, holding loads with the same types as ingestion.

    A large load spans several micro-batches. If `ordered` is set, they follow arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feeds: Sequence[Feed],
        ordered: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.feeds = feeds
        self.ordered = ordered

    def stage(self, load: Feeds) -> str:
        """Write a load to staging, where the streams cannot see it yet, and return its name."""
        load_name = uuid.uuid4().hex

        def write_feed(feed: Feed) -> None:
            df = load.events[feed]
            staging_path = f"{self.path}/staged/{feed.name}-{load_name}"
            if self.ordered:
                df = df.repartitionByRange("arrived_at").sortWithinPartitions(
                    "arrived_at"
                )
            write_table(normalize_feed(df, feed), staging_path)
            if self.ordered:
                # The file source orders files by modification time, but tasks finish in any order.
                Folder(self.spark, staging_path).date_by_name()

        run_concurrently(
            self.spark, *(partial(write_feed, feed) for feed in self.feeds)
        )
        return load_name

    def release(self, load_name: str) -> None:
        """Move a staged load into the source folders, making it visible to the streams."""
        for feed in self.feeds:
            Folder(self.spark, f"{self.path}/{feed.name}").create()
            source = f"staged/{feed.name}-{load_name}"
            target = f"{feed.name}/{load_name}"
            Folder(self.spark, self.path).rename(source, target)

    def streams(self) -> Feeds:
        """Return the released loads as streaming DataFrames."""
        return Feeds.of({feed: self._stream(feed) for feed in self.feeds})

    def _stream(self, feed: Feed) -> DataFrame:
        reader = create_event_reader(self.spark, feed)
        return reader.parquet(f"{self.path}/{feed.name}", recursiveFileLookup=True)
