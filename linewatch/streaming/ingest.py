"""Ingestion of the feeds' CSV directories into typed Parquet tables."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from linewatch.concurrency import run_concurrently
from linewatch.feeds import Feeds, union_feed_checks, normalize_feed
from linewatch.functions.instants import EPOCH, Instant, to_micros
from linewatch.operators.sampling import Sample
from linewatch.operators.slicing import Slicing
from linewatch.schemas import BOTH_FEEDS, Feed
from linewatch.session import settings, tuned_conf
from linewatch.sources.batch_log import BatchLog
from linewatch.sources.csv_folders import stream_csv
from linewatch.sources.folders import Folder
from linewatch.streaming.job import StreamJob, create_event_reader, with_trigger

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Input files are small. A lower open cost packs more of them into each task and output file.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "64k"}
# Refresh the stored sample once the tables have grown by this factor.
_SAMPLE_GROWTH = 1.25


class FeedStore:
    """Stores one table and checkpoint per feed under `path`, ingesting each file exactly once.

    Every line becomes a row, even if malformed, with its file's timestamp as `arrived_at`.
    Timestamps are parsed once at ingestion, which also lets later cutoff filters skip files using
    their statistics.

    The store also tracks an ingestion high-water mark per feed to distinguish idle feeds from
    lagging ones, and keeps a sample that queries use to detect skewed services.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._samples = BatchLog(
            spark,
            f"{path}/samples",
            "service_id string, position double, weight double",
        )

    def start(
        self,
        feed: Feed,
        source_dir: str,
        csv_options: Mapping[str, str] | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start ingesting a feed. Without `every`, the query stops once it has caught up."""
        normalized_df = normalize_feed(
            stream_csv(self.spark, feed, source_dir, csv_options), feed
        )
        writer = normalized_df.writeStream.format("parquet").option(
            "checkpointLocation", f"{self.path}/checkpoints/{feed.name}"
        )
        with tuned_conf(self.spark):
            return with_trigger(writer, every).start(self._table_path(feed))

    def catch_up(
        self,
        source_dirs: Mapping[Feed, str],
        csv_options: Mapping[str, str] | None = None,
        keep_sample: bool = True,
    ) -> None:
        """Ingest new files from all directories concurrently. All queries are stopped on failure.

        `keep_sample` has no benefit if the store is queried only once.
        """
        started_at = datetime.now(timezone.utc)
        # By default, Spark launches one task per file in a batch just to look up its size.
        listing_conf = {
            _LISTING_PARALLELISM_CONF: str(self.spark.sparkContext.defaultParallelism)
        }
        with tuned_conf(self.spark, listing_conf), settings(
            self.spark, _SMALL_FILES_CONF
        ), ExitStack() as stack:

            def start_query(feed: Feed) -> StreamingQuery:
                query = self.start(feed, source_dirs[feed], csv_options)
                stack.callback(query.stop)
                return query

            # Start concurrently, since each stream lists its entire source directory on startup.
            for query in run_concurrently(
                self.spark, *(partial(start_query, feed) for feed in source_dirs)
            ):
                query.awaitTermination()
        for feed in source_dirs:
            self._mark_read(feed, started_at)
        if keep_sample:
            self._renew_sample()

    def read_through(self, feed: Feed) -> datetime | None:
        """Return the start time of the feed's last `catch_up`. All earlier files are ingested."""
        micros = max(map(int, self._progress(feed).names()), default=None)
        return None if micros is None else EPOCH + timedelta(microseconds=micros)

    def serve(self, job: StreamJob) -> None:
        """Run a job until it catches up with the tables, then finalize fully ingested deliveries."""
        # Read the high-water marks first so the job is guaranteed to see all the data they cover.
        high_water_marks = [self.read_through(feed) for feed in job.reads]
        job.catch_up(self.streams(job.reads, job.needs_arrival_order))
        if None not in high_water_marks:
            job.settle(min(high_water_marks))

    def exists(self) -> bool:
        """Return whether ingestion has ever run for this path."""
        return Folder(self.spark, f"{self.path}/checkpoints").exists()

    def read(self, feed: Feed) -> DataFrame:
        """Read a snapshot of a feed's table. Files ingested later are not included."""
        return self.spark.read.schema(feed.stored_schema).parquet(
            self._table_path(feed)
        )

    def row_counts(self) -> DataFrame:
        """Return the current row count (`rows_total`) for each `feed`."""
        row_count = count("*").alias("rows_total")
        return union_feed_checks(
            BOTH_FEEDS, lambda feed: self.read(feed).agg(row_count)
        )

    def feeds(
        self, as_of: Instant | None = None, feeds: Sequence[Feed] = BOTH_FEEDS
    ) -> Feeds:
        """Return the tables as input for batch analyses."""
        return Feeds.of(
            {feed: self.read(feed) for feed in feeds}, as_of, self._stored_slicing()
        )

    def streams(
        self, feeds: Sequence[Feed] = BOTH_FEEDS, ordered: bool = False
    ) -> Feeds:
        """Return the tables as streaming sources for downstream jobs.

        Files within one ingestion batch are not in arrival order. Micro-batches are therefore
        either bounded in size or, if `ordered`, made up of whole ingestion batches.
        """
        return Feeds.of({feed: self._stream(feed, ordered) for feed in feeds})

    def _stream(self, feed: Feed, ordered: bool) -> DataFrame:
        reader = (
            self.spark.readStream if ordered else create_event_reader(self.spark, feed)
        )
        return reader.schema(feed.stored_schema).parquet(self._table_path(feed))

    def _progress(self, feed: Feed) -> Folder:
        """Return the directory whose one marker file is named for `read_through` in microseconds."""
        return Folder(self.spark, f"{self.path}/progress/{feed.name}")

    def _mark_read(self, feed: Feed, high_water_mark: datetime) -> None:
        progress_dir = self._progress(feed)
        marker_name = str(to_micros(high_water_mark))
        if existing_markers := progress_dir.names():
            progress_dir.rename(existing_markers[0], marker_name)
        else:
            progress_dir.touch(marker_name)

    def _renew_sample(self) -> None:
        """Resample if the tables have grown enough, using their size in bytes as the batch ID."""
        sizes = {
            feed: Folder(self.spark, self._table_path(feed)).size()
            for feed in BOTH_FEEDS
        }
        if sum(sizes.values()) > _SAMPLE_GROWTH * (self._samples.last_batch() or 0):
            tables = [self.read(feed) for feed, size in sizes.items() if size]
            sample = Sample.draw(tables, "service_id", "time")
            rows = [(*row, sample.weight) for row in sample.rows]
            sample_df = self.spark.createDataFrame(rows, self._samples.schema).coalesce(
                1
            )
            self._samples.append(sum(sizes.values()), sample_df)

    def _stored_slicing(self) -> Slicing | None:
        if (last_batch_id := self._samples.last_batch()) is None:
            return None
        rows = self._samples.batch(last_batch_id).collect()
        sample = Sample([row[:2] for row in rows], rows[0].weight if rows else 1.0)
        return Slicing.of(self.spark, "service_id", sample)

    def _table_path(self, feed: Feed) -> str:
        return f"{self.path}/{feed.name}"
