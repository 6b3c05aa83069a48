"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linewatch.feeds import Feeds
from linewatch.functions.instants import Instant
from linewatch.schemas import MONITORING, Feed
from linewatch.session import get_shuffle_partitions, tuned_conf
from linewatch.sources.batch_log import sole_writer
from linewatch.sources.scratch import scratch_scope

# Session config key: maximum bytes of stored events read per feed in one micro-batch.
BATCH_BYTES_CONF = "spark.linewatch.batchBytes"
_BATCH_BYTES_PER_TASK = 32 << 20


def create_event_reader(spark: SparkSession, feed: Feed) -> DataStreamReader:
    """Create a stream reader that consumes stored events in size-limited batches, oldest first."""
    max_bytes = spark.conf.get(
        BATCH_BYTES_CONF, None
    ) or _BATCH_BYTES_PER_TASK * get_shuffle_partitions(spark)
    return spark.readStream.schema(feed.stored_schema).option(
        "maxBytesPerTrigger", max_bytes
    )


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger of `every` (e.g. "5 minutes"), or `availableNow` if unset."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that update stored tables after each micro-batch.

    The tables and checkpoint are stored under `path`. A new instance with the same path resumes
    from the checkpoint.
    """

    reads: tuple[Feed, ...] = (MONITORING,)
    output_mode = "append"
    # Whether correctness requires each feed to be processed in arrival order.
    needs_arrival_order = False
    # Default Spark config for the query. Values set on the session take precedence.
    query_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, feeds: Feeds, every: str | None = None) -> StreamingQuery:
        """Start the streaming query. Without `every`, it stops once it has caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), sole_writer():
                self.update(batch_df, batch_id)

        writer = (
            self.prepare(feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.path}/checkpoint")
        )
        with tuned_conf(self.spark, self.query_settings):
            return with_trigger(writer, every).start()

    def catch_up(self, feeds: Feeds) -> None:
        """Process all data that has arrived since the last run."""
        self.start(feeds).awaitTermination()

    def settle(self, cutoff: Instant | None = None) -> None:
        """Mark deliveries through `cutoff` (default: all) as complete. Stop the job first.

        This is a no-op unless the job buffers rows until their delivery is complete.
        """

    def prepare(self, feeds: Feeds) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `update`."""
        return feeds.reports.select(MONITORING.columns)

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Must be idempotent, since the batch is replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed batch."""
