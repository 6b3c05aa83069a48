"""Small integer state that a job persists between batches."""

from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from linewatch.sources.batch_log import BatchLog

Values = TypeVar("Values", bound=tuple)


class BatchStateStore(Generic[Values]):
    """Persists a named tuple of integers after each batch. A lookup reads only the latest row."""

    def __init__(self, spark: SparkSession, path: str, initial: Values):
        self._initial = initial
        self.log = BatchLog(
            spark, path, ", ".join(f"{name} bigint" for name in initial._fields)
        )

    def before(self, batch_id: int | None = None) -> Values:
        """Return the state before `batch_id`, or the latest state if it is omitted."""
        last_id = self.log.last_batch(before=batch_id)
        return (
            self._initial
            if last_id is None
            else self._initial._make(self.log.batch(last_id).first())
        )

    def advance(
        self, batch_id: int, update_fn: Callable[[Values], Values]
    ) -> tuple[Values, Values]:
        """Update the state for a batch and return (old, new). Replays skip `update_fn`."""
        old_state = self.before(batch_id)
        if self.log.has(batch_id):
            return old_state, self.before(batch_id + 1)
        new_state = update_fn(old_state)
        state_cols = (
            lit(value).alias(name) for name, value in new_state._asdict().items()
        )
        self.log.append(
            batch_id, self.log.spark.range(0, 1, numPartitions=1).select(*state_cols)
        )
        return old_state, new_state
