"""A table backed by plain Parquet files that supports inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linewatch.sources.batch_log import ALL_DAYS, BatchLog, Days, Transform

WEIGHT = "weight"


def everything(rows: DataFrame) -> DataFrame:
    """Return all rows unchanged (the identity row filter)."""
    return rows


def filter_by_keys(keys_df: DataFrame, *join_keys: str) -> Transform:
    """Return a row filter that semi-joins its input with `keys_df` on `join_keys`."""
    return lambda rows: rows.join(keys_df, list(join_keys), "left_semi")


class ChangeTable:
    """A set of rows, stored as a changelog of numbered batches.

    A change is a row with `weight` 1 (insert) or -1 (retraction); an update is one of each. Write
    cost scales with the number of changes rather than the table size, and consumers can read the
    table incrementally through `changes`. Applying a batch is idempotent.

    A `row_filter` is a function that selects rows by value, such as a filter or a semi-join. It is
    applied to the stored files, so the rest of the table is never shuffled. If `dated_by` is set,
    passing the `days` that contain the selected rows also prunes the other partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self._log = BatchLog(spark, path, f"{schema}, {WEIGHT} bigint", net, dated_by)
        self.columns = self._log.schema.names[:-1]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._log.has(batch_id)

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch, if any."""
        return self._log.last_batch()

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return self.last_batch() is None

    def read(
        self,
        row_filter: Transform = everything,
        before: int | None = None,
        days: Days = ALL_DAYS,
    ) -> DataFrame:
        """Read the matching rows from the latest snapshot, or the one preceding batch `before`."""
        rows = self._picked(row_filter, before, days)
        # Weights within each folder are already consolidated at write time.
        is_consolidated = before is None and self._log.is_one_folder()
        return (rows if is_consolidated else net(rows)).drop(WEIGHT)

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's inserts and retractions as weighted rows."""
        return self._log.batch(batch_id)

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply a batch of weighted inserts and retractions."""
        self._log.append(batch_id, net(changes.select(*self.columns, WEIGHT)))

    def exchange(self, batch_id: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace `old_rows`, read from this table, with `new_rows`, which must be distinct."""
        self.apply(
            batch_id, self._weighted(old_rows, -1).union(self._weighted(new_rows, 1))
        )

    def replace(
        self,
        batch_id: int,
        row_filter: Transform,
        rows: DataFrame,
        days: Days = ALL_DAYS,
    ) -> None:
        """Replace the rows matching `row_filter` with `rows`, which must be distinct."""
        inserts = self._weighted(rows, 1)
        if self.is_new():
            self._log.append(batch_id, inserts)
        else:
            retractions = self._picked(row_filter, None, days).withColumn(
                WEIGHT, -col(WEIGHT)
            )
            self.apply(batch_id, retractions.union(inserts))

    def _weighted(self, rows: DataFrame, weight: int) -> DataFrame:
        return rows.select(*self.columns, lit(weight).alias(WEIGHT))

    def _picked(
        self, row_filter: Transform, before: int | None, days: Days
    ) -> DataFrame:
        return row_filter(self._log.read(before, days)).select(*self.columns, WEIGHT)


def net(changes: DataFrame) -> DataFrame:
    """Consolidate changes by summing the weights of identical rows and dropping zero totals."""
    data_cols = [name for name in changes.columns if name != WEIGHT]
    return (
        changes.groupBy(*data_cols)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
        .where(col(WEIGHT) != 0)
    )
