"""Mitigate skew by range-partitioning hot keys on time, so no task sorts all rows of a hot key.

A window partitioned by service puts a trunk line with a third of all reports into one task.
Random salting would break the ordering that the window needs. Instead, a hot key's timeline is
split into slices, each slice is processed independently, and the operators reconcile the few rows
at the slice boundaries. Every other key is a single slice.

Slice boundaries are estimated from a sample. They affect only how rows are partitioned: every
slicing gives the same result.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, lit, when, xxhash64

from linewatch.operators.grid import Grid
from linewatch.operators.sampling import Sample
from linewatch.session import get_shuffle_partitions

SLICE = "_slice"
_SORT_PREFIX = "_sort_prefix"

# A key is hot if it alone would give a task this many times the average load, or has this share
# of all rows. Below the minimum row count, sorting it is faster than reconciling its slices.
_HOT_KEY_TASK_LOAD_FACTOR = 1.5
_HOT_KEY_SHARE = 0.2
_MIN_HOT_KEY_ROWS = 100_000

# Session config that overrides the thresholds above: any key with at least this many rows is hot.
HOT_KEY_ROWS_CONF = "spark.linewatch.busyKeyRows"

# Key counts below this threshold may be sampling noise.
_MIN_SAMPLE_HITS = 10


@dataclass(frozen=True, eq=False)
class Slicing:
    """A hot-key predicate (`busy`) and the `grid` that assigns those keys' rows to slices.

    `piled` indicates that very many rows share one key and position, as when a collector resends
    a report repeatedly. Slicing cannot split those, so they are deduplicated before the shuffle.
    """

    keys: tuple[str, ...]
    busy: Column | None = None
    grid: Grid | None = None
    piled: bool = False

    @classmethod
    def measure(
        cls, key_col: str | None, position_col: str, *dfs: DataFrame
    ) -> "Slicing":
        """Detect hot keys in the union of the DataFrames. Runs up to two small Spark jobs.

        Without a key column, all rows form a single sequence.
        """
        min_rows, _ = _get_hot_key_thresholds(spark := dfs[0].sparkSession)
        return cls.of(
            spark,
            key_col,
            Sample.draw(list(dfs), key_col, position_col, unless_under=min_rows),
        )

    @classmethod
    def of(cls, spark: SparkSession, key_col: str | None, sample: Sample) -> "Slicing":
        """Detect hot keys in a sample, whose size bounds their number. Runs no Spark job."""
        keys = () if key_col is None else (key_col,)
        min_rows, min_share = _get_hot_key_thresholds(spark)
        threshold = max(
            min_rows / sample.weight, min_share * len(sample.rows), _MIN_SAMPLE_HITS
        )
        key_counts = Counter(key for key, _ in sample.rows)
        hot_keys = {key for key, count in key_counts.items() if count >= threshold}
        if not hot_keys:
            return cls(keys)

        # The square root balances rows per slice against the number of boundaries to reconcile.
        num_slices = math.sqrt(max(key_counts.values()) * sample.weight)
        return cls(
            keys,
            busy=lit(True) if key_col is None else _null_safe_isin(key_col, hot_keys),
            grid=Grid.fit(
                [pos for key, pos in sample.rows if key in hot_keys], num_slices
            ),
            piled=max(Counter(sample.rows).values()) >= threshold,
        )

    @classmethod
    def along(cls, position_col: str, df: DataFrame) -> "Slicing":
        """Build a slicing for rows that form a single sequence, without a partition key."""
        return cls.measure(None, position_col, df)

    @property
    def cuts(self) -> bool:
        """Whether any key is split into slices."""
        return self.busy is not None

    def slice_of(self, position_col: str) -> Column:
        """Return the slice index of a position; null maps to the key's last slice."""
        if not self.cuts:
            return lit(0)
        return when(self.busy, self.grid.cell(position_col)).otherwise(0)

    def unpile(self, df: DataFrame) -> DataFrame:
        """Deduplicate before the shuffle if there are enough duplicates to overload a task."""
        return df.distinct() if self.piled else df

    def spread(self, df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Repartition by key and `SLICE`, and return the DataFrame with a matching window spec."""
        partition_cols = [*self.keys, SLICE] if self.cuts else self.keys
        if not partition_cols:
            return df, Window.partitionBy()
        # Where it can, Spark sorts on an eight-byte prefix of the first column. Most IDs share
        # that prefix, so the window's first column is a hash, which is added after the shuffle.
        shuffled_df = df.repartition(*partition_cols).withColumn(
            _SORT_PREFIX, xxhash64(*partition_cols)
        )
        return shuffled_df, Window.partitionBy(_SORT_PREFIX, *partition_cols)


def drop_slice_columns(df: DataFrame) -> DataFrame:
    """Drop the helper columns used by `Slicing.spread`."""
    return df.drop(SLICE, _SORT_PREFIX)


def _get_hot_key_thresholds(spark: SparkSession) -> tuple[int, float]:
    """Return the minimum row count and share of all rows; a hot key must reach both."""
    if (configured_rows := spark.conf.get(HOT_KEY_ROWS_CONF, None)) is not None:
        return int(configured_rows), 0.0
    return _MIN_HOT_KEY_ROWS, min(
        _HOT_KEY_TASK_LOAD_FACTOR / get_shuffle_partitions(spark), _HOT_KEY_SHARE
    )


def _null_safe_isin(key_col: str, values: set) -> Column:
    """Return an `isin` predicate that treats null as a regular value and is never null itself."""
    is_member = col(key_col).isin(sorted(values - {None}))
    return when(col(key_col).isNull(), None in values).otherwise(is_member)
