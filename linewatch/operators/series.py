"""Helpers for daily or hourly time series, whose size is bounded by their date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from linewatch.session import get_shuffle_partitions

_RANGE_CHUNK_SIZE = 4096


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, spread: bool = False
) -> DataFrame:
    """Explode each row into one row per integer from `first` through `last`, in `output_col`.

    A timestamp from an unset clock can produce a range of millions of periods, so ranges are
    generated in chunks. With `spread`, the chunks are repartitioned across tasks.
    """
    chunk_starts = sequence(first, last, lit(_RANGE_CHUNK_SIZE))
    chunks_df = df.withColumn("_piece", explode(chunk_starts))
    if spread:
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), "_piece"
        )
    chunk_values = sequence(
        "_piece", least(col("_piece") + _RANGE_CHUNK_SIZE - 1, last)
    )
    return chunks_df.withColumn(output_col, explode(chunk_values)).drop("_piece")


def fill_missing_periods(
    df: DataFrame,
    period_col: str,
    keys: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each period number missing from a key's series.

    A series spans its first period to its last, or extends to `through`, which must not precede
    the last. All columns other than the keys and the period are treated as numeric measures.
    """
    measure_cols = [name for name in df.columns if name not in (*keys, period_col)]
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    last = coalesce(next_period - 1, col(period_col) if through is None else through)
    is_original = col("_number") == col(period_col)
    filled_cols = {
        name: when(is_original, col(name)).otherwise(0) for name in measure_cols
    }
    return (
        explode_range(
            df.withColumn("_last", last), "_number", col(period_col), col("_last")
        )
        .withColumns({**filled_cols, period_col: col("_number")})
        .select(*df.columns)
    )
