"""Small table samples that operators use to decide how to partition their work."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linewatch.session import get_shuffle_partitions

# The sample size scales with the number of shuffle partitions, not with the table size.
_ROWS_PER_TASK = 100
_MIN_SAMPLE_ROWS = 5_000
_MAX_SAMPLE_ROWS = 500_000


@dataclass(frozen=True)
class Sample:
    """Sampled (key, position) pairs, each representing `weight` rows of the table."""

    rows: list[tuple[object, float]]
    weight: float = 1.0

    @classmethod
    def draw(
        cls,
        dfs: list[DataFrame],
        key_col: str | None,
        position_col: str,
        unless_under: int = 0,
    ) -> "Sample":
        """Sample the rows with a non-null position.

        Returns an empty sample if the inputs have fewer than `unless_under` rows in total. The
        DataFrames are counted and then read once, so they should be plain scans.
        """
        total_rows = reduce(
            DataFrame.union, (df.select(position_col) for df in dfs)
        ).count()
        if total_rows == 0 or total_rows < unless_under:
            return cls([])
        fraction = min(1.0, _get_sample_size(dfs[0].sparkSession) / total_rows)
        columns = lit(None) if key_col is None else key_col, col(position_col).cast(
            "double"
        )
        # Sample each DataFrame first so that positions are computed only for the sampled rows.
        samples = (df.sample(fraction, seed=0).select(*columns) for df in dfs)
        sampled_rows = reduce(DataFrame.union, samples).collect()
        return cls(
            [(key, pos) for key, pos in sampled_rows if pos is not None], 1 / fraction
        )

    @property
    def positions(self) -> list[float]:
        return [position for _, position in self.rows]


def _get_sample_size(spark: SparkSession) -> int:
    return min(
        max(get_shuffle_partitions(spark) * _ROWS_PER_TASK, _MIN_SAMPLE_ROWS),
        _MAX_SAMPLE_ROWS,
    )
