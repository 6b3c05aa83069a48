"""Approximate equi-depth bucketing of a timestamp or numeric axis."""

import math
from bisect import insort
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Each range adds a term to the expression evaluated for every row of a hot key.
_MAX_RANGES = 16


@dataclass(frozen=True)
class Grid:
    """Numbered cells along an axis. Each range (low, high, cells) has equal-width cells.

    Uniformly distributed rows need a single range. A burst gets its own range of narrow cells,
    and an outlier gets one wide cell.
    """

    stretches: tuple[tuple[float, float, int], ...]

    @classmethod
    def fit(cls, sample: Sequence[float], num_cells: float) -> "Grid":
        """Fit a grid of about `num_cells` cells, each with an equal share of the sample."""
        positions, counts = np.unique(sample, return_counts=True)
        if len(positions) < 2:
            start = float(positions[0]) if len(positions) else 0.0
            return cls(((start, start + 1, 1),))

        # Fit a piecewise linear approximation to the empirical CDF, adding a knot at the largest
        # error until the remaining error is within sampling noise.
        cdf = np.cumsum(counts) / len(sample)
        knots = [0, len(positions) - 1]
        while len(knots) <= _MAX_RANGES:
            errors = np.abs(np.interp(positions, positions[knots], cdf[knots]) - cdf)
            if errors.max() <= 1 / math.sqrt(len(sample)):
                break
            insort(knots, int(errors.argmax()))
        bounds = pairwise(positions[knots].tolist())
        cell_counts = (
            math.ceil(fraction * num_cells) for fraction in np.diff(cdf[knots])
        )
        return cls(
            tuple((low, high, count) for (low, high), count in zip(bounds, cell_counts))
        )

    @property
    def last_cell(self) -> int:
        """The overflow cell for values beyond the last range; cell 0 is the underflow cell."""
        return sum(num_cells + 1 for _, _, num_cells in self.stretches)

    def cell(self, position_col: str) -> Column:
        """Return the cell index of a numeric or timestamp column, non-decreasing in its value.

        Null maps to the last cell, as it represents the end of an open-ended interval.
        """
        bucket_expr = " + ".join(
            f"width_bucket(double(`{position_col}`), {low!r}D, {high!r}D, {num_cells})"
            for low, high, num_cells in self.stretches
        )
        return expr(f"coalesce({bucket_expr}, {self.last_cell})")
