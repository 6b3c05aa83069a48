"""Bucketing of numeric values into labeled bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def assign_band(
    value: Column, upper_bounds: Mapping[str, int], default_label: str
) -> Column:
    """Return the label of the lowest upper bound greater than `value`, or `default_label`."""
    sorted_labels = sorted(upper_bounds, key=upper_bounds.get)
    return coalesce(
        *(when(value < upper_bounds[label], label) for label in sorted_labels),
        lit(default_label)
    )
