"""Column expressions for splitting CSV text into lines and fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    split,
    substr,
    trim,
    when,
)

BYTE_ORDER_MARK = "\ufeff"


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. The feeds equate the two, as CSV cannot distinguish them."""
    return when(text != "", text)


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, stripping any leading byte-order mark."""
    body = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2)))
    return split(body.otherwise(content), r"\r?\n")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes but preserving whitespace.

    Unlike `from_csv`, this preserves the field count, so a missing last field can be
    distinguished from an empty one.
    """
    # Group 1 captures the optional opening quote; only quoted fields may contain commas.
    field_pattern = r'\G("?)((?<=")[^"]*|[^,]*)\1,'
    return regexp_extract_all(concat(line, lit(",")), lit(field_pattern), 2)


def split_leading_fields(line: Column, num_fields: int) -> Column:
    """Split a line more cheaply than `split_fields`, matching it on the first `num_fields`."""
    return when(line.contains('"'), split_fields(line)).otherwise(
        split(line, ",", num_fields + 1)
    )
