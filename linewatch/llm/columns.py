"""Column expressions shared by several operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
ROW = "row"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary (empty for null) so that tasks can receive malformed UTF-8 safely."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first `://` up to `/`, `?` or `#`; empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to `?` or `#`; empty if the URL is null or lacks `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def hashed_fraction(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def pack_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with intermediate columns."""
    return struct("*").alias(ROW)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the columns packed by `pack_row`, then `result_cols`, which override them by name."""
    input_cols = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col(ROW)[name].alias(name) for name in input_cols), *result_cols)
