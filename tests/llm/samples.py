"""Small synthetic inputs for the tests."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

LONG_TEXT = " ".join(f"Word{number * number % 9973}" for number in range(40_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  Leading,   repeated and trailing spaces  ",
    "It's the SAME text, don't you think? 1234 times!",
    "it's the same\ttext,\ndon't you THINK? 1234 times!",
    "Ünïcode ΟΔΟΣ İstanbul Straße e\u0301 J\u030c \ufb01n 日本語 \U0001f600\u200d\U0001f600",
    "no\xa0break\u3000and\x1cother\x85separators\u2028\x00here\xa0  x",
    "a ▁ marker▁▁inside ▁",
    "special <|endoftext|><|startoftext|>strings <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "line;\r\nends \r\n\r\n" + " " * 70 + "x",
    "ab" * 3000,
    LONG_TEXT,
]

# The edge case texts, plus a duplicate row, an id with two different texts, and null ids.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (7, EDGE_CASE_TEXTS[7]),
    (7, "another text under an id that is taken"),
    (None, "a text without any id at all"),
    (None, None),
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "address block bucket confidence copy count fingerprint host identity ids key language leaf "
    "lot n_tokens origin own rank rate row rule salt score shard size turn verdict with.dot"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns."""
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text`, any `extra_schema` fields and conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"doc_id long, text string{extra_schema}")
    )


def make_vector_table(
    spark: SparkSession, rows: Sequence[tuple], element_type: str
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, vector array<{element_type}>")
    )


def brute_force_top_k(
    rows: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple]:
    """Return (query id, rank, vector id, score) for each query's top `k` by inner product."""
    hits = []
    for query_id, query in queries:
        scores = [
            (-np.dot(query[: len(vector)], vector[: len(query)]).item(), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return hits
