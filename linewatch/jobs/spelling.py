"""Canonicalize IDs that differ only in case or padding, which would otherwise split a history."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collate, count_if, struct, trim, upper

from linewatch.concurrency import run_concurrently
from linewatch.feeds import union_feed_checks
from linewatch.operators.lookup import join_aggregate
from linewatch.schemas import Feed
from linewatch.sources.parquet import write_table
from linewatch.sources.scratch import materialize, scratch_scope

ID_KINDS = {"service_id": "service", "customer_id": "customer"}


@scratch_scope()
def repair_spellings(events: Mapping[Feed, DataFrame], output_dir: str) -> DataFrame:
    """Write each feed with canonical IDs, and write and return the `repairs` mapping table.

    All rows and all non-ID values are preserved.
    """
    repairs = write_table(misspelled_ids(events), f"{output_dir}/repairs")

    def write_feed(feed: Feed) -> None:
        write_table(
            _apply_canonical_ids(events[feed], repairs), f"{output_dir}/{feed.name}"
        )

    run_concurrently(
        repairs.sparkSession, *(partial(write_feed, feed) for feed in events)
    )
    return repairs


def misspelled_ids(events: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each non-canonical ID `spelling` with its `canonical_id` and row count per feed.

    Spellings of the same `id_kind` match if they are equal after trimming and uppercasing. The
    most frequent one is canonical; ties prefer an unpadded spelling, then the greatest.
    """
    id_occurrences = union_feed_checks(events, lambda feed: _unpivot_ids(events[feed]))
    counts = {
        f"{feed.name}_rows": count_if(col("feed") == feed.name) for feed in events
    }
    trimmed = trim("spelling")
    # Without an explicit collation, uppercasing would depend on the executor's locale.
    normalized = collate(upper(collate(trimmed, "UNICODE")), "UTF8_BINARY")
    spellings = materialize(
        id_occurrences.groupBy("id_kind", "spelling")
        .agg(
            F.count("*").alias("rows"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .where(trimmed != "")
        .withColumn("folded", normalized)
    )
    preferred = F.max(struct("rows", trimmed == col("spelling"), "spelling"))[
        "spelling"
    ]
    canonical = spellings.groupBy("id_kind", "folded").agg(
        preferred.alias("canonical_id")
    )
    return (
        join_aggregate(spellings, canonical, "id_kind", "folded")
        .where(col("spelling") != col("canonical_id"))
        .select("id_kind", "spelling", "canonical_id", *counts)
    )


def _unpivot_ids(df: DataFrame) -> DataFrame:
    id_cols = [
        col(name).alias(kind) for name, kind in ID_KINDS.items() if name in df.columns
    ]
    return df.select(id_cols).unpivot([], None, "id_kind", "spelling")


def _apply_canonical_ids(df: DataFrame, repairs: DataFrame) -> DataFrame:
    repaired = df
    for id_col in filter(ID_KINDS.get, df.columns):
        id_mapping = repairs.where(
            col("id_kind") == ID_KINDS[id_col]
        ).withColumnRenamed("spelling", id_col)
        joined = repaired.join(
            id_mapping.select(id_col, "canonical_id"), id_col, "left"
        )
        repaired = joined.withColumn(id_col, coalesce("canonical_id", id_col)).select(
            df.columns
        )
    return repaired
