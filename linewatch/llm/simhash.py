"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, row_number, struct, xxhash64

from linewatch.llm.batches import iter_values
from linewatch.llm.columns import ROW, unpack_row, to_utf8_bytes, pack_row
from linewatch.llm.pivot_search import BITS, find_spanning_edges
from linewatch.operators.components import connected_components
from linewatch.operators.lookup import join_aggregate
from linewatch.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each (`doc_id`, `text`) row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Only distinct fingerprints are
    searched, so exact duplicates add no search cost.

    Null and empty texts have fingerprint 0 and are linked like any other. Texts are never
    truncated, and duplicate rows are preserved. `component_id` is null only if every id in the
    group is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", fingerprint_col))
    components = materialize(_components(fingerprints, "doc_id", max_distance))
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled = join_aggregate(components, component_ids, "component")
    return fingerprints.join(labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to one row per `near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept. Ties between equal or null ids are broken by a content
    hash, and only one copy of identical rows is kept.
    """
    doc_id = col("doc_id")
    join_keys = {"id_hash": xxhash64(doc_id), "text_hash": xxhash64("text")}
    hashes = [value.alias(name) for name, value in join_keys.items()]
    precedence = struct(doc_id.isNull().alias("nameless"), doc_id, *hashes).alias(
        "precedence"
    )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    components = _components(
        docs.select(precedence, fingerprint_col), "precedence", max_distance
    )
    representatives = components.groupBy("component").agg(F.min("first").alias("first"))
    retained_keys = materialize(
        representatives.select(*(f"first.{name}" for name in join_keys))
    )

    # Spark also applies the one-row limit before the shuffle, and the join reuses that shuffle.
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        xxhash64(col(ROW).cast("string"))
    )
    ranked = docs.select(*hashes, pack_row()).withColumn(
        "turn", row_number().over(dedup_window)
    )
    return unpack_row(
        ranked.where("turn = 1").join(retained_keys, list(join_keys), "left_semi")
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the strict bitwise majority of its shingles' XXH64 hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces. Repeated shingles count each
    time. A text with too few words forms one shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_values(texts)], pa.int64()
        )

    return simhash(to_utf8_bytes(text))


def _components(fingerprints: DataFrame, key: str, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest key as `first` and its `component`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    )
    components = connected_components(find_spanning_edges(distinct, max_distance))
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    majority = np.packbits(2 * bit_counts > num_shingles, bitorder="little")
    return int.from_bytes(majority.tobytes(), "little", signed=True)
