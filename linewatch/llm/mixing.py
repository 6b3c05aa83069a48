"""Mix sources to target weights by upsampling and downsampling their documents.

    sizes = source_sizes(docs)
    weighted = assign_weights_by_name(sizes, {"books": 3, "web": 1})
    plan = plan_mix(weighted, budget=1e12, max_repeats=4)
    mixed = mix(docs, plan)

There may be as many sources as documents, so the source table is never collected or given a
broadcast hint.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    spark_partition_id,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from linewatch.llm.columns import hashed_fraction, unpack_row, pack_row, word_count
from linewatch.sources.scratch import materialize


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Compute and materialize the total `source_size` per `source`, including the null source.

    `size` defaults to the word count of `text`, but can be any column, such as a token count.
    Null or empty text and null sizes count as 0.
    """
    total = F.sum(word_count("text") if size is None else size)
    return materialize(
        docs.groupBy("source").agg(coalesce(total, lit(0)).alias("source_size"))
    )


def assign_weights_by_name(
    sizes: DataFrame, weights: Mapping[str, float], default: float = 0
) -> DataFrame:
    """Add a `weight` column by source name, using `default` for null and unlisted sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(float(default)))
    return sizes.withColumn("weight", weight)


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign a `weight` to each source round-robin, in code point order with nulls last."""
    order = col("source").asc_nulls_last()
    partitioned = sizes.repartitionByRange(order)
    ranges = materialize(partitioned.withColumn("range", spark_partition_id()))
    preceding_rows = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = (
        ranges.groupBy("range").count().select("range", preceding_rows.alias("start"))
    )
    row_idx = (
        col("start") + row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    )
    weight = lit([float(w) for w in weights])[(row_idx % len(weights)).cast("int")]
    # Safe to broadcast: there is only one offset per partition.
    with_offsets = ranges.join(broadcast(offsets), "range")
    return with_offsets.select("source", "source_size", weight.alias("weight"))


def plan_mix(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Compute the `target` size and sampling `rate` for each weighted source.

    The budget is allocated in proportion to `weight`. Each target is capped at `max_repeats` times
    the source size, and the excess is redistributed until no source exceeds its cap. If all
    sources are capped, the mix stays under budget. Sources with size 0 or without a positive
    weight get a target of 0.
    """
    weight = greatest("weight", lit(0.0))
    weighted = materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    cap = col("source_size") * float(max_repeats)
    target = least(col("weight") * _share_per_weight(weighted, budget, cap), cap)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return weighted.withColumns({"target": target, "rate": rate})


def mix(
    docs: DataFrame, plan: DataFrame, seed: int = 0, key: Column | None = None
) -> DataFrame:
    """Emit floor(rate) copies of each document, plus one with probability rate - floor(rate).

    The extra copy is sampled by hashing `seed` and `key`, which defaults to `document_key`. This
    is deterministic across reruns and task retries, and raising a rate only adds documents. Rows
    keep all their columns and gain a 1-based `copy` column, replacing any existing one.

    The null source is treated like any other, and sources missing from the plan are dropped. Text
    is copied unchanged, even if null or empty. Duplicate rows get the same number of copies.
    Empty input produces empty output.
    """
    sample_hash = hashed_fraction(seed, document_key() if key is None else key)
    packed = docs.select(
        pack_row(), col("source").alias("origin"), sample_hash.alias("lot")
    )
    joined = packed.join(
        plan.select("source", "rate"), col("origin").eqNullSafe(col("source"))
    )
    base_copies = floor("rate")
    n_copies = (
        base_copies + (col("lot") < col("rate") - base_copies).cast("long")
    ).cast("int")
    copy_numbers = when(n_copies > 0, sequence(lit(1), n_copies))
    return unpack_row(joined.withColumn("copy", explode(copy_numbers)), "copy")


def document_key() -> Column:
    """Return the default sampling key: a hash of `doc_id`, or of `text` if the id is null."""
    return xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))


def _share_per_weight(weighted: DataFrame, budget: float, cap: Column) -> float:
    """Compute the budget per unit of weight for uncapped sources by iterative water-filling."""
    share, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * share >= cap)
        n_capped, capped_total, uncapped_weight = weighted.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return share
        share = max(share, (budget - (capped_total or 0)) / uncapped_weight)
        prev_n_capped = n_capped
