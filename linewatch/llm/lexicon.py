"""Exact corpus word counts and encoding of documents as language model symbols (word classes).

Each of the most frequent words, the shortlist, has a dedicated symbol. All other words are hashed
by suffix into shared symbols, whose probability is split among their words by count. This lets a
model with a thousand outputs cover the whole vocabulary as well as out-of-vocabulary words.

The word count table grows with the corpus, so lookups always use a join. Each block of documents
looks up each distinct word once, which greatly reduces the join input and avoids key skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    nvl,
    pmod,
    posexplode,
    substring,
    xxhash64,
)

from linewatch.llm.batches import (
    iter_blocks,
    lengths_to_offsets,
    to_single_list_array,
    pack_ints,
    salt_duplicate_ids,
    iter_rows,
    make_stage_unique_id,
    unpack_ints,
    iter_values,
)
from linewatch.llm.chunks import WordIndex
from linewatch.llm.columns import to_utf8_bytes
from linewatch.sources.scratch import materialize

# End-of-text token. It cannot collide with a word because words are never empty.
END_TOKEN = b""
SYMBOL_TYPE = np.dtype("<u2")

_SUFFIX_BYTES = 2
_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, held_out array<boolean>, lengths binary, codes binary, "
    "words array<struct<word: binary, count: long>>"
)
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
    "share_score double, salt long, symbols binary"
)


def index_corpus(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Tokenize documents and materialize them in blocks, each with its own token dictionary.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with `END_TOKEN`.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        to_utf8_bytes("text").alias("text"),
    )
    return materialize(
        texts.mapInArrow(partial(_index_blocks, size=block_bytes), _BLOCK_SCHEMA)
    )


@dataclass(frozen=True)
class Lexicon:
    """Training vocabulary: the `count` of each `word`, plus token and word totals per symbol."""

    counts: DataFrame
    shortlist: list[bytes]
    symbol_tokens: np.ndarray
    symbol_words: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame, own_symbols: int, shared_symbols: int) -> "Lexicon":
        """Build a lexicon by counting all tokens in the documents that are not held out."""
        if (
            shared_symbols < 1
            or own_symbols + shared_symbols > np.iinfo(SYMBOL_TYPE).max
        ):
            raise ValueError(
                "there must be a shared symbol, and fewer than 65,536 in all"
            )
        train_words = blocks.select(inline("words")).where(col("count") > 0)
        counts = materialize(
            train_words.groupBy("word").agg(F.sum("count").alias("count"))
        )
        top_words = counts.orderBy(desc("count"), "word").limit(own_symbols).collect()
        shortlist = [bytes(row.word) for row in top_words]

        totals = np.zeros((len(shortlist) + shared_symbols, 2), np.int64)
        by_symbol = _with_symbols(counts, shortlist, shared_symbols).groupBy("symbol")
        for symbol, n_tokens, n_words in by_symbol.agg(
            F.sum("count"), count("*")
        ).collect():
            totals[symbol] = n_tokens, n_words
        return cls(counts, shortlist, *totals.T)

    @property
    def tokens(self) -> int:
        return int(self.symbol_tokens.sum())

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Return one row per document with its encoded `symbols` and count-based statistics.

        `share_score` is the log10 probability of the tokens given their symbols. `base_score` is
        their log10 probability under a unigram model with add-one smoothing.
        """
        is_shared = np.arange(len(self.symbol_tokens)) >= len(self.shortlist)
        # Add-one smoothing. Each shared symbol also reserves one count for unseen words.
        smoothed = self.symbol_tokens + self.symbol_words
        symbol_totals = smoothed + is_shared
        total = int(smoothed.sum()) + 1

        block_words = blocks.select(
            "block", posexplode("words.word").alias("code", "word")
        )
        with_counts = block_words.join(self.counts, "word", "left")
        word_stats = _with_symbols(
            with_counts, self.shortlist, int(is_shared.sum())
        ).select(
            col("block").alias("asker"),
            "code",
            "symbol",
            nvl("count", lit(0)).alias("count"),
        )

        def encode_block(block: pa.Table, words: pa.Table) -> pa.Table:
            return _encode_block(block, words.sort_by("code"), symbol_totals, total)

        cogrouped = (
            blocks.drop("words").groupBy("block").cogroup(word_stats.groupBy("asker"))
        )
        return cogrouped.applyInArrow(encode_block, _ENCODED_SCHEMA)


def _with_symbols(
    words: DataFrame, shortlist: list[bytes], shared_symbols: int
) -> DataFrame:
    shortlist_df = words.sparkSession.createDataFrame(
        pa.table(
            {"word": pa.array(shortlist, pa.binary()), "own": np.arange(len(shortlist))}
        )
    )
    suffix = substring("word", -_SUFFIX_BYTES, _SUFFIX_BYTES)
    hashed_symbol = len(shortlist) + pmod(xxhash64(suffix), lit(shared_symbols))
    # Safe to broadcast: the shortlist has fewer than 65,536 words.
    joined = words.join(broadcast(shortlist_df), "word", "left")
    return joined.withColumn("symbol", coalesce("own", hashed_symbol).cast("int"))


def _index_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block_idx, block in enumerate(iter_blocks(batches, "text", size)):
        texts = iter_values(block["text"])
        index = WordIndex.of(
            (b" ".join([*text.lower().split(), END_TOKEN]) for text in texts), b" "
        )
        index = index.reordered(index.frequent_first())
        train_mask = np.repeat(~block["held_out"].to_numpy(), index.lengths)
        counts = np.bincount(index.codes[train_mask], minlength=len(index.words))
        words = pa.StructArray.from_arrays([index.words, counts], ["word", "count"])
        yield pa.record_batch(
            {
                "block": [make_stage_unique_id(block_idx)],
                "doc_ids": to_single_list_array(block["doc_id"].combine_chunks()),
                "held_out": to_single_list_array(block["held_out"].combine_chunks()),
                "lengths": [pack_ints(index.lengths)],
                "codes": [pack_ints(index.codes)],
                "words": to_single_list_array(words),
            }
        )


def _encode_block(
    blocks: pa.Table, words: pa.Table, symbol_totals: np.ndarray, total: int
) -> pa.Table:
    (block,) = iter_rows(blocks.to_batches())
    codes = unpack_ints(block["codes"])
    offsets = lengths_to_offsets(unpack_ints(block["lengths"]))
    counts = words["count"].to_numpy()
    symbols = words["symbol"].to_numpy()

    def sum_by_document(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[codes], offsets[:-1])

    sequences = np.split(symbols.astype(SYMBOL_TYPE)[codes], offsets[1:-1])
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "held_out": block["held_out"].values,
            "n_tokens": np.diff(offsets),
            "n_known": sum_by_document(np.minimum(counts, 1)),
            "base_score": sum_by_document(np.log10((counts + 1) / total)),
            "share_score": sum_by_document(
                np.log10((counts + 1) / symbol_totals[symbols])
            ),
            "salt": salt_duplicate_ids(block["doc_ids"].values, block["block"].as_py()),
            "symbols": [sequence.tobytes() for sequence in sequences],
        }
    )
