"""Language identification using naive Bayes over byte trigrams of a text's letters."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    desc,
    get,
    lit,
)

from linewatch.llm.batches import group_indices_by_value, iter_values
from linewatch.llm.columns import hashed_fraction, to_utf8_bytes

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fibonacci hashing: multiplying by 2**32 / golden ratio spreads trigrams evenly over the top bits.
_HASH_MULTIPLIER = np.uint32(2654435769)
# Smoothing weight: the fraction of any text assumed to be names, quotations or other foreign text.
_FOREIGN_SHARE = 0.1
_BYTES_PER_CHUNK = 1 << 16
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios per trigram bucket and language, relative to a uniform distribution.

    The last entry in `languages` is `UNDETERMINED`, which has a uniform trigram distribution. It
    scores highest when a text resembles none of the trained languages.
    """

    languages: list[str]
    log_ratios: np.ndarray

    def likelihoods(self, text: str) -> np.ndarray | None:
        """Return per-language likelihoods that sum to 1, or None if the text has no letters."""
        chunk_sums = [
            self.log_ratios.take(chunk, axis=0).sum(axis=0)
            for chunk in _trigram_buckets(text)
        ]
        if not chunk_sums:
            return None
        # Each byte appears in three trigrams, so divide by 3 to avoid overcounting the evidence.
        log_likelihoods = np.sum(chunk_sums, axis=0, dtype=float) / 3
        scaled = np.exp(log_likelihoods - log_likelihoods.max())
        return scaled / scaled.sum()


def train_trigram_model(
    labelled_docs: DataFrame, texts_per_language: int = 2000, max_languages: int = 200
) -> TrigramModel:
    """Train on (`text`, `lang`) rows, keeping the `max_languages` labels with the most texts.

    Samples about `texts_per_language` distinct texts per language by hash, without truncating them.
    Rows with a null or empty label or text are dropped. If no rows remain, the model has no trained
    languages and classifies every text as undetermined.
    """
    valid_docs = labelled_docs.select("lang", "text").where(
        ~col("lang").isin("", UNDETERMINED) & (col("text") != "")
    )
    lang_sizes = valid_docs.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    text_counts = dict(
        sorted(lang_sizes.orderBy(desc("texts"), "lang").limit(max_languages).collect())
    )
    counts = np.zeros((_BUCKETS, len(text_counts) + 1))
    if text_counts:
        label = array_position(lit(list(text_counts)), col("lang")).cast("int") - 1
        sample_key = hashed_fraction(0, "text") * get(
            lit([float(n) for n in text_counts.values()]), label
        )
        sample = valid_docs.where(sample_key < texts_per_language).distinct()
        totals = (
            sample.select(label.alias("label"), to_utf8_bytes("text").alias("text"))
            .mapInArrow(_count_trigrams, "label long, bucket long, count long")
            .groupBy("bucket", "label")
            .sum("count")
        )
        buckets, labels, frequencies = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        counts[buckets, labels] = frequencies
    # Languages with no trigrams, including UNDETERMINED, get a uniform distribution.
    counts[:, ~counts.any(axis=0)] = 1
    ratios = (1 - _FOREIGN_SHARE) * counts / counts.mean(axis=0) + _FOREIGN_SHARE
    return TrigramModel([*text_counts, UNDETERMINED], np.log(ratios, dtype=np.float32))


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, row_indices in group_indices_by_value(
            batch["label"].to_numpy()
        ).items():
            counts = np.zeros(_BUCKETS, np.int64)
            for text in iter_values(batch["text"].take(row_indices)):
                for chunk in _trigram_buckets(text.decode(errors="replace")):
                    np.add.at(counts, chunk, 1)
            buckets = np.flatnonzero(counts)
            labels = np.full(len(buckets), label)
            yield pa.record_batch(
                {"label": labels, "bucket": buckets, "count": counts[buckets]}
            )


def _trigram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield chunks of trigram hash buckets for the lowercased words, joined and padded by spaces."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    for start in range(0, len(text_bytes) - 2, _BYTES_PER_CHUNK):
        chunk = text_bytes[start : start + _BYTES_PER_CHUNK + 2].astype(np.uint32)
        yield (
            chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]
        ) * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS
