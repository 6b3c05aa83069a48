"""Score documents with a neural language model trained on the same corpus.

Every training token is counted, and training runs for one epoch. Documents are hash-partitioned
into shards. In each round, every task starts from the same model and trains on one shard, then
Spark averages the resulting states. The first round uses a single shard so that all later shards
share one embedding space. After that, the number of shards per round grows geometrically.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linewatch.llm.batches import iter_blocks, lengths_to_offsets, iter_values
from linewatch.llm.lexicon import SYMBOL_TYPE, Lexicon, index_corpus
from linewatch.llm.log_bilinear import LogBilinear, Scorer
from linewatch.sources.scratch import materialize, release

_ROUND_GROWTH_FACTOR = 8
_SYMBOL_BYTES_PER_BLOCK = 1 << 20
_AVERAGING_CHUNKS = 256
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters and per-task shard and block sizes."""

    own_symbols: int = 768
    shared_symbols: int = 256
    context: int = 2
    width: int = 16
    shard_tokens: int = 2_000_000
    block_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Class-based language model: P(token | history) = P(symbol | history) * P(token | symbol).

    The network provides the first factor and the lexicon the second.
    """

    lexicon: Lexicon
    network: LogBilinear
    settings: ModelSettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as held out, with the same output schema as `train_and_score`."""
        blocks = index_corpus(docs, lit(True), self.settings.block_bytes)
        return _scores(self.lexicon.encode(blocks), self)


def train_and_score(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the (`doc_id`, `text`) rows that are not `held_out`, then score all rows.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each
    output row has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and two log10 probabilities of its text: `base_score` from a unigram model
    with add-one smoothing, and `score` from the trained model.

    Null or empty text yields only the end token, and text is never truncated. A null `held_out`
    is treated as false. Duplicate rows and rows with null ids are each counted and scored. Ties
    in word frequency are broken by byte order when assigning symbols. With no training rows, the
    model stays untrained and scores are still finite. Other columns are ignored, and empty input
    produces empty output.
    """
    blocks = index_corpus(docs, held_out, settings.block_bytes)
    lexicon = Lexicon.of(blocks, settings.own_symbols, settings.shared_symbols)
    encoded = materialize(lexicon.encode(blocks))
    release(blocks)
    model = LanguageModel(lexicon, _train(encoded, lexicon, settings), settings)
    return model, _scores(encoded, model)


def _train(
    encoded: DataFrame, lexicon: Lexicon, settings: ModelSettings
) -> LogBilinear:
    network = LogBilinear.untrained(
        lexicon.symbol_tokens, settings.context, settings.width, settings.seed
    )
    n_shards = -(-lexicon.tokens // settings.shard_tokens)
    doc_hash = xxhash64(lit(settings.seed), "doc_id", "salt")
    shard = pmod(doc_hash, lit(n_shards)).cast("int").alias("shard")
    train_docs = encoded.where("NOT held_out").select(
        shard, doc_hash.alias("lot"), "n_tokens", "symbols"
    )
    shard_ids = range(min(1, n_shards))
    while shard_ids:
        train_fn = partial(
            _train_shard, start=network, seen=shard_ids.start * settings.shard_tokens
        )
        shard_states = (
            train_docs.where(col("shard").between(shard_ids[0], shard_ids[-1]))
            .repartitionById(len(shard_ids), "shard")
            .sortWithinPartitions("lot", "symbols")
            .mapInArrow(train_fn, "piece long, tokens double, state array<float>")
        )
        weighted_mean = Summarizer.mean(array_to_vector(col("state")), col("tokens"))
        if chunks := sorted(shard_states.groupBy("piece").agg(weighted_mean).collect()):
            network = network.with_state(
                np.concatenate([chunk.toArray() for _, chunk in chunks])
            )
        shard_ids = range(
            shard_ids.stop,
            min(n_shards, shard_ids.stop + _ROUND_GROWTH_FACTOR * len(shard_ids)),
        )
    return network


def _train_shard(
    batches: Iterable[pa.RecordBatch], start: LogBilinear, seen: int
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the model state in chunks so averaging can run in parallel."""
    network = start.with_state(start.state)
    n_tokens = 0
    for block in iter_blocks(batches, "symbols", _SYMBOL_BYTES_PER_BLOCK):
        histories, symbols = _build_examples(block, network)
        rng = np.random.default_rng(abs(block["lot"][0].as_py()))
        network.learn(histories, symbols, seen + n_tokens, rng)
        n_tokens += len(symbols)
    if n_tokens:
        chunks = np.array_split(
            network.state.ravel(), min(_AVERAGING_CHUNKS, network.state.size)
        )
        weights = np.full(len(chunks), float(n_tokens))
        yield pa.record_batch(
            {"piece": range(len(chunks)), "tokens": weights, "state": chunks}
        )


def _scores(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    scored = encoded.drop("salt").mapInArrow(
        partial(_score_batches, network=model.network), _SCORE_SCHEMA
    )
    train_tokens = lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], network: LogBilinear
) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(network)
    for block in iter_blocks(batches, "symbols", _SYMBOL_BYTES_PER_BLOCK):
        log_probs = scorer.log_probabilities(*_build_examples(block, network)) / np.log(
            10
        )
        symbol_score = np.add.reduceat(
            log_probs, lengths_to_offsets(block["n_tokens"].to_numpy())[:-1]
        )
        score = pa.array(symbol_score + block["share_score"].to_numpy())
        scored = block.drop_columns(["share_score", "symbols"]).append_column(
            "score", score
        )
        yield from scored.to_batches()


def _build_examples(
    block: pa.Table, network: LogBilinear
) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(iter_values(block["symbols"])), SYMBOL_TYPE)
    return network.histories(symbols, block["n_tokens"].to_numpy()), symbols
