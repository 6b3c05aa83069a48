"""Tests for language model scoring: reference counts, gradient checks and held-out evaluation."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linewatch.llm import log_bilinear, queries
from linewatch.llm.lm_scoring import ModelSettings, train_and_score
from linewatch.llm.log_bilinear import LogBilinear, Scorer
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents


def compute_reference_scores(rows, is_held_out) -> list[tuple]:
    tokenized = [(i, (text or "").encode().lower().split()) for i, text in rows]
    docs = [(i, is_held_out(i), [*words, "end"]) for i, words in tokenized]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()

    def compute_unigram_score(tokens: list) -> float:
        return sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    return [
        (
            i,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            compute_unigram_score(tokens),
        )
        for i, held_out, tokens in docs
    ]


def test_query_matches_reference_counts_and_beats_unigram_baseline(
    spark, corpus, medium_dir
):
    scores = queries.language_model_scores(spark, medium_dir)
    rows = corpus.select("doc_id", "text").collect()
    expected = compute_reference_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_rows(scores.drop("score"), expected)
    held_out = scores.where("held_out").collect()
    assert sum(row.base_score < row.score < 0 for row in held_out) > 0.95 * len(
        held_out
    )


@pytest.mark.parametrize("least_held_out", [12, -1])
def test_edge_case_rows(odd_docs, least_held_out):
    held_out = col("doc_id") >= least_held_out
    _, scores = train_and_score(odd_docs, held_out, ModelSettings(block_bytes=100))
    expected = compute_reference_scores(
        EDGE_CASE_DOCUMENTS, lambda i: i is not None and i >= least_held_out
    )
    assert_rows(scores.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scores.collect())


def test_empty_training_set_or_input(spark, no_docs):
    _, scores = train_and_score(make_documents(spark, [(1, "a b")]), lit(True))
    assert_rows(scores.drop("score"), [(1, True, 3, 0, 0, 0.0)])
    assert math.isfinite(scores.first().score)
    assert_rows(train_and_score(no_docs, lit(False))[1], [])


def test_shard_averaging_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(0)

    def make_sequential_words() -> list[str]:
        start = rng.randrange(30)
        return [f"w{(start + step) % 30}" for step in range(100)]

    docs = make_documents(
        spark, [(doc_id, " ".join(make_sequential_words())) for doc_id in range(600)]
    )
    settings = ModelSettings(shard_tokens=5000)
    model, scores = train_and_score(docs, lit(False), settings)
    _, repartitioned_scores = train_and_score(docs.repartition(2), lit(False), settings)
    assert np.allclose(
        collect_sorted_rows(scores),
        collect_sorted_rows(repartitioned_scores),
        rtol=1e-4,
    )

    words = make_sequential_words()
    unseen_docs = make_documents(
        spark, [(1, " ".join(words)), (2, " ".join(rng.sample(words, 100)))]
    )
    ordered, shuffled = sorted(model.score(unseen_docs).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 5 * ordered.score


def test_vocabulary_and_oov_probabilities_sum_to_one(spark):
    training_docs = make_documents(spark, [(1, "a a a a b b b cx cx dx ey")] * 3)
    settings = ModelSettings(own_symbols=2, shared_symbols=1)
    model, _ = train_and_score(training_docs, lit(False), settings)
    # With zeroed embeddings the network ignores context, so a document's tokens are independent.
    state = model.network.state.copy()
    state[0, :-3] = 0
    model = replace(model, network=model.network.with_state(state))
    texts = ["", "a", "b", "cx", "dx", "ey", "unseen"]
    eos_row, *word_rows = sorted(
        model.score(make_documents(spark, list(enumerate(texts)))).collect()
    )
    assert 10**eos_row.score + sum(
        10 ** (row.score - eos_row.score) for row in word_rows
    ) == pytest.approx(1)


def test_network_is_normalized_and_resets_context_between_documents(monkeypatch):
    network = LogBilinear.untrained(np.arange(9), context=3, width=4, seed=0)
    histories = network.histories(np.array([1, 2, 3, 4, 5]), np.array([4, 1]))
    assert histories.tolist() == [[9, 9, 9], [1, 9, 9], [2, 1, 9], [3, 2, 1], [9, 9, 9]]
    monkeypatch.setattr(log_bilinear, "_REMEMBERED_HISTORIES", 3)
    scorer = Scorer(network.with_state(10 * network.state))
    for _ in range(2):
        log_probs = scorer.log_probabilities(
            histories.repeat(9, axis=0), np.tile(np.arange(9), 5)
        )
        assert np.exp(log_probs).reshape(5, 9).sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_nce_gradient_matches_finite_differences():
    network = LogBilinear.untrained(np.arange(5), context=2, width=3, seed=0)
    network = network.with_state(3 * network.state)
    rng = np.random.default_rng(0)
    histories, symbols, noise_samples = (
        rng.integers(0, 5, shape) for shape in ((2, 6, 2), (2, 6), (2, 4))
    )

    def log_likelihood(params: np.ndarray) -> float:
        inputs, positions, targets = np.split(params[:-5].reshape(-1, 3), [6, 12])
        total = 0.0
        for batch, token in np.ndindex(symbols.shape):
            predicted = inputs[histories[batch, token]].ravel() @ positions
            weights = np.exp(targets @ predicted + params[-5:])
            data_probs = weights / (weights + 4 * network.noise)
            total += (
                np.log(data_probs[symbols[batch, token]])
                + np.log(1 - data_probs[noise_samples[batch]]).sum()
            )
        return total

    theta = network.state[0].astype(float)
    numerical_grad = [
        (log_likelihood(theta + h) - log_likelihood(theta)) / 1e-7
        for h in 1e-7 * np.eye(len(theta))
    ]
    assert network.nce_gradient(histories, symbols, noise_samples) == pytest.approx(
        numerical_grad, abs=1e-4
    )
