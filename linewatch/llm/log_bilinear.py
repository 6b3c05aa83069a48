"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the preceding symbols' embeddings, each multiplied by a
position-specific matrix. A symbol's score is the inner product of its target embedding with that
prediction, plus its bias. Training only discriminates the true symbol from a few noise samples,
so it avoids normalizing over all symbols. Scoring uses the full softmax for exact probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

_LEARNING_RATE = 0.1
_INIT_SCALE = 0.1
_NOISE_SAMPLES = 16
# Number of tokens that share one set of noise samples, so noise can be scored by matrix products.
_TOKENS_PER_DRAW = 64
_MAX_DRAWS_PER_STEP = 64
_STEPS_PER_DOUBLING = 256
_SYMBOLS_PER_BATCH = 1 << 18
_HISTORIES_PER_BATCH = 128
_REMEMBERED_HISTORIES = 1 << 21


@dataclass(frozen=True)
class LogBilinear:
    """A model over symbols 0 to len(noise) - 1. Symbol len(noise) is start-of-text padding.

    `state` has two rows, the flattened parameters and their accumulated squared gradients, so
    that models trained on different data can be averaged as plain vectors.
    """

    noise: np.ndarray
    context: int
    width: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that predicts roughly the unigram distribution for any context."""
        noise = (counts + 1) / (counts + 1).sum()
        n_weights = (2 * len(noise) + 1 + context * width) * width
        weights = np.random.default_rng(seed).normal(0, _INIT_SCALE, n_weights)
        parameters = np.concatenate([weights, np.log(noise)], dtype=np.float32)
        return cls(
            noise, context, width, np.stack([parameters, np.ones_like(parameters)])
        )

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of the given state."""
        return replace(self, state=np.array(state, np.float32).reshape(2, -1))

    def histories(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the context window of each symbol in concatenated texts, most recent first."""
        positions = np.arange(len(symbols)) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        lags = range(1, self.context + 1)
        lagged = (
            np.where(positions < lag, len(self.noise), np.roll(symbols, lag))
            for lag in lags
        )
        return np.stack(list(lagged), axis=1)

    def learn(
        self,
        histories: np.ndarray,
        symbols: np.ndarray,
        seen: int,
        rng: np.random.Generator,
    ) -> None:
        """Run one shuffled AdaGrad epoch in place. `seen` counts examples already trained on."""
        parameters, grad_sq_sum = self.state
        for batch in _iter_warmup_batches(rng.permutation(len(symbols)), seen):
            negatives = rng.choice(
                len(self.noise), (len(batch), _NOISE_SAMPLES), p=self.noise
            )
            gradient = self.nce_gradient(histories[batch], symbols[batch], negatives)
            grad_sq_sum += np.square(gradient)
            parameters += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)

    def nce_gradient(
        self, histories: np.ndarray, symbols: np.ndarray, negatives: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood of classifying true symbols versus noise.

        Each row of `symbols` is contrasted with the noise samples in the same row of `negatives`.
        """
        inputs, positions, targets, biases = self.parts()
        offsets = biases - np.log(negatives.shape[1] * self.noise, dtype=biases.dtype)
        features = inputs.take(histories, axis=0).reshape(*symbols.shape, -1)
        predicted = features @ positions
        pos_targets = targets.take(symbols, axis=0)
        neg_targets = targets.take(negatives, axis=0)

        pos_error = _sigmoid(
            -np.einsum("dtw,dtw->dt", predicted, pos_targets) - offsets[symbols]
        )
        neg_error = _sigmoid(
            predicted @ neg_targets.mT + offsets[negatives][:, None, :]
        )
        grad_predicted = pos_error[..., None] * pos_targets - neg_error @ neg_targets

        n_symbols = len(self.noise)
        gradients = (
            _scatter_add_rows(histories, grad_predicted @ positions.T, n_symbols + 1),
            np.tensordot(features, grad_predicted, axes=([0, 1], [0, 1])),
            _scatter_add_rows(symbols, pos_error[..., None] * predicted, n_symbols)
            - _scatter_add_rows(negatives, neg_error.mT @ predicted, n_symbols),
            _scatter_add_rows(symbols, pos_error, n_symbols)
            - _scatter_add_rows(negatives, neg_error.sum(axis=1), n_symbols),
        )
        return np.concatenate([grad.ravel() for grad in gradients], dtype=biases.dtype)

    def parts(self) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, target embeddings and biases."""
        n_symbols = len(self.noise)
        weights = self.state[0, :-n_symbols].reshape(-1, self.width)
        return [
            *np.split(weights, [n_symbols + 1, len(weights) - n_symbols]),
            self.state[0, -n_symbols:],
        ]


class Scorer:
    """Computes a model's exact probabilities, caching softmax normalizers by history."""

    def __init__(self, model: LogBilinear):
        self._inputs, self._positions, self._targets, self._biases = model.parts()
        self._shape = (len(self._inputs),) * model.context
        self._keys = np.full(_REMEMBERED_HISTORIES, -1)
        self._normalizers = np.zeros(_REMEMBERED_HISTORIES)

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its history."""
        splits = range(_SYMBOLS_PER_BATCH, len(symbols), _SYMBOLS_PER_BATCH)
        log_probs = map(
            self._score_piece, np.split(histories, splits), np.split(symbols, splits)
        )
        return np.concatenate(list(log_probs))

    def _score_piece(self, histories: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys, inverse = np.unique(
            np.ravel_multi_index(histories.T, self._shape), return_inverse=True
        )
        unique_histories = np.stack(np.unravel_index(keys, self._shape), axis=1)
        predicted = (
            self._inputs[unique_histories].reshape(len(keys), -1) @ self._positions
        )

        slots = keys % _REMEMBERED_HISTORIES
        normalizers = self._normalizers[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        for batch in np.split(
            misses, range(_HISTORIES_PER_BATCH, len(misses), _HISTORIES_PER_BATCH)
        ):
            normalizers[batch] = self._log_sums(predicted[batch])
        unique_slots, first = np.unique(slots, return_index=True)
        self._keys[unique_slots], self._normalizers[unique_slots] = (
            keys[first],
            normalizers[first],
        )

        targets = self._targets.take(symbols, axis=0)
        scores = np.einsum("tw,tw->t", predicted.take(inverse, axis=0), targets)
        return scores + self._biases[symbols] - normalizers[inverse]

    def _log_sums(self, predicted: np.ndarray) -> np.ndarray:
        """Compute the log-sum-exp of all symbol scores for each prediction."""
        scores = predicted @ self._targets.T
        scores += self._biases
        max_scores = scores.max(axis=1)
        scores -= max_scores[:, None]
        return max_scores + np.log(np.exp(scores, out=scores).sum(axis=1), dtype=float)


def _iter_warmup_batches(indices: np.ndarray, seen: int) -> Iterator[np.ndarray]:
    """Yield all indices in mini-batches with one row per noise draw, warming up the batch size."""
    while len(indices) >= _TOKENS_PER_DRAW:
        n_draws = 1 + seen // (_STEPS_PER_DOUBLING * _TOKENS_PER_DRAW)
        size = (
            min(n_draws, _MAX_DRAWS_PER_STEP, len(indices) // _TOKENS_PER_DRAW)
            * _TOKENS_PER_DRAW
        )
        yield indices[:size].reshape(-1, _TOKENS_PER_DRAW)
        indices, seen = indices[size:], seen + size
    if len(indices):
        yield indices[None, :]


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Sum `values` by row index into a matrix with `size` rows and return it flattened."""
    width = values.size // row_indices.size
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), values.ravel(), size * width)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
