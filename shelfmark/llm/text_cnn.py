"""A convolutional text classifier in NumPy (based on Kim, 2014).

The model uses hash embeddings, so it needs no vocabulary. Each word vector concatenates rows from
three tables. Two are indexed by word hashes, so a single collision cannot conflate two words. The
third is indexed by a stem hash, so unseen word forms resemble related ones. Filters of several
widths are convolved over the vectors and max-pooled within each passage of a few dozen words. A
logistic output layer takes the max and mean over passages, which capture the strongest local
signal and how widespread it is in the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm.arrays import (
    RaggedArray,
    is_run_start,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from shelfmark.llm.words import hash_words

_NUM_EMBEDDING_TABLES = 3
_KEY_BITS = 21
_STEM_CHARS = 5
_PASSAGE_WORDS = 32
_PASSAGES_PER_BATCH = 1_024
_WORDS_PER_BATCH = 2**18

# Label-neutral pseudo-count of texts used to smooth each word's naive Bayes log-odds.
_PRIOR_TEXTS = 30


@dataclass(frozen=True)
class TextCnnConfig:
    """Architecture and training hyperparameters."""

    table_rows: int = 2**19
    columns_per_table: int = 3
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    epochs: int = 3
    min_steps: int = 200
    texts_per_step: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    word_dropout: float = 0.3
    seed: int = 0


def word_keys(words: pa.Array) -> np.ndarray:
    """Return one int64 key per word, packing a 21-bit hash for each embedding table."""
    stem_hashes = hash_words(pc.utf8_slice_codeunits(words, 0, _STEM_CHARS))
    return (hash_words(words) >> 22 << _KEY_BITS | stem_hashes >> 43).astype(np.int64)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits.astype(float) / 2)) / 2


class TextCnn:
    """Text CNN model. Input batches consist of word ``keys`` and ``codes`` that index into them."""

    def __init__(self, settings: TextCnnConfig) -> None:
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        shape = (_NUM_EMBEDDING_TABLES, settings.table_rows, settings.columns_per_table)
        self.embeddings = np.zeros(shape, np.float32)
        # All filters are stored at the maximum width, with unused taps masked to zero.
        self.taps = (np.arange(widths.max())[:, None] < widths)[:, None, :]
        shape = (
            widths.max(),
            _NUM_EMBEDDING_TABLES * settings.columns_per_table,
            len(widths),
        )
        self.filters = (rng.normal(0, 0.1, shape) * self.taps).astype(np.float32)
        self.biases = np.zeros(len(widths), np.float32)
        self.output = rng.normal(0, 0.1, 2 * len(widths)).astype(np.float32)
        self.intercept = np.zeros(1, np.float32)

    def rows(self, keys: np.ndarray) -> list[np.ndarray]:
        """Return each word's row index in each embedding table."""
        n_rows = self.embeddings.shape[1]
        return [
            (keys >> _KEY_BITS * table) % 2**_KEY_BITS % n_rows
            for table in range(_NUM_EMBEDDING_TABLES)
        ]

    def _vectors(self, keys: np.ndarray) -> np.ndarray:
        """Look up each word's embedding and append a zero vector for padding."""
        table_vectors = [
            table[rows] for table, rows in zip(self.embeddings, self.rows(keys))
        ]
        return np.pad(np.hstack(table_vectors), ((0, 1), (0, 0)))

    def _passages(
        self, codes: RaggedArray, pad_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes as a (position, passage) array, and the passage count per text.

        Passages overlap by the maximum filter width minus one, so every window is covered.
        """
        overlap = len(self.filters) - 1
        counts = np.maximum(-(-codes.lengths // _PASSAGE_WORDS), 1)
        padded = codes.padded(counts * _PASSAGE_WORDS + overlap, pad_index)
        passage_offsets = _PASSAGE_WORDS * concat_ranges(np.zeros_like(counts), counts)
        starts = np.repeat(padded.offsets[:-1], counts) + passage_offsets
        return (
            padded.values[np.add.outer(np.arange(_PASSAGE_WORDS + overlap), starts)],
            counts,
        )

    def _convolve(self, vectors: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (position, passage, filter)."""
        inputs = vectors.take(passages, axis=0)
        outputs = np.zeros(
            (_PASSAGE_WORDS * passages.shape[1], len(self.biases)), np.float32
        )
        for tap, weights in enumerate(self.filters):
            outputs += (
                inputs[tap : tap + _PASSAGE_WORDS].reshape(len(outputs), -1) @ weights
            )
        return outputs.reshape(_PASSAGE_WORDS, -1, len(self.biases))

    def _pool(
        self, maxima: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-passage ReLU activations and per-text max- and mean-pooled features."""
        activations = np.maximum(maxima + self.biases, 0)
        starts = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(activations, starts) / counts[:, None]
        return activations, np.hstack([np.maximum.reduceat(activations, starts), means])

    @staticmethod
    def _strips(passages: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            passages, math.ceil(passages.shape[1] / _PASSAGES_PER_BATCH), axis=1
        )

    def predict(self, keys: np.ndarray, codes: RaggedArray) -> np.ndarray:
        """Return the positive-class probability for each text."""
        vectors, (passages, counts) = self._vectors(keys), self._passages(
            codes, len(keys)
        )
        maxima = [
            self._convolve(vectors, batch).max(axis=0)
            for batch in self._strips(passages)
        ]
        return _sigmoid(
            self._pool(np.vstack(maxima), counts)[1] @ self.output + self.intercept
        )

    def gradients(
        self,
        keys: np.ndarray,
        codes: RaggedArray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Compute weighted log-loss gradients for the dense parameters and word embeddings."""
        vectors, (passages, counts) = self._vectors(keys), self._passages(
            codes, len(keys)
        )
        conv_outputs = (
            self._convolve(vectors, batch) for batch in self._strips(passages)
        )
        pooled = [(batch.max(axis=0), batch.argmax(axis=0)) for batch in conv_outputs]
        maxima, max_positions = map(np.vstack, zip(*pooled))
        activations, features = self._pool(maxima, counts)
        errors = weights * (_sigmoid(features @ self.output + self.intercept) - labels)

        text_indices = np.repeat(np.arange(len(counts)), counts)
        max_weights, mean_weights = np.split(self.output, 2)
        is_max = activations == np.hsplit(features, 2)[0][text_indices]
        n_ties = np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1])[text_indices]
        slopes = (
            max_weights * is_max / n_ties + mean_weights / counts[text_indices, None]
        )
        pool_grads = (errors[text_indices, None] * slopes * (activations > 0)).astype(
            np.float32
        )

        filter_grads = np.zeros_like(self.filters)
        word_grads = np.zeros(vectors.shape[::-1])
        for tap, tap_weights in enumerate(self.filters):
            words = passages[
                max_positions + tap, np.arange(len(max_positions))[:, None]
            ]
            filter_grads[tap] = np.einsum(
                "pfd,pf->df", vectors.take(words, axis=0), pool_grads
            )
            for grad, dim_weights in zip(word_grads, tap_weights):
                grad += np.bincount(
                    words.ravel(), (pool_grads * dim_weights).ravel(), len(grad)
                )
        dense_grads = {
            "filters": filter_grads * self.taps,
            "biases": pool_grads.sum(axis=0),
            "output": errors @ features,
            "intercept": errors.sum(keepdims=True),
        }
        return dense_grads, word_grads.T[:-1]


def _init_from_naive_bayes(
    model: TextCnn,
    keys: np.ndarray,
    codes: RaggedArray,
    labels: np.ndarray,
    settings: TextCnnConfig,
) -> None:
    """Initialise one column per table with naive Bayes log-odds, and set the filters to use it.

    Max pooling only propagates gradients to the words it selects. With random initialisation, it
    would rarely select the few informative words in a long text.
    """
    n_rows = settings.table_rows
    for table, rows in zip(model.embeddings, model.rows(keys), strict=True):
        negative, positive = doc_freqs = np.zeros((2, n_rows), np.int64)
        for chunk in batch_slices(codes.lengths, _WORDS_PER_BATCH):
            batch = codes.take(np.arange(chunk.start, chunk.stop))
            pairs = np.sort(batch.owners * n_rows + rows[batch.values])
            text_indices, row_indices = np.divmod(pairs[is_run_start(pairs)], n_rows)
            np.add.at(
                doc_freqs.reshape(-1),
                labels[chunk][text_indices] * n_rows + row_indices,
                1,
            )
        base_rate = (positive.sum() + 1) / (doc_freqs.sum() + 2)
        odds = (positive / base_rate + _PRIOR_TEXTS) / (
            negative / (1 - base_rate) + _PRIOR_TEXTS
        )
        table[:, 0] = np.log(odds)
    # Each filter initially averages the log-odds over its window, with a per-filter threshold.
    averaging_kernel = model.taps / model.taps.sum(axis=0) / _NUM_EMBEDDING_TABLES
    model.filters[:, :: settings.columns_per_table] += averaging_kernel
    model.biases -= np.tile(
        np.linspace(0, 1, settings.filters_per_width), len(settings.widths)
    )
    model.output += 4 / len(model.output)


class _Optimiser:
    """Adam for the dense parameters and row-wise AdaGrad for the embedding tables."""

    def __init__(self, model: TextCnn, settings: TextCnnConfig, n_steps: int) -> None:
        self._network = model
        self._settings = settings
        self._n_steps = n_steps
        self._means: dict[str, np.ndarray] = {}
        self._squares: dict[str, np.ndarray] = {}
        self._row_squares = np.full(model.embeddings.shape[:2], 1e-4, np.float32)

    def update_dense(self, gradients: dict[str, np.ndarray], step: int) -> None:
        rate = self._settings.learning_rate * (1 - step / self._n_steps)
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means.get(name, 0) + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares.get(name, 0) + 0.01 * gradient**2
            scale = np.sqrt(self._squares[name] / (1 - 0.99 ** (step + 1))) + 1e-8
            getattr(self._network, name)[:] -= rate * self._means[name] / scale

    def update_words(self, keys: np.ndarray, gradients: np.ndarray) -> None:
        updates = zip(
            self._network.rows(keys),
            np.hsplit(gradients, _NUM_EMBEDDING_TABLES),
            strict=True,
        )
        for table, (rows, gradient) in enumerate(updates):
            self._row_squares[table, rows] += (gradient**2).sum(axis=1)
            rates = self._settings.embedding_rate / np.sqrt(
                self._row_squares[table, rows]
            )
            self._network.embeddings[table, rows] -= rates[:, None] * gradient


def train(
    keys: np.ndarray,
    codes: RaggedArray,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: TextCnnConfig,
) -> TextCnn:
    """Train a model on encoded texts with 0/1 labels and sample weights normalised to mean 1.

    Word dropout prevents the model from memorising a text through one of its rare words.
    If either class has no examples, the model predicts the smoothed base rate for every text.
    """
    model = TextCnn(settings)
    rng = np.random.default_rng(settings.seed)
    positive_weight = weights @ labels
    model.intercept[:] = np.log(
        (positive_weight + 0.1) / (len(labels) - positive_weight + 1)
    )
    if labels.all() or not labels.any():
        model.output[:] = 0
        return model

    _init_from_naive_bayes(model, keys, codes, labels, settings)
    batch_size = min(settings.texts_per_step, len(labels))
    n_steps = max(settings.min_steps, settings.epochs * len(labels) // batch_size)
    optimiser = _Optimiser(model, settings, n_steps)
    for step in range(n_steps):
        indices = rng.choice(len(labels), batch_size, replace=False)
        batch = codes.take(indices)
        batch = batch.keep(rng.random(len(batch.values)) >= settings.word_dropout)
        words, local_codes = np.unique(batch.values, return_inverse=True)
        dense_grads, word_grads = model.gradients(
            keys[words],
            RaggedArray(local_codes, batch.offsets),
            labels[indices],
            weights[indices] / batch_size,
        )
        optimiser.update_dense(dense_grads, step)
        optimiser.update_words(keys[words], word_grads)
    return model
