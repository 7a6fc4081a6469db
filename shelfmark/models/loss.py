"""Multinomial logistic loss and gradient on term counts, computed in one Spark job per call.

Spark ML takes the log of a probability, which underflows to zero once a class's logit is about 745
below the maximum. In a large corpus a long, mislabelled article exceeds that gap at the optimum, so
Spark ML sees an infinite loss and stops early. Computing the loss from the logits keeps it finite.

``weights`` has one row per class: its coefficients, followed by its intercept.
"""

import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from shelfmark.models.optimum import Objective

# Serialise this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES_PER_BLOCK = 2**20
_ENTRIES_PER_SLICE = 2**12
_FLAT_COLUMNS = ("labels", "sizes", "terms", "counts")


class _SlicedEllMatrix(NamedTuple):
    """A sliced ELLPACK sparse matrix: rows of similar length are padded into small dense slices."""

    shapes: list[tuple[int, int]]
    columns: np.ndarray
    counts: np.ndarray
    places: np.ndarray


def _flatten_batches(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack each block of at most ``block_rows`` rows into one row of flat arrays."""
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            labels, terms, counts = batch.slice(start, block_rows).columns
            arrays = (labels, terms.value_lengths(), terms.flatten(), counts.flatten())
            packed = [
                [np.asarray(array).astype(np.int32).tobytes()] for array in arrays
            ]
            yield pa.record_batch(packed, list(_FLAT_COLUMNS))


def _build_sliced_matrix(
    row_lengths: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> _SlicedEllMatrix:
    """Build a sliced ELLPACK matrix from row-major entries and the length of each row."""
    alignment = 2 ** np.maximum(np.frexp(row_lengths)[1] - 4, 0)
    widths = -(-row_lengths // alignment) * alignment
    order = np.argsort(widths, kind="stable")
    inverse_order = np.argsort(order)
    offsets = (np.cumsum(widths[order])[inverse_order] - widths) - (
        np.cumsum(row_lengths) - row_lengths
    )
    padded_indices = np.arange(len(columns)) + np.repeat(offsets, row_lengths)

    def pad_entries(entries: np.ndarray) -> np.ndarray:
        result = np.zeros(widths.sum(), np.min_scalar_type(entries.max(initial=0)))
        result[padded_indices] = entries
        return result

    shapes = []
    for width, n_rows in np.column_stack(
        np.unique(widths, return_counts=True)
    ).tolist():
        height = _ENTRIES_PER_SLICE // max(width, 1) + 1
        shapes += [
            (min(height, n_rows - start), width) for start in range(0, n_rows, height)
        ]
    return _SlicedEllMatrix(
        shapes, pad_entries(columns), pad_entries(counts), inverse_order
    )


def _build_block(packed_row: Row, n_terms: int) -> tuple[np.ndarray, tuple, tuple]:
    """Return a block's labels, its document-term matrix and the transpose of that matrix."""
    labels, row_lengths, terms, counts = (
        np.frombuffer(buffer, np.int32) for buffer in packed_row
    )
    order = np.argsort(terms.astype(np.min_scalar_type(n_terms)), kind="stable")
    row_indices = np.repeat(np.arange(len(row_lengths), dtype=np.int32), row_lengths)
    by_term = _build_sliced_matrix(
        np.bincount(terms, minlength=n_terms), row_indices[order], counts[order]
    )
    return (
        labels,
        tuple(_build_sliced_matrix(row_lengths, terms, counts)),
        tuple(by_term),
    )


def _sparse_matmul(matrix: _SlicedEllMatrix, dense: np.ndarray) -> np.ndarray:
    result = np.empty((len(matrix.places), 1, dense.shape[1]))
    row = start = 0
    for height, width in matrix.shapes:
        end = start + height * width
        counts = matrix.counts[start:end].reshape(height, 1, width).astype(np.float64)
        gathered = dense.take(matrix.columns[start:end].reshape(height, width), axis=0)
        np.matmul(counts, gathered, out=result[row : row + height])
        row, start = row + height, end
    return result[:, 0].take(matrix.places, axis=0)


def _sum_loss_and_gradient(
    blocks: Iterable[tuple], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Sum the loss and gradient over ``blocks``, applying ``weights`` to unscaled counts."""
    weights = np.ascontiguousarray(weights.T)
    loss, gradient = 0.0, np.zeros_like(weights)
    for labels, by_article, by_term in blocks:
        label_indices = (np.arange(len(labels)), labels)
        logits = _sparse_matmul(_SlicedEllMatrix(*by_article), weights) + weights[-1]
        logits -= logits.max(axis=1, keepdims=True)
        residuals = np.exp(logits)
        sum_exp = residuals.sum(axis=1, keepdims=True)
        loss += np.log(sum_exp).sum() - logits[label_indices].sum()
        residuals /= sum_exp
        residuals[label_indices] -= 1
        gradient[:-1] += _sparse_matmul(_SlicedEllMatrix(*by_term), residuals)
        gradient[-1] += residuals.sum(axis=0)
    return loss, np.ascontiguousarray(gradient.T)


@contextmanager
def penalized_loss(
    df: DataFrame,
    *,
    size: int,
    classes: int,
    scales: np.ndarray,
    penalty: float,
    depth: int,
) -> Iterator[Objective]:
    """Yield the L2-regularised mean loss over ``size`` rows of (class index, term indices, counts).

    Features are the counts multiplied by ``scales``. Rows are packed once and persisted on the
    executors. Each call computes one gradient per task and tree-reduces them in ``depth`` levels.
    """
    block_rows = _SCORES_PER_BLOCK // classes + 1
    n_terms = len(scales)
    schema = ", ".join(f"{name} binary" for name in _FLAT_COLUMNS)
    renamed = df.toDF("label", "terms", "counts")
    packed = renamed.mapInArrow(
        lambda batches: _flatten_batches(batches, block_rows), schema
    )
    blocks = packed.rdd.map(lambda row: _build_block(row, n_terms)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    scales, penalties = np.append(scales, 1), np.append(np.full(n_terms, penalty), 0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        broadcast_weights = blocks.context.broadcast(weights * scales)
        partial_sums = blocks.mapPartitions(
            lambda partition: [
                _sum_loss_and_gradient(partition, broadcast_weights.value)
            ]
        )
        loss, gradient = partial_sums.treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1]), depth
        )
        broadcast_weights.destroy()
        l2_gradient = penalties * weights
        return (
            float(loss / size + (l2_gradient * weights).sum() / 2),
            gradient * scales / size + l2_gradient,
        )

    try:
        yield objective
    finally:
        blocks.unpersist()
