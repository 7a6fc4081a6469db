"""Distributed PCA of L2-normalized vectors, computed from per-partition partial sums."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from shelfmark.llm.arrays import RaggedArray, concat_ranges

# Cap the rotated dimensions to bound the covariance matrix size. The rest pass through unrotated.
_ROTATED_COMPONENTS = 1_024


def normalize_embeddings(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors, then truncate or zero-pad them to ``width`` columns."""
    vectors = RaggedArray.of_lists(embeddings)
    starts = vectors.offsets[:-1]
    lengths = vectors.lengths
    values = vectors.values.astype(float)
    # Divide by the largest magnitude first to avoid overflow or underflow when squaring.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < clipped_lengths[:, None]] = values[
        concat_ranges(starts, clipped_lengths)
    ]
    return matrix


@dataclass(frozen=True)
class PrincipalAxes:
    """A fitted PCA model: the mean and orthonormal axes, as columns in descending variance order."""

    centre: np.ndarray
    axes: np.ndarray

    def lead(self, embeddings: pa.Array) -> np.ndarray:
        """Project vectors onto the first axis. Results are bit-identical regardless of batching."""
        centred = normalize_embeddings(embeddings, len(self.centre)) - self.centre
        return (centred * self.axes[:, 0]).sum(axis=1)

    def coordinates(self, embeddings: pa.Array, dimension: int) -> np.ndarray:
        """Project vectors of the same ``dimension`` onto all axes, preserving unit-vector distances."""
        n_rotated = len(self.centre)
        matrix = normalize_embeddings(embeddings, max(dimension, n_rotated))
        matrix[:, :n_rotated] = (matrix[:, :n_rotated] - self.centre) @ self.axes
        return matrix


def fit_principal_axes(vectors: DataFrame) -> PrincipalAxes:
    """Fit PCA on the ``embedding`` column. Vectors must be non-null, non-zero and finite."""
    [[n_vectors, max_dimension]] = vectors.agg(
        count("*"), F.max(size("embedding"))
    ).collect()
    width = min(max_dimension or 1, _ROTATED_COMPONENTS)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width + 1, width))
        for batch in batches:
            matrix = normalize_embeddings(batch["embedding"], width)
            sums[:-1] += matrix.T @ matrix
            sums[-1] += matrix.sum(axis=0)
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "cell long, total double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    means = np.zeros((width + 1, width))
    means.ravel()[np.asarray(totals["cell"])] = np.asarray(totals["total"]) / max(
        n_vectors, 1
    )
    _, axes = np.linalg.eigh(means[:-1] - np.outer(means[-1], means[-1]))
    return PrincipalAxes(means[-1], np.ascontiguousarray(axes[:, ::-1]))
