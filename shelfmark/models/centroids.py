"""Per-partition computations for a k-means iteration.

Centroids have shape (categories, subtopics, terms). An all-zero centroid marks an unused subtopic.
Term counts are non-negative, so the centroid of a subtopic in use is never zero.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extra columns after the last term hold each subtopic's member and reassignment counts.
MEMBER_COUNT_INDEX = -2
REASSIGNED_COUNT_INDEX = -1

# Round distances so that floating-point summation order does not affect tie-breaking.
_DECIMALS = 12


class _UnitVectors:
    """A batch of non-empty, L2-normalised sparse vectors stored in flat arrays."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.categories = batch["category_index"].to_numpy().astype(np.intp)
        self._terms = batch["term_indices"].flatten().to_numpy()
        self._sizes = batch["term_indices"].value_lengths().to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        counts = batch["term_counts"].flatten().to_numpy()
        self.values = counts / np.sqrt(self._per_vector(counts**2)).repeat(self._sizes)

    def _per_vector(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self._starts)

    def cells(self, subtopics: np.ndarray | int, shape: tuple[int, ...]) -> np.ndarray:
        """Return each entry's flat index into a (categories, subtopics, terms) array."""
        row_offsets = (self.categories * shape[1] + subtopics) * shape[2]
        return row_offsets.repeat(self._sizes) + self._terms

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return squared distances to same-category centroids, with shape (vectors, subtopics)."""
        squared_norms = np.einsum("cst,cst->cs", centroids, centroids)
        squared_norms[squared_norms == 0] = np.inf
        dot_products = [
            self._per_vector(
                self.values * centroids.take(self.cells(subtopic, centroids.shape))
            )
            for subtopic in range(centroids.shape[1])
        ]
        distances = (
            1 - 2 * np.column_stack(dot_products) + squared_norms[self.categories]
        )
        return np.maximum(distances.round(_DECIMALS), 0)

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        return self.squared_distances(centroids).argmin(axis=1)


def sum_members(
    batches: Iterator[pa.RecordBatch],
    centroids: np.ndarray,
    previous_centroids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum the vectors assigned to each centroid, and count members and reassigned vectors.

    Yields the non-zero cells of the flattened (categories, subtopics, terms + 2) array.
    """
    totals = np.zeros(np.add(centroids.shape, (0, 0, 2)))
    for batch in batches:
        vectors = _UnitVectors(batch)
        categories = vectors.categories
        subtopics = vectors.nearest(centroids)
        np.add.at(
            totals.reshape(-1), vectors.cells(subtopics, totals.shape), vectors.values
        )
        np.add.at(totals, (categories, subtopics, MEMBER_COUNT_INDEX), 1)
        is_reassigned = subtopics != vectors.nearest(previous_centroids)
        np.add.at(
            totals, (categories, subtopics, REASSIGNED_COUNT_INDEX), is_reassigned
        )
    nonzero_indices = np.flatnonzero(totals)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
    )


def place_members(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, means: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest centroid (``slot``) and its ``distance`` to that cluster's mean."""
    for batch in batches:
        vectors = _UnitVectors(batch)
        slots = vectors.nearest(centroids)
        distances = vectors.squared_distances(means)[np.arange(batch.num_rows), slots]
        assignments = batch.drop_columns(["term_indices", "term_counts"])
        assignments = assignments.append_column("slot", pa.array(slots, pa.int32()))
        yield assignments.append_column("distance", pa.array(np.sqrt(distances)))
