"""K-means on L2-normalised sparse vectors, fitting many categories in the same passes.

Input rows hold id, category, ``category_index``, ``term_indices`` and ``term_counts``. Each task
sums its vectors per centre across all categories, and only those partial sums are shuffled, so
even a heavily skewed category is distributed across executors. Seeds are sampled by hash, so the
clusters do not depend on partitioning, core count or which categories are fitted together.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, xxhash64

from shelfmark.columns import CATEGORY, ID
from shelfmark.models import centroids
from shelfmark.models.centroids import MEMBER_COUNT_INDEX, REASSIGNED_COUNT_INDEX
from shelfmark.operators.ranking import top_per_group

log = logging.getLogger(__name__)

PLACED_SCHEMA = (
    f"{ID} long, {CATEGORY} string, category_index int, slot int, distance double"
)


class ClusteringResult(NamedTuple):
    """The ``centres`` used to assign articles, and the clusters' ``means`` and ``sizes``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


@contextmanager
def _map_with_centres(
    vectors: DataFrame, map_func: Callable, schema: str, *centres: np.ndarray
) -> Iterator[DataFrame]:
    broadcast_centres = vectors.sparkSession.sparkContext.broadcast(centres)
    try:
        yield vectors.mapInArrow(
            lambda batches: map_func(batches, *broadcast_centres.value), schema
        )
    finally:
        broadcast_centres.destroy()


def _collect_vectors(vectors: DataFrame, selected_ids: DataFrame) -> list[Row]:
    """Collect the vectors for ``selected_ids`` to the driver. There is at most one per centre."""
    return vectors.join(broadcast(selected_ids), ID).collect()


def _set_centre(centres: np.ndarray, cluster_index: int, article: Row) -> None:
    counts = np.array(article.term_counts)
    centres[article.category_index, cluster_index, article.term_indices] = (
        counts / np.linalg.norm(counts)
    )


def seed_centres(
    vectors: DataFrame, shape: tuple[int, int, int], seed: int
) -> np.ndarray:
    """Initialise each category's centres from up to k random articles with distinct directions."""
    # Proportional count vectors have identical ratios, so they hash alike and are deduplicated.
    direction = expr("transform(term_counts, count -> count / term_counts[0])")
    hashed = vectors.withColumn("lot", xxhash64(lit(seed), "term_indices", direction))
    deduplicated = hashed.groupBy("category_index", "lot").agg(F.min(ID).alias(ID))
    sampled = top_per_group(deduplicated, ["category_index"], ["lot"], shape[1], "draw")
    centres = np.zeros(shape)
    for article in _collect_vectors(vectors, sampled.select(ID, "draw")):
        _set_centre(centres, article.draw - 1, article)
    return centres


def _sum_members(
    vectors: DataFrame, centres: np.ndarray, prev_centres: np.ndarray
) -> np.ndarray:
    """Sum vectors per cluster in one pass. See :func:`centroids.sum_members` for the layout."""
    projected = vectors.drop(ID, CATEGORY)
    schema = "cell long, total double"
    with _map_with_centres(
        projected, centroids.sum_members, schema, centres, prev_centres
    ) as partial_sums:
        cell_totals = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
    totals = np.zeros(np.add(centres.shape, (0, 0, 2)))
    totals.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return totals


def _reseed_empty_clusters(
    vectors: DataFrame, centres: np.ndarray, is_empty: np.ndarray
) -> None:
    """Reseed one empty cluster per category with the article farthest from its nearest centre."""
    with _map_with_centres(
        vectors, centroids.place_members, PLACED_SCHEMA, centres, centres
    ) as assignments:
        farthest = top_per_group(
            assignments, ["category_index"], [desc("distance"), ID], 1
        )
        articles = _collect_vectors(vectors, farthest.select(ID))
    for article in articles:
        if is_empty[article.category_index].any():
            _set_centre(centres, is_empty[article.category_index].argmax(), article)


def fit_kmeans(
    vectors: DataFrame,
    initial_centres: np.ndarray,
    tolerance: float,
    max_iterations: int,
    *,
    by_cosine: bool = False,
) -> ClusteringResult:
    """Run Lloyd's algorithm on materialised vectors until every category has converged.

    A category converges once an update would reassign at most a ``tolerance`` fraction of its
    articles. Its result is then final, and its vectors are no longer read. ``by_cosine`` normalises
    the centres to unit length, so a diffuse cluster's low-norm mean does not attract every article.
    """
    is_seeded = initial_centres.any(axis=2)
    result = ClusteringResult(
        np.zeros_like(initial_centres),
        np.zeros_like(initial_centres),
        np.zeros(is_seeded.shape),
    )
    is_active = np.ones(len(initial_centres), bool)
    centres = initial_centres
    totals = _sum_members(vectors, initial_centres, initial_centres)
    for iteration in range(1, max_iterations + 1):
        active_vectors = vectors.filter(
            col("category_index").isin(np.flatnonzero(is_active).tolist())
        )
        sizes = totals[..., MEMBER_COUNT_INDEX]
        sums = totals[..., :MEMBER_COUNT_INDEX]
        divisors = np.linalg.norm(sums, axis=2) if by_cosine else sizes
        new_centres = sums / np.maximum(divisors, 1)[..., None]
        is_empty = is_seeded & (sizes == 0) & is_active[:, None]
        if is_empty.any():
            _reseed_empty_clusters(active_vectors, new_centres, is_empty)
        totals = _sum_members(active_vectors, new_centres, centres)
        within_tolerance = totals[..., REASSIGNED_COUNT_INDEX].sum(
            axis=1
        ) <= tolerance * sizes.sum(axis=1)
        has_converged = is_active & within_tolerance & ~is_empty.any(axis=1)
        means = sums / np.maximum(sizes, 1)[..., None]
        for final, current in zip(result, (centres, means, sizes), strict=True):
            final[has_converged] = current[has_converged]
        is_active &= ~has_converged
        log.info(
            "After pass %d, %d categories have not settled", iteration, is_active.sum()
        )
        if not is_active.any():
            return result
        centres = new_centres
    raise RuntimeError(f"The groups did not settle within {max_iterations} passes.")


def write_cluster_assignments(
    vectors: DataFrame, clustering: ClusteringResult, path: str
) -> None:
    """Append each article's cluster (``slot``) and ``distance`` to the cluster mean to a table."""
    map_func, (centres, means, _) = centroids.place_members, clustering
    with _map_with_centres(
        vectors, map_func, PLACED_SCHEMA, centres, means
    ) as assignments:
        assignments.write.parquet(path, "append")
