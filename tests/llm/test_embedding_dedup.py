"""Tests for tiled embedding deduplication, checked against all-pairs cosine similarity."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfmark.llm.embedding_dedup import find_near_duplicate_vectors
from shelfmark.llm.principal_axes import fit_principal_axes
from shelfmark.llm.queries import embedding_duplicates
from shelfmark.llm.queries_sql import EMBEDDING_DUPLICATES_SQL
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.graphs import compute_degrees_and_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple], min_cosine: float = 0.98) -> list[tuple]:
    normalized = {
        i: (np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for i, (_, vector, label) in enumerate(rows)
        if label is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    }
    edges = [
        (i, j)
        for i, j in combinations(normalized, 2)
        if normalized[i][1] == normalized[j][1]
        and normalized[i][0] @ normalized[j][0] >= min_cosine
    ]
    ids = [row[0] for row in rows]
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (degree, component_id) in zip(
            ids, compute_degrees_and_components(ids, edges), strict=True
        )
    ]


def generate_random_walk_vectors(dimension: int) -> list[tuple]:
    """Generate vectors by perturbing earlier ones by roughly the similarity threshold's angle."""
    rng = np.random.default_rng(dimension)
    vectors = list(rng.normal(size=(8, dimension)))
    while len(vectors) < 700:
        parent = vectors[rng.integers(len(vectors))]
        step = rng.normal(size=dimension)
        step_scale = (
            rng.uniform(0.1, 0.3) * np.linalg.norm(parent) / np.linalg.norm(step)
        )
        vectors.append((parent + step_scale * step) * rng.uniform(0.5, 2))
    ids = rng.permutation(len(vectors))
    labels = rng.random(len(vectors)) < 0.2
    return [
        (int(vec_id), v.tolist(), int(label))
        for vec_id, v, label in zip(ids, vectors, labels)
    ]


@pytest.mark.parametrize(
    ("dimension", "min_cosine", "tile_vectors"),
    [(3, 0.995, 16), (70, 0.98, 2_048), (40, 0.9, 50)],
)
def test_finds_all_near_duplicate_pairs(table, dimension, min_cosine, tile_vectors):
    rows = generate_random_walk_vectors(dimension)
    result = find_near_duplicate_vectors(
        table(VECTORS_SCHEMA, rows),
        min_cosine=min_cosine,
        tile_numbers=tile_vectors * dimension,
    )
    assert_same_rows(result, brute_force_dedup(rows, min_cosine))


def test_handles_edge_case_rows(table, many_partitions):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    valid = [
        [1.0, 2.0],
        [1e200, 2e200],
        [1e-200, 2e-200],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid * 2 + valid)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 1)]
    rows += [(None, [1.0, 2.01], 0), (None, [5.0, 1.0], 0), *[(33, [0.0, 1.0], 1)] * 2]
    rows += [
        (40, [1.0] * 1_100, 0),
        (41, [1.0] * 1_099 + [2.0], 0),
        (42, [1.0] * 1_099 + [9.0], 0),
    ]
    rows += [(100 + i, [3.0, -1.0], 2) for i in range(200)]
    vectors = table(VECTORS_SCHEMA, rows).withColumns(
        dict.fromkeys(["key", "scope", "kept"], lit(0))
    )
    assert_same_rows(find_near_duplicate_vectors(vectors), brute_force_dedup(rows))


def test_similarity_threshold_is_inclusive(table):
    rows = [
        (1, [7.0, 1.0, 0.0], 0),
        (2, [7.0, 0.0, 1.0], 0),
        (3, [7.0, -1.00001, 0.0], 0),
    ]
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert_same_rows(find_near_duplicate_vectors(table(VECTORS_SCHEMA, rows)), expected)


def test_empty_table_returns_no_rows(table):
    assert find_near_duplicate_vectors(table(VECTORS_SCHEMA, [])).collect() == []


def test_principal_axes_are_sorted_by_descending_variance(table):
    points = np.random.default_rng(0).normal([50, 0, 0], [0.1, 1, 5], (200, 3))
    pca = fit_principal_axes(
        table("embedding array<double>", [(point,) for point in points.tolist()])
    )
    assert np.abs(pca.axes).argmax(axis=0).tolist() == [2, 1, 0]


def test_report_matches_all_pairs_sql(spark, data_dir):
    assert_matches_sql(
        embedding_duplicates(spark, data_dir), data_dir, EMBEDDING_DUPLICATES_SQL
    )
