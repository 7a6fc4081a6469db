"""Find near-duplicate vectors by cosine similarity, comparing tiles along the principal axes.

Vectors are normalised to unit length, centred, and rotated so that the highest-variance axes come
first. For transformed vectors ``a`` and ``b``::

    cosine = (1 - |a|^2) / 2 + (1 - |b|^2) / 2 + dot(a, b)

The dot product is accumulated starting from the leading axes. Its remainder is bounded by the
product of the two residual norms, so a pair is pruned as soon as it cannot reach the threshold.
Vectors are ranked along the first axis and split into tiles, and tiles too far apart on that axis
are never compared. All bounds are exact, so pruning loses no links. Even a very large label is
distributed across many tasks.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfmark.llm.components import LINK_STATS_SCHEMA, LinkAccumulator, linked_classes
from shelfmark.llm.frames import content_hash
from shelfmark.llm.principal_axes import PrincipalAxes, fit_principal_axes
from shelfmark.operators.bounds import broadcast_if_small, join_lookup
from shelfmark.sources.storage import materialize, store

MIN_COSINE = 0.98
VALUES_PER_TILE = 2**19

_TILE_SCHEMA = (
    "tile long, scope string, low double, high double, "
    "nodes array<long>, copies array<long>, coordinates binary"
)
_NUM_LEADING_AXES = 16
_VECTORS_PER_BLOCK = 256
_CELLS_PER_UNIT = 16
_BINS_PER_UNIT = 1_024

# Allow for rounding error in the rotation and dot product, so pairs exactly at the threshold link.
_ROUNDING_TOLERANCE = 1e-14


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield two tiles' row index pairs with cosine >= ``min_cosine``, in cache-sized blocks."""
    offsets = [0]
    while offsets[-1] < left.shape[1]:
        offsets.append(max(2 * offsets[-1], _NUM_LEADING_AXES))
    left_norms, right_norms = (
        {axis: np.linalg.norm(tile[:, axis:], axis=1) for axis in offsets}
        for tile in (left, right)
    )
    blocks = (
        np.array_split(np.arange(len(tile)), math.ceil(len(tile) / _VECTORS_PER_BLOCK))
        for tile in (left, right)
    )
    for rows, columns in product(*blocks):
        cosines = np.add.outer(
            1 - left_norms[0][rows] ** 2 / 2, -right_norms[0][columns] ** 2 / 2
        )
        for start, stop in pairwise(offsets):
            cosines += left[rows, start:stop] @ right[columns, start:stop].T
            upper_bound = cosines + np.outer(
                left_norms[stop][rows], right_norms[stop][columns]
            )
            is_candidate = upper_bound >= min_cosine - _ROUNDING_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            if not row_mask.any():
                break
            rows = rows[row_mask]
            columns = columns[column_mask]
            cosines = cosines[row_mask][:, column_mask]
        else:
            row_idx, column_idx = np.nonzero(
                cosines >= min_cosine - _ROUNDING_TOLERANCE
            )
            yield np.stack([rows[row_idx], columns[column_idx]])


def _compare_tiles(
    left: pa.StructScalar, right: pa.StructScalar, min_cosine: float
) -> LinkAccumulator:
    def concat_field(name: str) -> np.ndarray:
        return np.concatenate([left[name].values, right[name].values])

    def to_matrix(tile: pa.StructScalar) -> np.ndarray:
        return np.frombuffer(tile["coordinates"].as_py()).reshape(
            len(tile["nodes"]), -1
        )

    accumulator = LinkAccumulator(concat_field("nodes"), concat_field("copies"))
    for pairs in find_similar_pairs(to_matrix(left), to_matrix(right), min_cosine):
        rows, columns = (
            pairs[:, pairs[0] < pairs[1]] if left["tile"] == right["tile"] else pairs
        )
        accumulator.add(rows, len(left["nodes"]) + columns)
    return accumulator


def _build_tiles(
    classes: DataFrame, axes: PrincipalAxes, tile_numbers: int
) -> DataFrame:
    """Build one row per tile: same-scope vectors from ``low`` to ``high`` on the first axis.

    Vectors are ranked using a histogram of that axis, and by hash within each bin. This fills the
    tiles without a sort, however skewed the distribution is.
    """

    @arrow_udf("double")
    def project_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(axes.lead(embeddings))

    def pack_tile(group: pa.Table) -> pa.Table:
        matrix = axes.coordinates(group["embedding"], len(group["embedding"][0]))
        nodes = np.asarray(group["node"])
        return pa.table(
            {
                "tile": [nodes.min()],
                "scope": group["scope"][:1],
                "low": [matrix[:, 0].min()],
                "high": [matrix[:, 0].max()],
                "nodes": [nodes],
                "copies": [np.asarray(group["copies"])],
                "coordinates": [matrix.tobytes()],
            }
        )

    bin_id = floor(project_first_axis("embedding") * _BINS_PER_UNIT).alias("bin")
    binned = classes.select("scope", "node", "copies", "embedding", bin_id)
    cum_count = F.sum("count").over(Window.partitionBy("scope").orderBy("bin"))
    bins = store(
        binned.groupBy("scope", "bin").count().withColumn("end", cum_count),
        "vector-bins",
    )
    rank = col("end") - 1 - pmod(xxhash64("node"), "count")
    tile_size = ceil(tile_numbers / greatest(size("embedding"), lit(len(axes.centre))))
    tiled = join_lookup(binned, bins, ["scope", "bin"]).withColumn(
        "tile", floor(rank / tile_size)
    )
    return tiled.groupBy("scope", "tile").applyInArrow(pack_tile, _TILE_SCHEMA)


def _find_neighbour_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Find pairs of distinct tiles close enough to match, using a band join on the first axis."""
    max_distance = math.sqrt(2 - 2 * (min_cosine - 2 * _ROUNDING_TOLERANCE))

    def to_cell(position: Column) -> Column:
        return floor(position * _CELLS_PER_UNIT)

    upper_bound = col("high") + max_distance
    cells = explode(sequence(to_cell(col("low")), to_cell(upper_bound))).alias("cell")
    sort_key = struct("low", "tile")
    left_tiles = tiles.select(
        "scope", cells, sort_key.alias("first"), upper_bound.alias("limit")
    )
    right_tiles = tiles.select(
        "scope", to_cell(col("low")).alias("cell"), "tile", "low"
    )
    return (
        left_tiles.join(right_tiles, ["scope", "cell"])
        .filter((col("first") < sort_key) & (col("low") <= col("limit")))
        .select(col("first.tile").alias("left_tile"), col("tile").alias("right_tile"))
    )


def _build_tile_pairs(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Pair the ``left`` and ``right`` tiles to compare, shuffling only tiles with a neighbour."""
    payload = struct("tile", "nodes", "copies", "coordinates")
    self_pairs = tiles.select(payload.alias("left"), payload.alias("right"))
    pairs = neighbours = store(
        _find_neighbour_tiles(tiles, min_cosine), "tile-neighbours"
    )
    for side in ("left", "right"):
        join_key = f"{side}_tile"
        tile_ids = broadcast_if_small(
            neighbours.select(col(join_key).alias("tile")).distinct()
        )
        payloads = tiles.join(tile_ids, "tile", "left_semi").select("tile", payload)
        pairs = pairs.join(payloads.toDF(join_key, side).hint("merge"), join_key)
    return self_pairs.union(pairs.select("left", "right"))


def _is_valid_embedding(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(embedding, lambda value: value != 0)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = MIN_COSINE,
    tile_numbers: int = VALUES_PER_TILE,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows directly
    linked), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the
    row has that id). All arithmetic uses double precision. ``tile_numbers``, the number of
    coordinate values per tile, bounds task memory and does not affect the result.

    A row has no links if its label is null, or if its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions do not link. Every row is counted, so
    duplicate rows link to each other, but identical vectors are deduplicated before comparison. A
    null id is the smallest only if the component has no other id. Other columns are ignored, and
    empty input returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1.")
    scope = to_json(struct("label", size("embedding").alias("dimension")))
    is_valid = col("label").isNotNull() & _is_valid_embedding(col("embedding"))
    key = when(is_valid, content_hash(scope, "embedding")).alias("key")
    classes = store(
        vectors.filter(is_valid)
        .groupBy(key, scope.alias("scope"), "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"inner_links": col("copies") - 1, "node": monotonically_increasing_id()}
        ),
        "vector-classes",
    )
    tiles = materialize(
        _build_tiles(classes, fit_principal_axes(classes), tile_numbers)
    )

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"], strict=True):
                yield _compare_tiles(left, right, min_cosine).findings()

    pairs = _build_tile_pairs(tiles, min_cosine)
    link_stats = store(
        pairs.mapInArrow(compare_pairs, LINK_STATS_SCHEMA), "vector-findings"
    )
    component_id = coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id", key)
        .join(linked_classes(classes, link_stats), "key", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )
