"""Compute link counts and connected components without materializing all linked pairs.

A node represents an equivalence class of rows. After comparing nodes, a task emits one row of link
statistics per linked node: the number of rows it links to, and the smallest node reachable from it
within the task. A clique of n nodes therefore produces only n output rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfmark.llm.frames import join_aggregate
from shelfmark.sources.storage import store

LINK_STATS_SCHEMA = "node long, n_links long, parent long"
_EDGE_SCHEMA = "node long, parent long"


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge links into the union-find ``roots``; return each index's smallest reachable index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class LinkAccumulator:
    """Accumulate one task's link statistics for ``nodes``, each representing ``copies`` rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._places = np.unique(nodes, return_inverse=True)
        self._copies = copies
        self._roots = np.arange(len(self._nodes))
        self._n_links = np.zeros(len(self._nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links given as pairs of indexes into ``nodes``. Add each link only once."""
        np.add.at(self._n_links, self._places[left], self._copies[right])
        np.add.at(self._n_links, self._places[right], self._copies[left])
        self._roots = _union_trees(self._roots, self._places[left], self._places[right])

    def findings(self) -> pa.RecordBatch:
        """Return one row of link statistics for each node with at least one link."""
        columns = [self._nodes, self._n_links, self._nodes[self._roots]]
        return pa.record_batch(columns, ["node", "n_links", "parent"]).filter(
            self._n_links > 0
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges from each node to its smallest reachable node."""
    edges = [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    if edges:
        nodes, (left, right) = np.unique(np.hstack(edges), return_inverse=True)
        parents = nodes[_union_trees(np.arange(len(nodes)), left, right)]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and that parent is a root."""
    with_loops = edges.union(edges.select("parent", "parent"))
    conflicts = with_loops.groupBy("node").agg(
        (F.min("parent") < F.max("parent")).alias("torn")
    )
    return conflicts.filter("torn").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    ``edges`` connect a ``node`` to a ``parent`` and are first contracted within each partition.
    Iterations then alternate the two steps of Kiveris et al. (2014): point every edge at its
    grandparent, then merge each node's parents, here across a whole partition. Edges are
    partitioned by their larger endpoint, so the root of a huge component is a hot key only in a
    join that adaptive query execution can split.
    """
    edges = edges.select("node", "parent").mapInArrow(_contract_edges, _EDGE_SCHEMA)
    while True:
        edges = store(edges, "component-edges")
        if _is_star_forest(edges):
            return edges.groupBy("node").agg(F.min("parent").alias("root"))
        grandparents = (
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = (
            join_aggregate(edges, grandparents, "parent", "left")
            .select("node", coalesce("grandparent", "parent").alias("parent"))
            .repartition("node")
            .mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )


def linked_classes(classes: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Return ``key``, per-row ``n_links``, ``root`` and ``component_id`` for each linked class.

    ``classes`` has ``key``, ``node``, ``first_id`` (the smallest row id in the class) and
    ``inner_links`` (links per row within the class). Both inputs should already be stored.
    """
    outer_links = link_stats.groupBy("node").agg(F.sum("n_links").alias("outer_links"))
    linked = (
        classes.join(outer_links, "node", "left")
        .join(connected_components(link_stats), "node", "left")
        .select(
            "key",
            "first_id",
            (col("inner_links") + coalesce("outer_links", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
        .filter(col("n_links") > 0)
    )
    linked = store(linked, "linked-classes")
    min_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_aggregate(linked, min_ids, "root").select(
        "key", "n_links", "root", "component_id"
    )
