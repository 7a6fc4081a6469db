"""Pure-Python reference implementation of node degrees and connected components."""

from collections.abc import Iterable


def compute_degrees_and_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (degree, minimum id in component) per node. Edges are index pairs into ``ids``."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    min_ids = [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]
    return list(zip(degrees, min_ids, strict=True))
