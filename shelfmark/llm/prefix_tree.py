"""A prefix tree for batched similarity search over ordered sets of weighted tokens."""

from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from shelfmark.llm.arrays import RaggedArray, lengths_to_offsets

# Maximum number of cells in the tokens-by-probes membership matrix.
_TABLE_CELLS = 2**24


@dataclass
class _Node:
    """A sequence of tokens shared by all sets in this node's subtree."""

    tokens: np.ndarray
    ending: list[int]
    smallest_size: int
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A compressed trie of sets of ascending token ids. Sets with a common prefix share a path.

    ``weights`` holds the number of shingles each token represents. ``sizes`` holds each set's total
    shingle count, including shingles that are unique to the set and therefore have no token.
    """

    def __init__(
        self, sets: RaggedArray, sizes: np.ndarray, weights: np.ndarray
    ) -> None:
        self._sizes, self._weights = sizes, weights
        rows = [row.tolist() for row in sets]
        set_weights = np.diff(lengths_to_offsets(weights[sets.values])[sets.offsets])
        self._top: list[_Node] = []
        stack = [(self._top, sorted(range(len(rows)), key=rows.__getitem__), 0, 0)]
        while rows and stack:
            siblings, members, start, prefix_weight = stack.pop()
            first, last, stop = rows[members[0]], rows[members[-1]], start
            while stop < len(first) and first[stop] == last[stop]:
                stop += 1
            tokens = np.array(first[start:stop], np.int64)
            prefix_weight += weights[tokens].sum()
            terminal_sets = [member for member in members if len(rows[member]) == stop]
            node = _Node(
                tokens,
                terminal_sets,
                sizes[members].min(),
                set_weights[members].max() - prefix_weight,
            )
            siblings.append(node)
            branches = {
                member: rows[member][stop] for member in members[len(terminal_sets) :]
            }
            for _, branch in groupby(branches, branches.get):
                stack.append((node.children, list(branch), stop, prefix_weight))

    def similar(
        self, probes: RaggedArray, sizes: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a sets-by-probes mask of pairs with Jaccard similarity of at least ``percent``."""
        matches = np.zeros((len(self._sizes), len(probes)), bool)
        batch_size = max(1, _TABLE_CELLS // len(self._weights))
        for start in range(0, len(probes), batch_size):
            indices = np.arange(start, min(start + batch_size, len(probes)))
            matches[:, indices] = self._traverse(
                probes.take(indices), sizes[indices], percent
            )
        return matches

    def _traverse(
        self, probes: RaggedArray, sizes: np.ndarray, percent: int
    ) -> np.ndarray:
        """Traverse the tree once for all probes, tracking their overlap with the current path."""
        n_tokens = len(self._weights)
        probe_indices = probes.owners
        membership = np.zeros((n_tokens, len(probes)), bool)
        membership[probes.values, probe_indices] = True
        flat_indices = probe_indices * n_tokens + probes.values
        cumulative_weights = lengths_to_offsets(self._weights[probes.values])
        weight_at_end = cumulative_weights[probes.offsets[1:]]

        def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (total_size - overlap)

        matches = np.zeros((len(self._sizes), len(probes)), bool)
        all_probes = np.arange(len(probes))
        stack = [(node, all_probes, np.zeros(len(probes))) for node in self._top]
        while stack:
            node, active, overlap = stack.pop()
            weights = self._weights[node.tokens].astype(float)
            overlap = overlap + weights @ membership[node.tokens].take(active, axis=1)
            for member in node.ending:
                matches[member, active] = meets_threshold(
                    overlap, sizes[active] + self._sizes[member]
                )
            if not node.children:
                continue

            # Prune by upper bound: in this subtree, the overlap grows by at most the smaller of
            # the probe's and the set's remaining weight.
            next_token = node.tokens.max(initial=-1) + 1
            consumed_weight = cumulative_weights[
                np.searchsorted(flat_indices, active * n_tokens + next_token)
            ]
            max_overlap = overlap + np.minimum(
                weight_at_end[active] - consumed_weight, node.longest_rest
            )
            can_match = meets_threshold(max_overlap, sizes[active] + node.smallest_size)
            if can_match.any():
                active, overlap = active[can_match], overlap[can_match]
                stack.extend((child, active, overlap) for child in node.children)
        return matches
