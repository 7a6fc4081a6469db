"""Vectorised implementations of the three speculative BPE steps: propose, verify and merge."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from shelfmark.llm.arrays import (
    RaggedArray,
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
)

_NONE = -1


class TokenTrie:
    """A trie of token byte sequences for greedy longest matching."""

    def __init__(self, tokens: Mapping[bytes, int]) -> None:
        nodes, edges = {b"": 0}, []
        for token in tokens:
            for length in range(1, len(token) + 1):
                if token[:length] not in nodes:
                    edges.append(nodes[token[: length - 1]] << 8 | token[length - 1])
                    nodes[token[:length]] = len(edges)
        self._steps = pd.Index(edges, np.int64)
        self._tokens = np.array(
            [tokens.get(prefix, _NONE) for prefix in nodes], np.int32
        )
        self._longest = max(map(len, tokens))

    def _longest_match(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id and end offset of the longest prefix match in each byte range."""
        tokens = np.empty(len(starts), np.int32)
        ends = np.empty_like(starts)
        indices = np.arange(len(starts))
        nodes = np.zeros_like(starts)
        pos = starts
        while len(indices):
            nodes = self._steps.get_indexer(nodes << 8 | data[pos]) + 1
            pos = pos + 1
            node_tokens = self._tokens[nodes]
            matched = np.flatnonzero(node_tokens != _NONE)
            tokens[indices[matched]], ends[indices[matched]] = (
                node_tokens[matched],
                pos[matched],
            )
            active = np.flatnonzero((nodes > 0) & (pos < stops))
            indices = indices[active]
            nodes = nodes[active]
            pos = pos[active]
            stops = stops[active]
        return tokens, ends

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Tokenise each word from left to right by greedy longest matching.

        Words longer than the longest token are split into chunks and matched in parallel, which
        bounds the number of iterations. This is safe because proposals are verified before use.
        """
        n_chunks = -(-words.lengths // self._longest)
        chunk_offsets = self._longest * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        starts = np.repeat(words.offsets[:-1], n_chunks) + chunk_offsets
        stops = np.minimum(
            starts + self._longest, np.repeat(words.offsets[1:], n_chunks)
        )
        tokens_by_start = np.full(len(words.values), _NONE, np.int32)
        while len(starts):
            tokens_by_start[starts], ends = self._longest_match(
                words.values, starts, stops
            )
            starts = ends[ends < stops]
            stops = stops[ends < stops]
        return RaggedArray(tokens_by_start, words.offsets).keep(
            tokens_by_start != _NONE
        )


class MergeTable:
    """BPE merge rules as ``(left, right, result)`` token ids. Earlier rules take priority."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_tokens: int) -> None:
        self._left, self._right, self._result = (
            np.array(merges, np.int32).reshape(-1, 3).T.copy()
        )
        self._never = len(merges)
        self._pairs = pd.Index(self._left.astype(np.int64) << 32 | self._right)
        ranks = np.arange(len(merges))
        self._made_at = np.full(n_tokens, _NONE)
        self._made_at[self._result] = ranks
        max_input_ranks = np.maximum(
            self._made_at[self._left], self._made_at[self._right]
        )
        if (self._made_at[self._result] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("Every merge must make a new token out of earlier ones.")

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(ranks == _NONE, self._never, ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding the bytes of each token pair reproduces the same pair.

        The merges that built the two tokens are undone in reverse order. A pair is incompatible if,
        at any step, the tokens at the boundary would have merged before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), self._never)
        while len(pair_indices):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_rank = np.maximum(left_rank, right_rank)
            active = np.flatnonzero(~crosses_boundary & (undo_rank != _NONE))
            # Equal-rank merges apply left to right, so a boundary merge precedes the right token's.
            split_right = (right_rank >= left_rank)[active]
            undo_rank = undo_rank[active]
            left = np.where(split_right, left[active], self._right[undo_rank])
            right = np.where(split_right, self._left[undo_rank], right[active])
            pair_indices = pair_indices[active]
            rank_limit = undo_rank + split_right
        return is_compatible

    def failing(self, proposals: RaggedArray) -> np.ndarray:
        """Return the indices of words with incompatible adjacent tokens. All others are correct."""
        word_indices = proposals.owners
        tokens = proposals.values
        pairs = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        failed = word_indices[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        return failed[is_run_start(failed)]

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Run exact BPE on single-byte tokens, applying each word's lowest-rank merge per pass."""
        result = np.full(len(words.values), _NONE, np.int32)
        tokens = words.values.copy()
        positions = np.arange(len(words.values))
        lengths = words.lengths[words.lengths > 0]
        while len(tokens):
            offsets = lengths_to_offsets(lengths)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[offsets[1:] - 1] = self._never
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)
            active = min_ranks != self._never
            result[positions[~active]] = tokens[~active]

            # When pairs overlap, as in "aaaa", merge every other pair.
            to_merge = np.flatnonzero(active & (ranks == min_ranks))
            run_start = np.maximum.accumulate(
                to_merge * is_run_start(to_merge - np.arange(len(to_merge)))
            )
            to_merge = to_merge[(to_merge - run_start) % 2 == 0]
            tokens[to_merge] = self._result[ranks[to_merge]]
            active[to_merge + 1] = False
            lengths = np.add.reduceat(active, offsets[:-1])
            tokens = tokens[active]
            positions = positions[active]
            lengths = lengths[lengths > 0]
        return RaggedArray(result, words.offsets).keep(result != _NONE)
