"""A path-compressed trie of ordered token sets for batched similarity search.

Indexed sets with a common prefix share a path, so a probe set's overlap with that prefix is
computed only once. A subtree is pruned as soon as the remaining tokens of the probe, or of the
best indexed set in the subtree, cannot raise the overlap to the threshold.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from codecensus.llm.arrays import lengths_to_parent_indices

# Limits the size of the token-by-probe matrix. Additional probes are processed in later passes.
CELLS_PER_PASS = 4 << 20


class TokenSets(NamedTuple):
    sizes: np.ndarray  # set sizes, including shingles that have no token
    bounds: np.ndarray  # start offset of each set, followed by the total token count
    tokens: np.ndarray  # ascending within a set
    weights: np.ndarray


class _Node(NamedTuple):
    edge: np.ndarray  # vocabulary indices of the tokens on the edge from the parent
    children: list["_Node"]
    member: int  # for a leaf, the index of its set
    min_size: int  # smallest set size in the subtree
    best_margin: int  # largest remaining margin contribution of any set in the subtree


class PrefixTree:
    """An index for finding sets whose Jaccard similarity to a probe is at least ``percent``.

    A pair matches when its margin, ``(100 + percent) * overlap - percent * (size + probe size)``,
    is non-negative. Only integer arithmetic is used.
    """

    def __init__(self, indexed_sets: TokenSets, percent: int) -> None:
        self._percent = percent
        self._vocabulary, codes = np.unique(indexed_sets.tokens, return_inverse=True)
        weights = np.zeros(len(self._vocabulary), np.int64)
        weights[codes] = indexed_sets.weights
        self._root = self._grow(
            np.split(codes, indexed_sets.bounds[1:-1]), weights, indexed_sets.sizes
        )

    def matches(
        self, probes: TokenSets
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(set index, matching probe indices, overlaps)``, indexed by input position."""
        batch_size = max(1, CELLS_PER_PASS // len(self._vocabulary))
        for start in range(0, len(probes.sizes), batch_size):
            weight_matrix = self._held_weights(
                probes, probes.bounds[start : start + batch_size + 1]
            )
            for set_index, probe_indices, overlaps in self._search(
                weight_matrix, probes.sizes[start:][:batch_size]
            ):
                yield set_index, start + probe_indices, overlaps

    def _margin(self, overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (100 + self._percent) * overlap - self._percent * size

    def _grow(
        self, paths: list[np.ndarray], weights: np.ndarray, sizes: np.ndarray
    ) -> _Node:
        """Build the trie. Each node covers a range of sorted paths, split where they diverge."""
        order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        paths, sizes = [paths[i] for i in order], sizes[order]
        margins = self._margin(np.array([weights[path].sum() for path in paths]), sizes)
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )

        roots: list[_Node] = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, low, high, parent_depth = stack.pop()
            path, range_prefix_lengths = paths[low], prefix_lengths[low : high - 1]
            depth = range_prefix_lengths.min(initial=len(path))
            best_margin = margins[low:high].max() - self._margin(
                weights[path[:depth]].sum(), 0
            )
            node = _Node(
                path[parent_depth:depth],
                [],
                order[low],
                sizes[low:high].min(),
                best_margin,
            )
            siblings.append(node)
            if len(range_prefix_lengths):
                split_points = [
                    low,
                    *(low + 1 + np.flatnonzero(range_prefix_lengths == depth)),
                    high,
                ]
                stack.extend(
                    (node.children, *child_range, depth)
                    for child_range in pairwise(split_points)
                )
        return roots[0]

    def _held_weights(self, probes: TokenSets, bounds: np.ndarray) -> np.ndarray:
        """Build the token-by-probe weight matrix, with 0 where a probe lacks an indexed token."""
        tokens, weights = (column[bounds[0] : bounds[-1]] for column in probes[2:])
        codes = np.searchsorted(self._vocabulary, tokens) % len(self._vocabulary)
        in_vocabulary = self._vocabulary[codes] == tokens
        weight_matrix = np.zeros((len(self._vocabulary), len(bounds) - 1), np.int32)
        weight_matrix[
            codes[in_vocabulary],
            lengths_to_parent_indices(np.diff(bounds))[in_vocabulary],
        ] = weights[in_vocabulary]
        return weight_matrix

    def _search(
        self, weight_matrix: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        suffix_weights = weight_matrix.sum(
            axis=0, dtype=np.int32
        ) - weight_matrix.cumsum(axis=0, dtype=np.int32)
        stack = [(self._root, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))]
        while stack:
            node, probes, overlaps = stack.pop()
            overlaps = (
                overlaps + weight_matrix[node.edge].sum(axis=0, dtype=np.int32)[probes]
            )
            may_match = self._margin(overlaps, sizes[probes]) + node.best_margin >= 0
            if len(node.edge):
                max_overlaps = overlaps + suffix_weights[node.edge[-1], probes]
                may_match &= (
                    self._margin(max_overlaps, sizes[probes] + node.min_size) >= 0
                )
            probes, overlaps = probes[may_match], overlaps[may_match]
            if len(probes) and node.children:
                stack.extend((child, probes, overlaps) for child in node.children)
            elif len(probes):
                yield node.member, probes, overlaps


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    min_length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:min_length] != second[:min_length])
    return mismatches[0] if len(mismatches) else min_length
