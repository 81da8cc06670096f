"""Vectorized phrase matching by intersecting the posting lists of one index segment."""

from collections.abc import Iterator

import numpy as np

from codecensus.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# Candidates are processed in batches of this size to limit memory usage.
CANDIDATES_PER_STEP = 1 << 20

_SENTINEL_POSITION = 1 << 62


class Postings:
    """Posting lists for a subset of ``term_count`` term IDs, sorted by term and then position."""

    def __init__(
        self,
        term_count: int,
        terms: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self._positions = positions.astype(np.int64)
        self._keys = np.concatenate(
            [
                [-_SENTINEL_POSITION],
                np.repeat(terms, lengths) << 32 | positions,
                [_SENTINEL_POSITION],
            ]
        )
        # Short phrases are padded with -1, which is treated as the most frequent term.
        self._lengths = np.zeros(term_count + 1, np.int64)
        self._lengths[terms] = lengths
        self._starts = lengths_to_offsets(self._lengths)
        self._lengths[-1] = _SENTINEL_POSITION

    def occurrences(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches as arrays of ``(phrase index, start position, end position, is exact)``.

        Candidates are the positions of each phrase's rarest term. The remaining terms are checked
        from rarest to most frequent, keeping candidates where they occur at the expected offset.
        """
        matchable_indices = np.flatnonzero((self._lengths > 0)[phrases].all(axis=1))
        phrases = phrases[matchable_indices].astype(np.int64)
        frequency_order = np.argsort(self._lengths[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
        for batch in bounded_slices(self._lengths[rarest_terms], CANDIDATES_PER_STEP):
            lengths = self._lengths[rarest_terms[batch]]
            phrase_indices = batch.start + lengths_to_parent_indices(lengths)
            anchors = self._positions[
                concat_ranges(self._starts[rarest_terms[batch]], lengths)
            ]
            for term_indices in frequency_order.T[1:]:
                terms = phrases[phrase_indices, term_indices[phrase_indices]]
                offsets = (
                    term_indices[phrase_indices] - frequency_order[phrase_indices, 0]
                )
                min_positions = anchors + offsets - slop * (offsets < 0)
                is_match = (terms < 0) | (
                    self._at_or_after(terms, min_positions) <= min_positions + slop
                )
                phrase_indices = phrase_indices[is_match]
                anchors = anchors[is_match]
            first, last = self._tightest(
                phrases[phrase_indices], frequency_order[phrase_indices, 0], anchors
            )
            gaps = last - first + 1 - (phrases[phrase_indices] >= 0).sum(axis=1)
            is_match = gaps <= slop
            yield matchable_indices[phrase_indices[is_match]], first[is_match], last[
                is_match
            ] + 1, gaps[is_match] == 0

    def _tightest(
        self, phrases: np.ndarray, anchor_term_indices: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive bounds of the shortest in-order phrase match around each anchor."""
        first, last = anchors.copy(), anchors.copy()
        for term_index, terms in enumerate(phrases.T):
            is_after_anchor = (term_index > anchor_term_indices) & (terms >= 0)
            last[is_after_anchor] = self._at_or_after(
                terms[is_after_anchor], last[is_after_anchor] + 1
            )
        for term_index, terms in reversed(list(enumerate(phrases.T))):
            is_before_anchor = term_index < anchor_term_indices
            first[is_before_anchor] = self._before(
                terms[is_before_anchor], first[is_before_anchor]
            )
        return first, last

    def _at_or_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next position, or a sentinel far past the segment if there is none."""
        next_keys = self._keys[np.searchsorted(self._keys, (terms << 32) + positions)]
        return np.minimum(next_keys - (terms << 32), 1 << 32)

    def _before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's previous position, or a large negative sentinel if there is none."""
        previous_keys = self._keys[
            np.searchsorted(self._keys, (terms << 32) + positions) - 1
        ]
        return np.maximum(previous_keys - (terms << 32), -1 << 32)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans by group. Each column of ``groups`` is a span's key."""
    order = np.lexsort([starts, *groups])
    groups = groups[:, order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = lengths_to_parent_indices(np.diff(find_run_offsets(*groups))) << 32
    previous_max_ends = np.concatenate(
        [[-1], np.maximum.accumulate(group_offsets + ends)]
    )[:-1]
    start_indices = np.flatnonzero(group_offsets + starts > previous_max_ends)
    return (
        groups[:, start_indices],
        starts[start_indices],
        np.maximum.reduceat(ends, start_indices),
    )
