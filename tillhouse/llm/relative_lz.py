"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010) of passages against their own reference block."""

import numpy as np


class ReferenceBlock:
    """Concatenated passages of word ids, with a suffix array built by prefix doubling.

    ``word_ids`` must include every id from 0 to its maximum. Each passage is followed by a unique sentinel, so
    matches never cross passage boundaries.
    """

    def __init__(self, word_ids: np.ndarray, lengths: np.ndarray):
        self._ends = (lengths + 1).cumsum() - 1
        self._starts = self._ends - lengths
        symbols = np.insert(
            word_ids, lengths.cumsum(), word_ids.max() + 1 + np.arange(len(lengths))
        )
        # Level n ranks the substrings of length 2 ** n. All ranks are unique at the last level.
        self._ranks = [symbols]
        while (ranks := self._ranks[-1]).max() < len(symbols) - 1:
            rank_pairs = ranks.astype(np.int64) << 32 | np.roll(
                ranks, -(1 << len(self._ranks) - 1)
            )
            self._ranks.append(
                np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            )
        self._suffixes = ranks.argsort()

    def duplicate_spans(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, start and end of each span covered by matches of at least ``min_length`` words.

        Long factors are such matches, but a greedy parse can split a match across factors. Windows that cross a
        factor boundary are therefore looked up as well, so no match is missed.
        """
        starts, lengths = self.factors()
        positions = np.arange(len(self._suffixes))
        factor_ends = (starts + lengths)[starts.searchsorted(positions, "right") - 1]
        passage_ends = self._ends.repeat(self._ends - self._starts + 1)
        crossing = np.flatnonzero(
            (factor_ends < positions + min_length)
            & (positions + min_length <= passage_ends)
        )
        starts = np.append(starts, crossing)
        lengths = np.append(lengths, self._longest_matches(crossing))

        match_ends = np.zeros(len(positions), np.int64)
        match_ends[starts] = np.where(lengths >= min_length, starts + lengths, 0)
        is_covered = np.maximum.accumulate(match_ends) > positions
        span_starts, span_ends = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        passage_indices = self._starts.searchsorted(span_starts, "right") - 1
        return (
            passage_indices,
            span_starts - self._starts[passage_indices],
            span_ends - self._starts[passage_indices],
        )

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all passages and return the factor starts and lengths, in order. Literals have length 0."""
        cursors = self._starts
        ends = self._ends
        factor_batches = []
        while len(cursors):
            lengths = self._longest_matches(cursors)
            factor_batches.append((cursors, lengths))
            cursors = cursors + np.maximum(lengths, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        starts, lengths = np.hstack(factor_batches)
        order = starts.argsort()
        return starts[order], lengths[order]

    def _longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the longest match length at each position. The best match is always adjacent in the suffix array."""
        suffix_ranks = self._ranks[-1][positions]
        predecessors, successors = (
            self._suffixes.take(suffix_ranks + offset, mode="wrap")
            for offset in (-1, 1)
        )
        return np.maximum(
            self._shared_length(positions, predecessors),
            self._shared_length(positions, successors),
        )

    def _shared_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefix_lengths = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks[:-1]))):
            prefix_lengths += (
                ranks[left + prefix_lengths] == ranks[right + prefix_lengths]
            ) * (1 << level)
        return prefix_lengths
