"""Relative Lempel-Ziv parsing of passages against the passages of earlier documents."""

import numpy as np

from tillworks.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols`` by prefix doubling. The last symbol must be unique."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        keys = ranks * (ranks.max() + 1)
        keys[:-prefix_length] += ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)
        if ranks.max() == len(ranks):
            return order
        prefix_length *= 2


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if none. ``values`` must be non-negative."""
    previous_indices = np.arange(len(values)) - 1
    padded = np.append(values, -1)
    active = np.arange(len(values))
    while len(active := active[padded[previous_indices[active]] >= values[active]]):
        previous_indices[active] = previous_indices[previous_indices[active]]
    return previous_indices


class ReferenceBlock:
    """A suffix array index over passages of word ids. A passage may reference those with a smaller ``doc_order``.

    Among the suffixes that it may reference, the longest match of a suffix is the nearest one before or after it in
    sorted order (Kärkkäinen, Kempa and Puglisi, "Linear Time Lempel-Ziv Factorization", 2013).
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, doc_order: np.ndarray):
        self._starts = lengths_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        self._passages = lengths_to_parent_indices(lengths + 1)
        # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
        symbols = self._passages + int(words.max()) + 1
        symbols[concat_ranges(self._starts, lengths)] = words
        # Permuting the alphabet decorrelates suffix order from document order, keeping the previous-smaller search short.
        self._symbols = np.random.default_rng(0).permutation(symbols.max() + 1)[symbols]

        suffix_array = _build_suffix_array(self._symbols)
        self._sources = np.empty((2, len(suffix_array)), np.int64)
        for sources, suffixes in zip(self._sources, (suffix_array, suffix_array[::-1])):
            sources[suffixes] = np.append(suffixes, -1)[
                _previous_smaller(doc_order[self._passages[suffixes]])
            ]

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each of ``positions``, the length in words of its longest match in an earlier passage."""
        targets = np.tile(positions, 2)
        sources = self._sources[:, positions].ravel()
        lengths = np.zeros(len(targets), np.int64)
        active = np.flatnonzero(sources >= 0)
        step = 0
        while len(active):
            active = active[
                self._symbols[targets[active] + step]
                == self._symbols[sources[active] + step]
            ]
            step += 1
            lengths[active] = step
        return lengths.reshape(2, -1).max(axis=0)

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of each factor in the greedy parse of every passage. Literals have length 0."""
        positions, lengths = [], []
        cursors = self._starts
        while len(cursors := cursors[cursors < self._ends[self._passages[cursors]]]):
            positions.append(cursors)
            lengths.append(self.longest_match(cursors))
            cursors = cursors + lengths[-1].clip(1)
        return np.concatenate(positions), np.concatenate(lengths)

    def repeats(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage, start offset and length of spans that together cover all repeats of ``min_words`` or more.

        Long factors are such spans. A greedy parse can also split a repeat across two factors, so matching is retried
        from the words just before each factor boundary.
        """
        positions, lengths = self.factors()
        first_retry = positions + (lengths - min_words + 1).clip(1)
        last_retry = np.minimum(
            positions + lengths - 1, self._ends[self._passages[positions]] - min_words
        )
        retry_positions = concat_ranges(
            first_retry, (last_retry - first_retry + 1).clip(0)
        )
        positions = np.concatenate([positions, retry_positions])
        lengths = np.concatenate([lengths, self.longest_match(retry_positions)])
        positions = positions[lengths >= min_words]
        lengths = lengths[lengths >= min_words]
        passages = self._passages[positions]
        return passages, positions - self._starts[passages], lengths
