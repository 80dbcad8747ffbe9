"""A trie of sorted sets for batched set similarity search in a single traversal."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tillworks.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

# Maximum number of edge tokens between pruning checks. A match count of this size still fits in a uint8.
_EDGE_STEP = 255
_MEMBERSHIP_BYTES = 2**25


@dataclass
class _Node:
    """A trie node at which the sets sharing a prefix of ``depth`` tokens end or branch."""

    edge: np.ndarray
    depth: int
    longest: int
    smallest_size: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


class SetTrie:
    """A compressed trie over sets of token ids, each sorted in ascending order.

    ``sizes`` holds the full set sizes. Tokens unique to one set count towards its size but need not be stored.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray, token_count: int):
        self._sizes = sizes
        self._token_count = token_count
        self._top: list[_Node] = []
        sorted_ids = sorted(
            range(len(sets)), key=lambda set_id: sets[set_id].astype(">u4").tobytes()
        )
        stack = [(self._top, sorted_ids, 0)]
        while stack:
            siblings, set_ids, start = stack.pop()
            first, last = sets[set_ids[0]], sets[set_ids[-1]]
            depth = min(len(first), len(last))
            mismatches = np.flatnonzero(first[start:depth] != last[start:depth])
            depth = start + int(mismatches[0]) if len(mismatches) else depth
            lengths = [len(sets[set_id]) for set_id in set_ids]
            child_start = lengths.count(depth)
            node = _Node(
                first[start:depth],
                depth,
                max(lengths),
                int(sizes[set_ids].min()),
                set_ids[:child_start],
            )
            siblings.append(node)
            while child_start < len(set_ids):
                child_end = bisect_right(
                    set_ids,
                    sets[set_ids[child_start]][depth],
                    child_start,
                    key=lambda set_id: sets[set_id][depth],
                )
                stack.append((node.children, set_ids[child_start:child_end], depth))
                child_start = child_end

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a boolean matrix of stored sets by probes, true where Jaccard similarity is at least ``threshold``."""
        is_similar = np.zeros((len(self._sizes), len(probes)), bool)
        batch_size = max(1, _MEMBERSHIP_BYTES // self._token_count)
        for start, end in pairwise([*range(0, len(probes), batch_size), len(probes)]):
            for set_id, matching_probes in self._traverse(
                probes[start:end], sizes[start:end], threshold
            ):
                is_similar[set_id, start + matching_probes] = True
        return is_similar

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set id, matching probe indices), computing each probe's overlap with a shared prefix only once.

        A probe is pruned from a subtree once an upper bound on its overlap is too low for even the smallest set there.
        The bound is the current overlap plus the shorter of the probe's suffix and the subtree's longest suffix.
        """
        lengths = np.array([len(probe) for probe in probes])
        tokens = np.concatenate(probes)
        probe_indices = lengths_to_parent_indices(lengths)
        ends = lengths_to_offsets(lengths)[1:]
        membership = np.zeros((self._token_count, len(probes)), np.uint8)
        membership[tokens, probe_indices] = 1
        sorted_keys = probe_indices * self._token_count + tokens

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        stack = [
            (self._top[0], np.arange(len(probes)), np.zeros(len(probes), np.int64))
        ]
        while stack:
            node, active, overlap = stack.pop()
            edge = node.edge
            while len(edge) and len(active):
                chunk, edge = edge[:_EDGE_STEP], edge[_EDGE_STEP:]
                overlap = (
                    overlap + membership[chunk].sum(axis=0, dtype=np.uint8)[active]
                )
                remaining = ends[active] - np.searchsorted(
                    sorted_keys, active * self._token_count + chunk[-1], side="right"
                )
                max_overlap = overlap + np.minimum(
                    remaining, node.longest - node.depth + len(edge)
                )
                can_match = meets_threshold(
                    max_overlap, sizes[active] + node.smallest_size
                )
                active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_id in node.ending:
                    yield set_id, active[
                        meets_threshold(overlap, sizes[active] + self._sizes[set_id])
                    ]
                stack.extend((child, active, overlap) for child in node.children)
