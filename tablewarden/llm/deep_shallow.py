"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Groups that remain tied have long
common prefixes and are sorted with blind tries, which read each byte about once. Each step processes
all unresolved groups together, so per-suffix work runs in NumPy rather than Python.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewarden.llm.arrays import mix64, sliding_uint64_view, run_start_mask, runs
from tablewarden.llm.texts import PADDING_BYTES

# A quicksort key contains this many bytes, followed by a count of those that belong to the suffix.
KEY_BYTES = 7
SHALLOW_DEPTH = 2 * KEY_BYTES

_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start:start + length]`` within each run of equal ``buckets``.

    Returns the sort order and each sorted string's longest common prefix (LCP) length with its
    predecessor, or -1 at the start of a bucket. ``PADDING_BYTES`` bytes must follow the last string.
    """
    sorter = _SuffixSorter(data, starts, lengths, buckets)
    slots = sorter.tied(np.arange(len(starts)))
    while len(slots := slots[sorter.depths[slots] < shallow_depth]):
        slots = sorter.partition(slots)
    slots = sorter.tied(np.arange(len(starts)))
    while len(slots):
        slots = sorter.branch(slots)

    order, lcp = sorter.order, sorter.shared
    inner_slots = np.flatnonzero(lcp >= 0)
    lcp[inner_slots] = sorter.common_prefix(
        order[inner_slots - 1], order[inner_slots], lcp[inner_slots]
    )
    return order, lcp


class _SuffixSorter:
    """A partially sorted suffix array, split into groups of adjacent slots that share a prefix of known length."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        buckets: np.ndarray,
    ):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        self.order = np.arange(len(starts))
        self.heads = run_start_mask(buckets)
        self.depths = np.zeros(len(starts), np.int64)
        # For the first slot of each group, a lower bound on its LCP with the previous slot.
        self.shared = np.full(len(starts), -1)

    def tied(self, slots: np.ndarray) -> np.ndarray:
        """Return the slots in groups with more than one member. ``slots`` must cover whole groups."""
        is_group_start = self.heads[slots]
        return slots[~(is_group_start & np.roll(is_group_start, -1))]

    def partition(self, slots: np.ndarray) -> np.ndarray:
        """Run one three-way partition step of multikey quicksort, advancing the depth of keys equal to the pivot."""
        suffixes = self.order[slots]
        depths = self.depths[slots]
        key_lengths = np.minimum(self.lengths[suffixes] - depths, KEY_BYTES)
        keys = sliding_uint64_view(self.data, ">")[
            self.starts[suffixes] + depths
        ] & _HIGH_BYTE_MASKS[key_lengths] | key_lengths.view(np.uint64)
        pivots = keys[self._drawn(slots)]
        is_equal = keys == pivots
        return self._refine(
            slots,
            2 * (keys > pivots) + is_equal,
            depths + is_equal * key_lengths,
            is_equal & (key_lengths < KEY_BYTES),
        )

    def branch(self, slots: np.ndarray) -> np.ndarray:
        """Build one root-to-leaf path of each group's blind trie and sort the subtries branching from it.

        A blind trie stores only a depth per node and the first byte per edge. Comparing a suffix with
        the leaf gives both, and suffixes with the same (depth, byte) pair form a subtrie.
        """
        suffixes = self.order[slots]
        leaves = suffixes[self._drawn(slots)]
        node_depths = self.common_prefix(suffixes, leaves, self.depths[slots])
        edges = self._edge(suffixes, node_depths)
        leaf_edges = self._edge(leaves, node_depths)
        # Sort order: subtries left of the path top-down, then the leaf, then subtries on the right bottom-up.
        leaf_rank = node_depths.max() + 1
        path_ranks = leaf_rank + np.sign(edges - leaf_edges) * (leaf_rank - node_depths)
        return self._refine(
            slots, path_ranks * 257 + edges, node_depths + (edges > 0), edges == 0
        )

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffixes, given the known lower bound ``min_lcp``."""
        blocks = sliding_window_view(self.data, PADDING_BYTES)
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.where(left == right, max_lcp, min_lcp)
        pairs = np.flatnonzero(lcp < max_lcp)
        while len(pairs):
            depths = lcp[pairs]
            mismatches = (
                blocks[self.starts[left[pairs]] + depths]
                != blocks[self.starts[right[pairs]] + depths]
            )
            first_mismatch = mismatches.argmax(axis=1)
            blocks_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[pairs] = depths = depths + np.where(
                blocks_match, PADDING_BYTES, first_mismatch
            )
            pairs = pairs[blocks_match & (depths < max_lcp[pairs])]
        return np.minimum(lcp, max_lcp)

    def _edge(self, suffixes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the edge label at each depth: the byte value plus one, or 0 past the end of the suffix."""
        return (self.data[self.starts[suffixes] + depths] + np.int64(1)) * (
            depths < self.lengths[suffixes]
        )

    def _drawn(self, slots: np.ndarray) -> np.ndarray:
        """For each slot, return the index in ``slots`` of its group's pseudo-random pivot."""
        group_starts, sizes = runs(self.heads[slots])
        return np.repeat(
            group_starts + mix64(group_starts + sizes).view(np.int64) % sizes, sizes
        )

    def _refine(
        self,
        slots: np.ndarray,
        ranks: np.ndarray,
        depths: np.ndarray,
        is_exhausted: np.ndarray,
    ) -> np.ndarray:
        """Split the groups by rank and return the slots that remain tied, excluding fully consumed suffixes."""
        ranks = np.cumsum(self.heads[slots]) * (ranks.max() + 1) + ranks
        permutation = np.argsort(ranks, kind="stable")
        is_rank_start = run_start_mask(ranks[permutation])
        is_exhausted = is_exhausted[permutation]
        depths = depths[permutation]
        is_new_group = (is_rank_start | is_exhausted) & ~self.heads[slots]
        self.shared[slots[is_new_group]] = np.where(
            is_rank_start, self.depths[slots], depths
        )[is_new_group]
        self.heads[slots[is_new_group]] = True
        self.order[slots] = self.order[slots[permutation]]
        self.depths[slots] = depths
        return self.tied(slots)
