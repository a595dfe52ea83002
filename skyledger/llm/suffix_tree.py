"""An array-backed generalized suffix tree over many short word sequences, limited to nodes of a minimum depth.

Leaves are the suffixes in sorted order. An internal node is an interval of leaves together with its depth, the
length of their longest common prefix, or LCP (Abouelhoda, Kurtz and Ohlebusch 2004).
"""

from collections.abc import Iterator

import numpy as np

from skyledger.llm.batches import counts_to_offsets, ranges, counts_to_row_indices


def _rank_by_prefix_doubling(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank every suffix by its first 2**k symbols for k = 0, 1, ..., until all ranks are distinct."""
    levels = [symbols]
    while levels[-1].max() < len(symbols) - 1:
        ranks = levels[-1]
        prefix_length = 1 << len(levels) - 1
        pairs = ranks.astype(np.int64) << 32
        pairs[:-prefix_length] |= ranks[prefix_length:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    return levels


class SuffixTree:
    """Indexes all suffixes of at least ``min_depth`` words. Every input sequence must be at least that long.

    ``words`` holds dense, zero-based word ids and ``counts`` the length of each sequence. Leaf ``i`` is the suffix
    starting at word ``starts[i]`` of sequence ``rows[i]``.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, min_depth: int):
        # End each sequence with a unique sentinel so that matches cannot cross a boundary in either direction.
        sentinels = words.max() + 1 + np.arange(len(counts))
        symbols = np.insert(words.astype(np.int32), np.cumsum(counts), sentinels)
        offsets = counts_to_offsets(counts + 1)[:-1]
        suffix_counts = counts - min_depth + 1
        levels = _rank_by_prefix_doubling(symbols)
        positions = ranges(offsets, suffix_counts)
        order = np.argsort(levels[-1][positions])
        positions = positions[order]

        self.min_depth = min_depth
        self.rows = counts_to_row_indices(suffix_counts)[order]
        self.starts = positions - offsets[self.rows]
        # For each pair of adjacent leaves, compute the LCP length and whether the preceding words differ.
        self._depths = np.zeros(len(positions) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(levels[:-1]))):
            self._depths += (
                ranks[positions[:-1] + self._depths]
                == ranks[positions[1:] + self._depths]
            ) << level
        self._differ_before = symbols[positions[:-1] - 1] != symbols[positions[1:] - 1]

    def maximal_repeats(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the left-maximal internal nodes of depth at least ``min_depth``, in order of increasing depth.

        Each item holds a depth, and the first leaf and leaf count of every such node at that depth.
        """
        lcp_indices = np.flatnonzero(self._depths >= self.min_depth)
        while len(lcp_indices):
            depths = self._depths[lcp_indices]
            depth = depths.min()
            run_starts = np.flatnonzero(np.diff(lcp_indices, prepend=-2) > 1)
            is_node = np.minimum.reduceat(depths, run_starts) == depth
            is_maximal = is_node & np.logical_or.reduceat(
                self._differ_before[lcp_indices], run_starts
            )
            if is_maximal.any():
                yield depth, lcp_indices[run_starts[is_maximal]], np.diff(
                    run_starts, append=len(lcp_indices)
                )[is_maximal] + 1
            lcp_indices = lcp_indices[depths > depth]

    def longest_earlier_repeat(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest maximal repeat at each leaf that also occurs under a smaller doc id."""
        doc_ids = doc_ids[self.rows]
        lengths = np.zeros(len(doc_ids), np.int64)
        for depth, first_leaves, leaf_counts in self.maximal_repeats():
            leaves = ranges(first_leaves, leaf_counts)
            min_doc_ids = np.minimum.reduceat(
                doc_ids[leaves], counts_to_offsets(leaf_counts)[:-1]
            )
            lengths[leaves[doc_ids[leaves] > np.repeat(min_doc_ids, leaf_counts)]] = (
                depth
            )
        return lengths
