"""A word-level Aho-Corasick automaton, stored in flat arrays at 16 bytes per state.

A trie with one node per character needs about 30 times as much memory for the same phrases.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import counts_to_offsets, counts_to_row_indices, split_words

NO_MATCH = -1

_ROOT_STATE = 0
_LANE_WORDS = 96


class WordAutomaton:
    """Matches a list of distinct, non-empty ``phrases``, each identified by its index in the list.

    An edge is encoded as ``state * alphabet + symbol``. States are numbered breadth-first in the order of their
    incoming edges, so the edges form one sorted array and the goto function is a binary search.
    """

    def __init__(self, phrases: pa.Array):
        words, self.lengths = split_words(phrases)
        self._vocabulary = words.dictionary
        self._unknown = len(words.dictionary)
        self._alphabet, self._depth = np.int64(self._unknown + 1), self.lengths.max(
            initial=0
        )

        symbols = words.indices.to_numpy()
        offsets = counts_to_offsets(self.lengths)[:-1]
        levels = [np.array([-1])]
        phrase_states = np.full(len(phrases), _ROOT_STATE)
        for depth in range(self._depth):
            active_ids = np.flatnonzero(self.lengths > depth)
            edge_keys = (
                phrase_states[active_ids] * self._alphabet
                + symbols[offsets[active_ids] + depth]
            )
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            phrase_states[active_ids] = sum(map(len, levels)) + edge_indices
            levels.append(edges)
        self._edges = np.concatenate(levels)

        self._failure = np.full(len(self._edges), _ROOT_STATE, np.int32)
        self._output = np.full(len(self._edges), NO_MATCH, np.int32)
        self._output[phrase_states] = np.arange(len(phrases))
        for start, end in pairwise(counts_to_offsets(list(map(len, levels)))[2:]):
            parents, last_symbols = np.divmod(self._edges[start:end], self._alphabet)
            self._failure[start:end] = self._step(self._failure[parents], last_symbols)
            direct_matches = self._output[start:end]
            suffix_matches = self._output[self._failure[start:end]]
            self._output[start:end] = np.where(
                direct_matches == NO_MATCH, suffix_matches, direct_matches
            )
        self._ending = self._output[self._failure[phrase_states]]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol pair, following failure links as needed."""
        next_states = np.full(len(states), _ROOT_STATE, np.int32)
        pending = np.flatnonzero(symbols != self._unknown)
        states = states[pending]
        while len(pending):
            edge_keys = states * self._alphabet + symbols[pending]
            edge_indices = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[edge_indices] == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT_STATE)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states

    def scan(self, words: pa.DictionaryArray, word_counts: np.ndarray) -> np.ndarray:
        """Return the id of the longest phrase ending at each word from ``split_words``, or ``NO_MATCH``.

        Matches never cross text boundaries. A state depends on at most as many words as the longest phrase has, so
        the input is split into lanes that are scanned in lockstep, each overlapping the previous by that length.
        """
        overlap = self._depth
        # Leave an unknown symbol between consecutive texts to reset the automaton to its root state.
        positions = np.arange(len(words)) + counts_to_row_indices(word_counts)
        num_lanes = (len(words) + len(word_counts)) // _LANE_WORDS + 1
        symbols = np.full(overlap + num_lanes * _LANE_WORDS, self._unknown, np.int32)
        vocab_ids = (
            pc.index_in(words.dictionary, self._vocabulary)
            .fill_null(self._unknown)
            .to_numpy()
        )
        symbols[overlap + positions] = vocab_ids[words.indices.to_numpy()]

        states = [np.full(num_lanes, _ROOT_STATE, np.int32)]
        for offset in range(overlap + _LANE_WORDS):
            states.append(
                self._step(states[-1], symbols[offset::_LANE_WORDS][:num_lanes])
            )
        return self._output[np.column_stack(states[-_LANE_WORDS:]).ravel()[positions]]

    def with_endings(self, phrases: np.ndarray) -> np.ndarray:
        """Return the distinct ids of ``phrases`` and of every phrase that is a suffix of one of them."""
        matches = [np.unique(phrases)]
        while len(matches[-1]):
            matches.append(np.setdiff1d(self._ending[matches[-1]], NO_MATCH))
        return np.unique(np.concatenate(matches))
