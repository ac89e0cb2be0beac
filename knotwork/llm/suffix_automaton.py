"""A word-level generalised suffix automaton (Blumer et al., 1985) with vectorised traversal."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from knotwork.algorithms.blocks import find_roots
from knotwork.llm.arrays import distinct, bounds_to_row_indices, concat_ranges
from knotwork.llm.text import Words

ROOT = 0
_LANE_WORDS = 32


class SuffixAutomaton:
    """Matches every word n-gram of the given items and indexes their *windows*.

    A window is an n-gram of ``window`` words, or the entire item if it is shorter. Each state
    represents the n-grams that share the same end positions, at most one of which is a window.
    """

    def __init__(self, items: Words, window: int) -> None:
        symbols, vocabulary = pd.factorize(items.hashes)
        self._vocabulary = pd.Index(vocabulary)
        self.window = window
        transitions, links, lengths = _build_automaton(
            symbols.tolist(), items.bounds.tolist()
        )
        self._link = np.array(links)
        self._length = np.array(lengths)
        vocab_size = len(vocabulary)
        keys = [
            state * vocab_size + symbol
            for state, edges in enumerate(transitions)
            for symbol in edges
        ]
        self._moves = pd.Index(np.array(keys, np.int64))
        self._target = np.array(
            [state for edges in transitions for state in edges.values()], np.int64
        )

        state, match_lengths = self.walk(items)
        item = bounds_to_row_indices(items.bounds)
        n_items = max(len(items.bounds) - 1, 1)
        is_window_end = match_lengths >= np.minimum(np.diff(items.bounds), window)[item]
        window_state = self._nearest(self._length[self._link] < window)[
            state[is_window_end]
        ]
        window_state, self._items = np.divmod(
            distinct(window_state * n_items + item[is_window_end]), n_items
        )
        self._item_bounds = np.searchsorted(window_state, np.arange(len(links) + 1))
        self._nearest_window = self._nearest(np.diff(self._item_bounds) > 0)

    def walk(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest item n-gram ending at each word.

        The block is scanned in parallel lanes, each starting from the root. A lane that reaches
        the next one overwrites its results, and stops as soon as the two agree.
        """
        symbols = np.append(self._vocabulary.get_indexer(words.hashes), -1)
        can_extend = symbols >= 0
        can_extend[1:] &= can_extend[:-1].copy()
        can_extend[words.bounds] = False
        is_lane_start = ~can_extend
        is_lane_start[::_LANE_WORDS] = True
        states, match_lengths = np.zeros((2, len(words.hashes)), np.int64)
        positions = np.flatnonzero(is_lane_start & (symbols >= 0))
        state, length = np.zeros((2, len(positions)), np.int64)
        while len(positions):
            state, length = self._step(state, length, symbols[positions])
            is_longer = length > match_lengths[positions]
            states[positions], match_lengths[positions] = state, length
            active = np.flatnonzero(is_longer & can_extend[positions + 1])
            positions = positions[active] + 1
            state = state[active]
            length = length[active]
        return states, match_lengths

    def windows(
        self, states: np.ndarray, match_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the last word index, length and state of each window match in a ``walk`` result."""
        window_state = self._nearest_window[states]
        positions = np.arange(len(states))
        matches = [np.empty((3, 0), np.int64)]
        while len(active := np.flatnonzero(window_state != ROOT)):
            positions = positions[active]
            window_state = window_state[active]
            size = np.minimum(self._length[window_state], self.window)
            matches.append(
                np.stack((positions, size, window_state))[
                    :, size <= match_lengths[positions]
                ]
            )
            window_state = self._nearest_window[self._link[window_state]]
        return tuple(np.concatenate(matches, axis=1))

    def items_of(
        self, doc: np.ndarray, window_state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (document, window state) pairs into (document, item) pairs, sorted by document."""
        doc, window_state = np.divmod(
            distinct(doc * len(self._link) + window_state), len(self._link)
        )
        counts = self._item_bounds[window_state + 1] - self._item_bounds[window_state]
        return (
            np.repeat(doc, counts),
            self._items[concat_ranges(self._item_bounds[window_state], counts)],
        )

    def _step(self, state: np.ndarray, length: np.ndarray, symbol: np.ndarray) -> tuple:
        """Advance each state by its symbol, following suffix links until a transition exists."""
        vocab_size = len(self._vocabulary)
        transition = self._moves.get_indexer(state * vocab_size + symbol)
        unmatched = np.flatnonzero(transition < 0)
        while len(unmatched):
            state[unmatched] = fallback = self._link[state[unmatched]]
            length[unmatched] = self._length[fallback]
            transition[unmatched] = self._moves.get_indexer(
                fallback * vocab_size + symbol[unmatched]
            )
            unmatched = unmatched[transition[unmatched] < 0]
        return self._target[transition], length + 1

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Map each state to its nearest suffix-link ancestor (or itself) in ``mask``, else the root."""
        return find_roots(np.where(mask, np.arange(len(mask)), self._link))


def _build_automaton(
    symbols: list[int], bounds: list[int]
) -> tuple[list[dict], list[int], list[int]]:
    """Return each state's transitions, suffix link and maximum length. The root links to itself."""
    transitions, link, length = [{}], [-1], [0]

    def add_state(edges: dict[int, int], suffix_link: int, max_length: int) -> int:
        transitions.append(edges)
        link.append(suffix_link)
        length.append(max_length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return the state whose longest n-gram is ``state``'s plus ``symbol``, cloning if needed."""
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            return target
        link[target] = clone = add_state(
            dict(transitions[target]), link[target], length[state] + 1
        )
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = link[state]
        return clone

    for start, stop in pairwise(bounds):
        last = ROOT
        for symbol in symbols[start:stop]:
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state({}, ROOT, length[last] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_target(state, symbol)
    link[ROOT] = ROOT
    return transitions, link, length
