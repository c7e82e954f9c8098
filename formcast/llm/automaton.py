"""An Aho-Corasick automaton (1975) over integer symbols, using 16 bytes per state.

Symbols can represent whole words, an alphabet far too large for a trie that scans child nodes
linearly. The array-based layout is cheap to broadcast and vectorises transitions across many lanes.
"""

import itertools
from typing import NamedTuple

import numpy as np

ROOT_STATE = 0

# Sentinel for symbols that do not occur in any pattern.
UNKNOWN_SYMBOL = -1

_LANE_SYMBOLS = 64


class Automaton(NamedTuple):
    """An array-backed Aho-Corasick automaton.

    States are numbered breadth first, and those at depth ``d`` end before ``level_ends[d]``.
    ``edges`` packs each state's parent and symbol into one integer, and is therefore sorted.
    ``failures`` links to the longest proper suffix that is a state, and ``outputs`` to the longest
    suffix, proper or not, that is a pattern.
    """

    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    level_ends: list[int]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair."""
        next_states = np.full(len(states), ROOT_STATE, np.int32)
        pending = np.flatnonzero(symbols != UNKNOWN_SYMBOL)
        states = states[pending]
        while len(pending):
            edge_keys = _pack_edge_keys(states, symbols[pending])
            candidates = np.searchsorted(self.edges, edge_keys, side="right") - 1
            has_edge = self.edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            needs_fallback = ~has_edge & (states != ROOT_STATE)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states

    def matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return one (start, exclusive end, state) row per pattern match, sorted by start."""
        # A state's history is bounded by the longest pattern, so lanes overlap by that length.
        overlap = len(self.level_ends) - 1
        n_lanes = len(symbols) // _LANE_SYMBOLS + 1
        padded = np.pad(
            symbols, (overlap, _LANE_SYMBOLS), constant_values=UNKNOWN_SYMBOL
        )
        columns = (
            padded[i::_LANE_SYMBOLS][:n_lanes] for i in range(overlap + _LANE_SYMBOLS)
        )
        visited = list(
            itertools.accumulate(
                columns, self.step, initial=np.full(n_lanes, ROOT_STATE)
            )
        )
        states = np.column_stack(visited[-_LANE_SYMBOLS:]).ravel()
        ends, match_rows = np.arange(len(states)) + 1, []
        while len(states):
            states = self.outputs[states]
            ends = ends[states != ROOT_STATE]
            states = states[states != ROOT_STATE]
            lengths = np.searchsorted(self.level_ends, states, side="right")
            match_rows.append(np.column_stack([ends - lengths, ends, states]))
            states = self.failures[states]
        match_rows = np.concatenate(match_rows)
        return match_rows[np.argsort(match_rows[:, 0])]


def _pack_edge_keys(parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return parents.astype(np.int64) << 32 | symbols


def build_automaton(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Return an automaton for non-empty slices of ``symbols``, and each slice's terminal state."""
    states = np.full(len(starts), ROOT_STATE, np.int32)
    levels = [np.array([-1])]
    level_ends = [1]
    for depth in range(lengths.max(initial=0)):
        is_active = lengths > depth
        edges = _pack_edge_keys(states[is_active], symbols[starts[is_active] + depth])
        edges, edge_indices = np.unique(edges, return_inverse=True)
        states[is_active] = level_ends[-1] + edge_indices
        levels.append(edges)
        level_ends.append(level_ends[-1] + len(edges))

    failures, outputs = np.full((2, level_ends[-1]), ROOT_STATE, np.int32)
    automaton = Automaton(np.concatenate(levels), failures, outputs, level_ends)
    outputs[states] = states
    for level in itertools.starmap(slice, itertools.pairwise(level_ends[1:])):
        edges = automaton.edges[level]
        failures[level] = automaton.step(failures[edges >> 32], edges & 0xFFFFFFFF)
        outputs[level] = np.where(
            outputs[level] != ROOT_STATE, outputs[level], outputs[failures[level]]
        )
    return automaton, states
