"""A suffix automaton over integer symbols (Blumer et al., 1985), stored in flat arrays at about 40 bytes per symbol."""

from __future__ import annotations

from itertools import chain

import numpy as np

from tillhouse.llm import arrays


class SuffixAutomaton:
    """Recognizes every substring of a reference sequence. Symbols are integers from 0 to 2^31 - 1."""

    def __init__(self, reference: np.ndarray):
        transitions, suffix_link, max_length, first_end = _build_automaton(
            reference.tolist()
        )
        self._link, self._longest, self._first_end = (
            np.array(values, np.int32)
            for values in (suffix_link, max_length, first_end)
        )
        states = arrays.parent_indices(
            np.fromiter(map(len, transitions), np.int64, len(transitions))
        )
        keys = states << 32 | np.fromiter(
            chain.from_iterable(transitions), np.int64, len(states)
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32, len(states)
        )
        order = np.argsort(keys, kind="stable")
        # Append a sentinel larger than any key so that lookups need no bounds check.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._targets = targets[order]

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and state of the longest reference match ending at each position of `symbols`.

        `bounds` holds the offsets that split `symbols` into sequences, which are matched in one vectorized loop.
        """
        lengths = np.zeros(len(symbols), np.int32)
        states = np.zeros(len(symbols), np.int32)
        pos, end = bounds[:-1], bounds[1:]
        state = np.zeros(len(pos), np.int64)
        length = np.zeros(len(pos), np.int32)
        while (active := pos < end).any():
            pos = pos[active]
            end = end[active]
            state = state[active]
            length = length[active]
            lookup_keys = state << 32 | symbols[pos]
            transition_idx = np.searchsorted(self._keys, lookup_keys)
            found = self._keys[transition_idx] == lookup_keys
            follow_link = ~found & (state > 0)
            state[found] = self._targets[transition_idx[found]]
            length[found] += 1
            state[follow_link] = self._link[state[follow_link]]
            length[follow_link] = self._longest[state[follow_link]]
            lengths[pos], states[pos] = length, state
            pos = pos + ~follow_link
        return lengths, states

    def first_ends(self, width: int) -> np.ndarray:
        """Return the first end position in the reference of each state's length-`width` suffix, where it has one."""
        suffix_state = np.where(
            self._longest[self._link] >= width, self._link, np.arange(len(self._link))
        )
        suffix_state[0] = 0
        while ((ancestor := suffix_state[suffix_state]) != suffix_state).any():
            suffix_state = ancestor
        return self._first_end[suffix_state]


def _build_automaton(
    reference: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link, longest substring length and first end position."""
    transitions = [{}]
    suffix_link = [-1]
    max_length = [0]
    first_end = [-1]
    last_state = 0
    for position, symbol in enumerate(reference):
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        max_length.append(position + 1)
        first_end.append(position)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last_state))
            == last_state
        ):
            state = suffix_link[state]
        if state < 0:
            continue
        if max_length[target] == max_length[state] + 1:
            suffix_link[last_state] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_link.append(suffix_link[target])
        max_length.append(max_length[state] + 1)
        first_end.append(first_end[target])
        suffix_link[target] = suffix_link[last_state] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions, suffix_link, max_length, first_end
