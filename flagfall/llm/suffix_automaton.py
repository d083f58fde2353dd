"""Generalised suffix automaton over the words of benchmark items.

Each state is an equivalence class of word sequences with the same end positions in the items.
Matching follows suffix links whenever a transition is missing, so the current state always
represents the longest item substring that ends at the current word.
"""

import numpy as np
import pyarrow.compute as pc

from flagfall.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    find_runs,
)
from flagfall.llm.texts import Words

_ROOT = 0
_NONE = -1
_LANE_WORDS = 64


class ItemAutomaton:
    """Matches item windows: `window_size` consecutive words, or the whole item if it is shorter."""

    def __init__(self, items: Words, window_size: int):
        encoded = items.to_arrow().dictionary_encode()
        self.window = window_size
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_numpy()
        widths = np.minimum(items.per_text, window_size)
        self._shortest = int(widths[widths > 0].min(initial=window_size))

        transitions, self._links, self._lengths, token_states = _build_automaton(
            tokens, lengths_to_offsets(items.per_text)
        )
        keys = [
            self._key(state, token)
            for state, row in enumerate(transitions)
            for token in row
        ]
        targets = [target for row in transitions for target in row.values()]
        order = np.argsort(keys)
        self._keys = np.array(keys, np.int64)[order]
        self._targets = np.array(targets, np.int32)[order]

        # A window's id is its state. A short item is the longest sequence in its state.
        item_idx = row_indices(items.per_text)
        is_window_end = concat_ranges(1, items.per_text) >= widths[item_idx]
        token_states = token_states[is_window_end]
        item_idx = item_idx[is_window_end]
        has_full_window = (self._lengths >= window_size) & (
            self._lengths[self._links] < window_size
        )
        states = np.where(
            widths[item_idx] < window_size,
            token_states,
            self._nearest(has_full_window)[token_states],
        )
        states, self._items = np.unique(np.array([states, item_idx]), axis=1)
        self._item_counts = np.bincount(states, minlength=len(transitions))
        self._item_starts = lengths_to_offsets(self._item_counts)
        self._window_above = self._nearest(self._item_counts > 0)

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last word index, word count and window id of every window match."""
        states, match_lengths = self.longest_matches(words)
        last_word_idx = np.flatnonzero(match_lengths >= self._shortest)
        window_ids = self._window_above[states[last_word_idx]]
        matches = [np.empty((3, 0), np.int64)]
        while len(last_word_idx):
            last_word_idx = last_word_idx[window_ids != _ROOT]
            window_ids = window_ids[window_ids != _ROOT]
            widths = np.minimum(self._lengths[window_ids], self.window)
            matches.append(
                np.array([last_word_idx, widths, window_ids])[
                    :, widths <= match_lengths[last_word_idx]
                ]
            )
            window_ids = self._window_above[self._links[window_ids]]
        return tuple(np.hstack(matches))

    def items_of(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened indices of the items containing each window, and counts per window."""
        counts = self._item_counts[window_ids]
        return self._items[concat_ranges(self._item_starts[window_ids], counts)], counts

    def longest_matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        Words are scanned in parallel lanes, each starting one window early so that no window is
        missed at a lane boundary. Matches longer than a window may be truncated, and runs of
        in-vocabulary words that are too short for any window are skipped.
        """
        tokens = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(_NONE).to_numpy()
        )
        starts, lengths = find_runs(tokens == _NONE, row_indices(words.per_text))
        is_candidate = (tokens[starts] != _NONE) & (lengths >= self._shortest)
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        n_lanes = -(-lengths // _LANE_WORDS)
        run_idx = row_indices(n_lanes)
        lane_start = starts[run_idx] + _LANE_WORDS * concat_ranges(0, n_lanes)
        lane_end = np.minimum(lane_start + _LANE_WORDS, (starts + lengths)[run_idx])

        states, match_lengths = np.zeros((2, len(tokens)), np.int64)
        pos = np.maximum(lane_start - self.window + 1, starts[run_idx])
        state, length = np.zeros((2, len(pos)), np.int64)
        while len(pos):
            self._read(state, length, tokens[pos])
            in_lane = pos >= lane_start
            states[pos[in_lane]], match_lengths[pos[in_lane]] = (
                state[in_lane],
                length[in_lane],
            )
            is_active = pos + 1 < lane_end
            pos, lane_start, lane_end, state, length = (
                x[is_active] for x in (pos + 1, lane_start, lane_end, state, length)
            )
        return states, match_lengths

    def _read(self, state: np.ndarray, length: np.ndarray, tokens: np.ndarray) -> None:
        """Advance each lane in place. Every in-vocabulary word has a transition from the root."""
        lanes = np.arange(len(state))
        while len(lanes):
            keys = self._key(state[lanes], tokens[lanes])
            slots = np.searchsorted(self._keys, keys)
            has_transition = self._keys.take(slots, mode="clip") == keys
            matched_lanes = lanes[has_transition]
            lanes = lanes[~has_transition]
            state[matched_lanes] = self._targets[slots[has_transition]]
            length[matched_lanes] += 1
            state[lanes] = self._links[state[lanes]]
            length[lanes] = self._lengths[state[lanes]]

    def _key(self, state, token):
        return state * len(self._vocabulary) + token

    def _nearest(self, is_marked: np.ndarray) -> np.ndarray:
        """Return the first marked state on each state's suffix link chain, or the root if none."""
        nearest = np.where(is_marked, np.arange(len(is_marked)), self._links)
        while (nearest != nearest[nearest]).any():
            nearest = nearest[nearest]
        return nearest.astype(np.int32)


def _build_automaton(tokens: np.ndarray, offsets: np.ndarray):
    """Return per-state transitions, suffix links and max lengths, and the state after each token."""
    transitions = [{}]
    links = [_NONE]
    lengths = [0]
    token_states = []

    def add_state(state_transitions: dict, link: int, length: int) -> int:
        transitions.append(state_transitions)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_successor(state: int, token: int) -> int:
        """Return the state whose longest sequence is this state's plus `token`, cloning if needed."""
        target = transitions[state][token]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state != _NONE and transitions[state].get(token) == target:
            transitions[state][token], state = clone, links[state]
        return clone

    def extend(state: int, token: int) -> int:
        if token in transitions[state]:
            return get_or_clone_successor(state, token)
        new_state = add_state({}, _ROOT, lengths[state] + 1)
        while state != _NONE and token not in transitions[state]:
            transitions[state][token], state = new_state, links[state]
        if state != _NONE:
            links[new_state] = get_or_clone_successor(state, token)
        return new_state

    for item_tokens in np.split(tokens, offsets[1:-1]):
        last_state = _ROOT
        for token in item_tokens.tolist():
            last_state = extend(last_state, token)
            token_states.append(last_state)
    links[_ROOT] = _ROOT
    return transitions, *(
        np.array(values, np.int32) for values in (links, lengths, token_states)
    )
