"""A deterministic transducer that counts the tokens of a byte-pair encoding.

A sequence of pieces is the encoding of its text exactly if each two neighbours are the encoding of
theirs (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So after any prefix, all
that matters for the rest is which pieces may be under way, and how many tokens each would follow.
That set is a state. A transition reads a character and is annotated with the change in the token
count, which is negative where a long piece replaces several short ones.

The whole automaton is far larger than what any corpus visits, so transitions are compiled when
they are first taken and kept in a hash table that NumPy reads for many chunks at once.
"""

import math
import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping

import numpy as np

from flagfall.llm.arrays import GOLDEN_RATIO_64

START_STATE = 0

# Symbol 0 is a no-op. Symbols 1 to 4 are out-of-vocabulary characters, costing one token per byte.
PADDING = 0
_FIRST_CHARACTER = 5

_SYMBOL_BITS = 21
_COUNT_BITS = 16
_EMPTY = -1


class Vocabulary:
    """Sorted BPE pieces and their adjacency rules. Sets of pieces are represented as bitmasks."""

    def __init__(self, ranks: Mapping[str, float]):
        """Build the vocabulary from merge ranks. Lower ranks merge first, leftmost on ties."""
        self._ranks = ranks
        self._halves = {
            piece: pair for piece in ranks if (pair := self._last_merge(piece))
        }
        self.pieces = sorted(
            piece for piece in ranks if len(piece) == 1 or piece in self._halves
        )
        self.everything = (1 << len(self.pieces)) - 1
        self._merges_with = defaultdict(list)
        for piece, (left, right) in self._halves.items():
            self._merges_with[left].append((right, ranks[piece]))
        by_prefix = defaultdict(list)
        for piece_id, piece in enumerate(self.pieces):
            for part, merge_rank in self._edge(piece, side=0):
                by_prefix[part].append((merge_rank, piece_id))
        self._begun_by = {part: sorted(entries) for part, entries in by_prefix.items()}

    def followers(self, piece: str) -> int:
        """Return a bitmask of pieces that can follow `piece` without a cross-boundary merge."""
        allowed = np.ones(len(self.pieces), bool)
        for left, merge_rank in self._edge(piece, side=1):
            for right, rank in self._merges_with.get(left, ()):
                if rank < merge_rank:
                    entries = self._begun_by.get(right, [])
                    conflicts = entries[bisect_left(entries, (rank, 0)) :]
                    allowed[[piece_id for _, piece_id in conflicts]] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def starting_with(self, prefix: str) -> range:
        """Return the ID range of the pieces that start with `prefix`."""
        start = bisect_left(self.pieces, prefix)
        return range(
            start, bisect_left(self.pieces, prefix + chr(sys.maxunicode), start)
        )

    def _edge(self, piece: str, side: int):
        """Yield each part along one edge of the piece's merge tree, with its parent's rank."""
        yield piece, math.inf
        while piece in self._halves:
            piece, merge_rank = self._halves[piece][side], self._ranks[piece]
            yield piece, merge_rank

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """Return the final pair merged to form `piece`, or None if no merge produces it."""
        parts = list(piece)
        last_pair = None
        merge_ranks = []
        while len(parts) > 1:
            pairs = enumerate(zip(parts, parts[1:]))
            rank, pos = min(
                (self._ranks.get(a + b, math.inf), pos) for pos, (a, b) in pairs
            )
            if rank == math.inf:
                return None
            last_pair = parts[pos], parts[pos + 1]
            parts[pos : pos + 2] = ["".join(last_pair)]
            merge_ranks.append(rank)
        if merge_ranks != sorted(merge_ranks):
            raise ValueError(
                f"not a byte-pair encoding: {piece!r} ranks before a part of it"
            )
        return last_pair


class Transducer:
    """A token-counting transducer with lazily compiled states and transitions.

    A state is a flat tuple of alternating partial match IDs and lags. A partial match (stored in
    `_attempts`) is a consumed prefix and a bitmask of the pieces that can still complete it. Its
    lag is the current token count minus the number of tokens preceding the match. Partial matches
    and states are assigned IDs in discovery order.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._characters = sorted({c for piece in vocabulary.pieces for c in piece})
        # The first code points that take 1, 2, 3 and 4 bytes in UTF-8, and the end of Unicode.
        range_sizes = np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        self.symbols = np.repeat(
            np.arange(1, _FIRST_CHARACTER, dtype=np.int32), range_sizes
        )
        code_points = [ord(character) for character in self._characters]
        self.symbols[code_points] = np.arange(len(code_points)) + _FIRST_CHARACTER
        self.forget()

    def forget(self) -> None:
        """Clear all caches, invalidating every state ID except `START_STATE`."""
        self._attempts, self._states = _IdRegistry(), _IdRegistry()
        self._advanced, self._after_piece = {}, {}
        self._states.number(
            (self._attempts.number(("", self._vocabulary.everything)), 0)
        )
        self._table = _HashTable(bits=16)

    @property
    def n_transitions(self) -> int:
        return self._table.size

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one row of symbols per state and return the final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            keys = states << _SYMBOL_BITS | column
            transitions, misses = self._table.get(keys)
            if len(misses):
                new_keys, inverse = np.unique(keys[misses], return_inverse=True)
                compiled = np.array([self._compile(key) for key in new_keys.tolist()])
                self._table.add(new_keys, compiled)
                transitions[misses] = compiled[inverse]
            counts += transitions.astype(np.int16)
            states = transitions >> _COUNT_BITS
        return states, counts

    def _compile(self, key: int) -> int:
        next_state, delta = self._transition(*divmod(key, 1 << _SYMBOL_BITS))
        return next_state << _COUNT_BITS | delta % (1 << _COUNT_BITS)

    def _transition(self, state: int, symbol: int) -> tuple[int, int]:
        if symbol < _FIRST_CHARACTER:
            return (state, 0) if symbol == PADDING else (START_STATE, symbol)
        entries, next_entries = self._states.values[state], []
        for match_id, lag in zip(entries[::2], entries[1::2]):
            extended_id, successor_id = self._advance(match_id, symbol)
            if extended_id is not None:
                next_entries += extended_id, lag
            # Every text has a unique encoding, so exactly one match completes a piece here.
            if successor_id is not None:
                new_match_id, delta = successor_id, 1 - lag
        next_entries[1::2] = [lag + delta for lag in next_entries[1::2]]
        return self._states.number((*next_entries, new_match_id, 0)), delta

    def _advance(self, match_id: int, symbol: int) -> tuple[int | None, int | None]:
        """Return the IDs of the match extended by `symbol` and, if a piece ends, its successor."""
        key = match_id << _SYMBOL_BITS | symbol
        if key not in self._advanced:
            vocabulary = self._vocabulary
            prefix, allowed = self._attempts.values[match_id]
            text = prefix + self._characters[symbol - _FIRST_CHARACTER]
            piece_ids = vocabulary.starting_with(text)
            # Bit 0 of a match's mask corresponds to the first piece that starts with its text.
            allowed >>= piece_ids.start - bisect_left(vocabulary.pieces, prefix)
            allowed &= (1 << len(piece_ids)) - 1
            successor_id = None
            if allowed & 1 and vocabulary.pieces[piece_ids.start] == text:
                allowed = allowed ^ 1
                successor_id = self._attempt_after(text)
            extended_id = self._attempts.number((text, allowed)) if allowed else None
            self._advanced[key] = extended_id, successor_id
        return self._advanced[key]

    def _attempt_after(self, piece: str) -> int:
        if piece not in self._after_piece:
            empty_match = "", self._vocabulary.followers(piece)
            self._after_piece[piece] = self._attempts.number(empty_match)
        return self._after_piece[piece]


class _IdRegistry:
    def __init__(self):
        self.values, self._numbers = [], {}

    def number(self, value) -> int:
        value_id = self._numbers.setdefault(value, len(self.values))
        if value_id == len(self.values):
            self.values.append(value)
        return value_id


class _HashTable:
    """An integer-to-integer hash table with vectorized linear probing."""

    def __init__(self, bits: int):
        self._bits, self.size = bits, 0
        self._keys = np.full(1 << bits, _EMPTY)
        self._values = np.zeros(1 << bits, np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for `keys` and the indexes of any missing keys."""
        slots = self._slots(keys)
        return self._values[slots], np.flatnonzero(self._keys[slots] == _EMPTY)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be distinct and not already in the table."""
        if 2 * (self.size + len(keys)) > len(self._keys):
            occupied = self._keys != _EMPTY
            keys = np.r_[self._keys[occupied], keys]
            values = np.r_[self._values[occupied], values]
            self.__init__((2 * len(keys)).bit_length())
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where it would be inserted."""
        slots = (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )
        probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys != _EMPTY)]
            slots[probing] = (slots[probing] + 1) & (len(self._keys) - 1)
        return slots
