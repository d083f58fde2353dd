"""Batches of texts and their words, stored as flat byte arrays."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flagfall.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SLICE_BYTES = 2**19
SLICE_ROWS = 1024

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lower-cases A to Z and maps every separator to a space."""
    return bytes(
        _SPACE if chr(code) in separators else code for code in range(256)
    ).lower()


# Tokenisation modes: split on ASCII whitespace, or on every non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract the given byte ranges of `data` as separate texts."""
        return Texts(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte ranges of `data` removed.

        Ranges must be sorted and disjoint, and must not cross text boundaries.
        """
        bounds = np.column_stack([starts, ends]).ravel()
        lengths = np.diff(bounds, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - removed_before)


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) pairs holding at most `max_bytes`, or a single oversized text.

    Working memory therefore scales with the longest text, regardless of Spark's batch size.
    """
    all_texts, start_row = Texts.of(column), 0
    while start_row < len(all_texts):
        start_byte = all_texts.offsets[start_row]
        byte_limit_row = (
            int(np.searchsorted(all_texts.offsets, start_byte + max_bytes, "right")) - 1
        )
        end_row = min(max(start_row + 1, byte_limit_row), start_row + SLICE_ROWS)
        offsets = all_texts.offsets[start_row : end_row + 1]
        yield slice(start_row, end_row), Texts(
            all_texts.data[start_byte : offsets[-1]], offsets - start_byte
        )
        start_row = end_row


class Words:
    """The lower-cased words of a batch of texts, in order. Words never cross text boundaries."""

    def __init__(self, texts: Texts, translation_table: bytes):
        self._data = np.frombuffer(
            texts.data.tobytes().translate(translation_table), np.uint8
        )
        in_word = self._data != _SPACE
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        self.starts = np.flatnonzero(in_word & is_boundary[:-1])
        self.lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - self.starts
        self.per_text = np.diff(np.searchsorted(self.starts, texts.offsets))

    def to_arrow(self) -> pa.BinaryArray:
        return Texts(
            self._data[self._data != _SPACE], lengths_to_offsets(self.lengths)
        ).to_arrow()

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as a little-endian uint64."""
        return (
            sliding_uint64(self._data)[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads()) + self.lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_blocks)
        block_offsets = 8 * concat_ranges(1, n_blocks)
        blocks = sliding_uint64(self._data)[self.starts[word_idx] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - block_offsets, 8)]
        blocks = mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_word_idx] += np.add.reduceat(
            blocks, lengths_to_offsets(n_blocks)[:-1]
        )
        return mix64(hashes)
