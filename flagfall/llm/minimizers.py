"""Partition text suffixes into buckets by minimizer.

A window is a fixed-length byte prefix of a suffix, and its minimizer is the smallest hash among its
n-grams. Equal windows have equal minimizers, so they can be colocated. Adjacent windows usually
share a minimizer too, so a run of them can be shuffled as a single substring.
"""

from dataclasses import dataclass

import numpy as np

from flagfall.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    row_indices,
    concat_ranges,
    mix64,
)
from flagfall.llm.texts import Texts

_WINDOW_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Stretches:
    """Runs of consecutive windows that share a minimizer. Each window belongs to exactly one run.

    `first` is the byte offset of the run's first window in the text buffer. Only runs flagged
    `is_periodic` can contain duplicate windows.
    """

    text: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    minimizer: np.ndarray
    is_periodic: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window: int, n_grams: int) -> "Stretches":
        """Split texts into runs of at most `n_grams` windows.

        `n_grams` must be a power of two no greater than `window`.
        """
        minimizers, repeat_positions = _compute_minimizers(texts.data, window, n_grams)
        text_starts = texts.offsets[:-1]
        start_limits = np.maximum(texts.offsets[1:] - window + 1, text_starts)
        boundaries = np.concatenate(
            [np.flatnonzero(run_start_mask(minimizers)), text_starts, start_limits]
        )
        boundaries.sort()
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        n_chunks = np.where(
            starts < start_limits[text_indices], -(-lengths // n_grams), 0
        )
        run_indices = row_indices(n_chunks)
        first = starts[run_indices] + n_grams * concat_ranges(0, n_chunks)
        n_windows = np.minimum(boundaries[1:][run_indices] - first, n_grams)
        ngrams_end = first + n_windows + n_grams - 1
        is_periodic = np.searchsorted(repeat_positions, ngrams_end) > np.searchsorted(
            repeat_positions, first
        )
        return cls(
            text_indices[run_indices],
            first,
            n_windows,
            minimizers[first].view(np.int64),
            is_periodic,
        )


def _compute_minimizers(
    data: np.ndarray, window: int, n_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer and the positions near which a minimum-hash n-gram repeats."""
    minimizers = np.empty(max(len(data) - window + 1, 0), np.uint64)
    is_repeat = np.zeros(len(data), bool)
    for batch_start in range(0, len(minimizers), _WINDOW_BATCH_SIZE):
        batch = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1]
        min_hashes = _hash_ngrams(batch, window - n_grams + 1)
        width = 1
        while width < n_grams:
            left = min_hashes[:-width]
            right = min_hashes[width:]
            is_repeat[batch_start : batch_start + len(left)] |= left == right
            min_hashes = np.minimum(left, right)
            width = 2 * width
        minimizers[batch_start : batch_start + len(min_hashes)] = min_hashes
    return minimizers, np.flatnonzero(is_repeat)


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    width = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    return mix64(~hashes)
