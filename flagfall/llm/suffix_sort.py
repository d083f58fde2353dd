"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting", 2007. A difference
cover is a set of remainders such that any two positions can be shifted into it by the same small
offset. Only the suffixes at covered positions are ranked in advance. The rest are sorted by prefix,
one bucket at a time, and ties of any length are broken by comparing two sample ranks.
"""

from collections.abc import Iterator

import numpy as np

from flagfall.llm.arrays import (
    run_start_mask,
    sliding_uint64,
    row_indices,
    concat_ranges,
    find_runs,
    mix64,
)

# Minimal difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    2: (0, 1),
    4: (0, 1, 2),
    8: (0, 1, 2, 4),
    16: (0, 1, 2, 5, 8),
    32: (0, 1, 2, 3, 7, 11, 19),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}

BUCKET_SUFFIXES = 2**15


class SuffixSorter:
    """Sorts the suffixes of a text by their first `depth` bytes. `depth` must be at least 2."""

    def __init__(self, text: np.ndarray, depth: int):
        self._depth = depth
        self._period = period = max(
            period for period in DIFFERENCE_COVERS if 2 * period <= depth
        )
        self._text = text
        padded = np.concatenate([text, np.zeros(period, np.uint8)])
        self._heads = np.ndarray(len(text), f"S{period}", padded, strides=(1,))

        remainders = np.arange(period)
        is_covered = np.isin(
            (remainders[:, None] + remainders) % period, DIFFERENCE_COVERS[period]
        )
        self._shifts = (is_covered[:, None] & is_covered[None]).argmax(axis=2)
        self._place_in_cover = np.cumsum(is_covered[0]) - 1
        # Ranks must not extend past `depth` for any shift; remaining bytes are compared directly.
        ranked_periods = depth // period - 1
        self._sample_ranks = self._rank_sample(ranked_periods)
        self._tails = sorted({ranked_periods * period, depth - period})

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each suffix array bucket with a mask of suffixes that differ from their predecessor.

        Every suffix must be at least `depth` bytes long. Equal suffixes share a bucket.
        """
        prefix_keys = sliding_uint64(self._text)[suffixes].byteswap() >> 8 * max(
            8 - self._depth, 0
        )
        order = np.argsort(prefix_keys)
        splitters = prefix_keys[order[bucket_size::bucket_size]]
        for bucket in np.split(
            suffixes[order], np.searchsorted(prefix_keys[order], splitters)
        ):
            if len(bucket):
                yield self._sort_bucket(bucket)

    def _rank_sample(self, n_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by their first `n_periods` periods using prefix doubling.

        This works because a sampled position shifted by one period is also in the sample.
        """
        cover = DIFFERENCE_COVERS[self._period]
        sample = (np.arange(0, len(self._text), self._period)[:, None] + cover).ravel()
        ranks = _dense_ranks(self._heads[sample[sample < len(self._text)]])
        ranked_periods = 1
        while ranked_periods < n_periods:
            step = min(ranked_periods, n_periods - ranked_periods)
            shifted_ranks = np.pad(ranks + 1, (0, step * len(cover)))[
                step * len(cover) :
            ]
            ranks = _dense_ranks(ranks * (len(ranks) + 1) + shifted_ranks)
            ranked_periods = ranked_periods + step
        return ranks

    def _sort_bucket(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by prefix, then break ties with a quicksort vectorised over all equal-prefix runs."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        suffixes = suffixes[order]
        is_run_start = run_start_mask(prefixes[order])
        starts, sizes = find_runs(np.cumsum(is_run_start))
        while (sizes > 1).any():
            starts = starts[sizes > 1]
            sizes = sizes[sizes > 1]
            tied_idx = concat_ranges(starts, sizes)
            run_idx = row_indices(sizes)
            pivot_hashes = mix64((starts + sizes).astype(np.uint64)).view(np.int64)
            signs = self._compare(
                suffixes[tied_idx], suffixes[starts + pivot_hashes % sizes][run_idx]
            )
            order = np.argsort(3 * run_idx + signs, kind="stable")
            suffixes[tied_idx], signs = suffixes[tied_idx[order]], signs[order]
            partition_starts, sizes = find_runs(run_idx, signs)
            is_run_start[tied_idx[partition_starts]] = True
            starts = tied_idx[partition_starts][signs[partition_starts] != 0]
            sizes = sizes[signs[partition_starts] != 0]
        return suffixes, is_run_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare each pair of equal-prefix suffixes in constant time, returning -1, 0 or 1."""
        shift = self._shifts[left % self._period, right % self._period]
        signs = np.sign(
            self._sample_rank(left + shift) - self._sample_rank(right + shift)
        )
        for tail_offset in self._tails:
            tied_idx = np.flatnonzero((signs == 0) & (left != right))
            left_bytes = self._heads[left[tied_idx] + tail_offset]
            right_bytes = self._heads[right[tied_idx] + tail_offset]
            differs = left_bytes != right_bytes
            signs[tied_idx[differs]] = np.where(
                left_bytes[differs] < right_bytes[differs], -1, 1
            )
        return signs

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, self._period)
        sample_idx = (
            periods * len(DIFFERENCE_COVERS[self._period])
            + self._place_in_cover[remainders]
        )
        return self._sample_ranks[sample_idx]


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks
