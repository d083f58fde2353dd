"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches."""

import math
from dataclasses import dataclass

import numpy as np

from flagfall.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    mix64,
)
from flagfall.llm.texts import WHITESPACE_TABLE, Texts, Words

_SHINGLE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of the distinct shingles in each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text shorter than `shingle_words` yields one shingle; a text with no words yields none.
        """
        words = Words(texts, WHITESPACE_TABLE)
        # Zero-pad each text so that short texts still fill one shingle.
        offsets = lengths_to_offsets(words.per_text + shingle_words - 1)
        padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], words.per_text)] = words.hashes()
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for i in range(shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64 + padded[i : i + len(rolling_hashes)]
            )

        counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
        hashes = mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)])
        text_indices = row_indices(counts)
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        is_first = run_start_mask(hashes, text_indices)
        return cls(
            hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))
        )

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit fingerprint of each set as two 64-bit hash sums."""
        offsets = lengths_to_offsets(self.sizes)
        prefix_sums = (
            np.cumsum(np.insert(h, 0, 0)) for h in (self.hashes, mix64(~self.hashes))
        )
        return tuple(np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums)

    def samples(self, n_samples: int) -> np.ndarray:
        """Return the MinHash signature matrix: one row per permutation, one column per set."""
        multipliers = _generate_salts(n_samples).astype(np.uint32) | 1
        values = self.hashes.astype(np.uint32) | 1
        set_indices = row_indices(self.sizes)
        samples = np.full((n_samples, len(self.sizes)), 2**32 - 1, np.uint32)
        for batch_start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
            starts = np.flatnonzero(run_start_mask(set_indices[batch]))
            minima = [
                np.minimum.reduceat(values[batch] * factor, starts)
                for factor in multipliers
            ]
            batch_sets = set_indices[batch][starts]
            samples[:, batch_sets] = np.minimum(samples[:, batch_sets], minima)
        return samples


@dataclass(frozen=True)
class Banding:
    """LSH banding: sets are candidates if all `n_rows` samples match in any of `n_bands` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, n_samples: int
    ) -> "Banding":
        """Choose the banding with the most rows per band that meets `miss_rate` at `threshold`.

        `miss_rate` is the false negative rate. At most 40 bands are used, unless each has one row.
        """
        feasible = []
        for n_rows in range(1, 13):
            band_match_prob = min(threshold**n_rows, 1 - miss_rate)
            n_bands = math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
            if n_bands * n_rows <= n_samples and (n_bands <= 40 or n_rows == 1):
                feasible.append(cls(n_bands, n_rows))
        if not feasible:
            raise ValueError(
                f"{n_samples} samples are too few for a threshold of {threshold}"
            )
        return feasible[-1]

    def keys(self, samples: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set."""
        sample_hashes = _hash_with_salts(samples[: self.n_bands * self.n_rows])
        return (
            sample_hashes.reshape(self.n_bands, self.n_rows, -1)
            .sum(axis=1)
            .view(np.int64)
            .T
        )


def odd_sketches(samples: np.ndarray, n_bits: int) -> np.ndarray:
    """Return each set's odd sketch: a bitmap of 64-bit words in which each sample flips one bit.

    Samples shared by two sets cancel in the XOR of their bitmaps, so the result reflects only the
    few that differ (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using
    Odd Sketches", 2014).
    """
    n_sets = samples.shape[1]
    bit_indices = (_hash_with_salts(samples) % n_bits).view(np.int64) + np.arange(
        n_sets
    ) * n_bits
    is_odd = np.bincount(bit_indices.ravel(), minlength=n_sets * n_bits) % 2 == 1
    return np.packbits(is_odd).view(np.int64).reshape(n_sets, n_bits // 64)


def max_hamming_distance(
    threshold: float, n_samples: int, n_bits: int, deviations: float
) -> float:
    """Return the Hamming distance cutoff for odd sketches.

    This is the expected distance at similarity `threshold` plus `deviations` standard deviations.
    """
    flips = 2 * n_samples * (1 - threshold)
    slope = math.exp(-2 * flips / n_bits)
    collision_variance = n_bits / 4 * (1 - slope**2) - flips * slope**2
    sampling_variance = 2 * flips * threshold * slope**2
    return n_bits / 2 * (1 - slope) + deviations * math.sqrt(
        collision_variance + sampling_variance
    )


def _generate_salts(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def _hash_with_salts(samples: np.ndarray) -> np.ndarray:
    """Hash each sample with a salt derived from its permutation index."""
    return mix64(samples + _generate_salts(len(samples))[:, None])
