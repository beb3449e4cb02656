"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

from dataclasses import dataclass
from functools import cached_property
from math import sqrt

import numpy as np
import pyarrow as pa

from fxtally.llm.batches import TokenizedTexts, run_offsets, splitmix64, string_hashes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles permuted at a time, chosen so the working set fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_words`` words.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(texts)
    # Zero padding stops shingles from crossing text boundaries and pads short texts to a full shingle.
    pad_offsets = (shingle_words - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(len(words.index) + pad_offsets[-1], np.uint64)
    padded[np.arange(len(words.index)) + pad_offsets[words.owner]] = string_hashes(
        words.distinct
    )[words.index]
    hashes = padded[: len(padded) - shingle_words + 1]
    for shift in range(1, shingle_words):
        hashes = hashes * _HASH_MULTIPLIER + padded[shift : shift + len(hashes)]
    hashes = splitmix64(hashes)

    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + count])
        for start, count in zip(words.bounds + pad_offsets, counts)
    )
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_shingles]


@dataclass(frozen=True)
class BitMinHash:
    """MinHash that stores ``bits`` bits per value. Each LSH band uses ``band_rows`` full-width values.

    With the defaults, two sets with Jaccard similarity 0.75 share no band with probability about 1e-6.
    """

    permutations: int = 256
    bits: int = 2
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "keep 1, 2, 4 or 8 bits of so many minima that they fill 64-bit words"
            )
        if not 1 <= self.band_rows <= self.permutations:
            raise ValueError(
                "band_rows must lie between 1 and the number of permutations"
            )

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of MinHash values per set, rehashed so that their low bits are independent."""
        minhashes = np.full(
            (len(sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(minhashes, sets):
            values = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._factors
                np.minimum(row, permuted.min(axis=0), out=row)
        return splitmix64(
            minhashes + (np.arange(self.permutations, dtype=np.uint64) << np.uint64(32))
        )

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        n_bands = self.permutations // self.band_rows
        bands = minhashes[:, : n_bands * self.band_rows].reshape(
            len(minhashes), n_bands, self.band_rows
        )
        return bands.sum(axis=2).view(np.int64)

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row's MinHash values into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minhashes & np.uint64((1 << self.bits) - 1)).reshape(
            len(minhashes), -1, len(shifts)
        )
        return (low_bits << shifts).sum(axis=2)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, correcting for random b-bit collisions."""
        diff_bits = others ^ signature
        shift = self.bits // 2
        while shift:
            diff_bits |= diff_bits >> np.uint64(shift)
            shift //= 2
        low_bit_mask = np.uint64((2**64 - 1) // ((1 << self.bits) - 1))
        n_mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
        return 1 - n_mismatches / (self.permutations * (1 - 2**-self.bits))

    def standard_error(self, similarity: float) -> float:
        collision_prob = 2**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        return sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        start = self.seed * self.permutations + 1
        return splitmix64(np.arange(start, start + self.permutations)).astype(
            np.uint32
        ) | np.uint32(1)
