"""A minimal perfect hash function over 64-bit keys (BBHash; Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes its keys into a bit array with two bits per key. A key with no collision sets its
bit, and colliding keys fall through to the next, smaller level. A key's slot is the rank of its bit
(the number of set bits before it). This takes about 3.3 bits per key and under two probes on average.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from fxtally.llm.batches import lengths_to_offsets, splitmix64, unique_counts

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """``words`` holds the concatenated bit arrays, with ``row_words[i]`` 64-bit words for level ``i``."""

    row_words: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        if len(unique_counts(keys)[0]) < len(keys):
            raise ValueError("the keys of a perfect hash function must be distinct")
        levels = []
        while len(keys):
            n_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            bits = _bit_in_row(keys, len(levels), n_bits)
            is_unique = np.bincount(bits, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[bits]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        return (
            len(self.row_words).to_bytes(8, "little")
            + self.row_words.tobytes()
            + self.words.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return a unique slot below the key count for each known key. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.row_words.tolist()):
            bits = _bit_in_row(keys[pending], level, 64 * n_words)
            word_idx = word_offset + bits // 64
            mask = np.uint64(1) << (bits % 64).astype(np.uint64)
            is_set = (self.words[word_idx] & mask) != 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                self.words[word_idx] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _bit_in_row(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys) + np.uint64(level + 1)) % np.uint64(n_bits)
    ).astype(np.int64)
