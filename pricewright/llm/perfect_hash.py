"""A minimal perfect hash function for 128-bit keys.

Based on Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for
massive key sets" (2017). Each level is a bit array in which collision-free keys set their bit;
colliding keys move on to the next level. A key's slot is its rank: the number of preceding set bits.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pricewright.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash(NamedTuple):
    """The 64-bit words of all levels, the level offsets, and the set-bit count before each word."""

    words: np.ndarray
    level_offsets: np.ndarray
    ranks: np.ndarray

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Map the n known keys to slots 0 to n - 1. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (start, end) in enumerate(pairwise(self.level_offsets.tolist())):
            if not len(pending):
                break
            bits = _bit_positions(high[pending], low[pending], level, end - start)
            word_indices = start + bits // 64
            masks = np.uint64(1) << (bits % 64).astype(np.uint64)
            found = self.words[word_indices] & masks > 0
            ranks = self.ranks[word_indices] + np.bitwise_count(
                self.words[word_indices] & (masks - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
        return slots


def build_perfect_hash(high: np.ndarray, low: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash for distinct keys, given as their unsigned 64-bit halves."""
    levels = []
    while len(high):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("The keys are not distinct.")
        num_words = -(-_BITS_PER_KEY * len(high) // 64)
        bits = _bit_positions(high, low, len(levels), num_words)
        collision_free = np.bincount(bits, minlength=64 * num_words) == 1
        levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
        high = high[~collision_free[bits]]
        low = low[~collision_free[bits]]
    words = np.concatenate([np.empty(0, np.uint64), *levels])
    level_sizes = np.array([len(level) for level in levels], np.int64)
    return PerfectHash(
        words,
        lengths_to_offsets(level_sizes),
        lengths_to_offsets(np.bitwise_count(words))[:-1],
    )


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_words: int
) -> np.ndarray:
    return (
        mix64(mix64(high + np.uint64(level)) ^ low) % np.uint64(64 * num_words)
    ).astype(np.int64)
