"""Packed bit vectors that count the ones before any position."""

from __future__ import annotations

import numpy as np


def pack(bits: np.ndarray) -> np.ndarray:
    """Booleans as unsigned 64-bit words, the first bit lowest."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


class Bits:
    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.uint64(0))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype="int64")])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).astype("uint64") & np.uint64(1)).astype("int64")

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Number of ones before each position."""
        lower = (np.uint64(1) << (positions & 63).astype("uint64")) - np.uint64(1)
        return self.before[positions >> 6] + np.bitwise_count(self.words[positions >> 6] & lower)
