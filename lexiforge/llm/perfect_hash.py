"""Minimal perfect hashing of 64-bit key hashes, built and read with whole arrays.

Keys are thrown at a row of bits; those that land alone keep their bit, the
others go on to the next, shorter row.  A key's number is the count of set bits
before its own, so n keys get the numbers 0 to n - 1 and every look-up takes a
few steps, however many keys there are.
"""

from __future__ import annotations

import numpy as np

ROOM = 2
WORD = 64


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Scrambles 64-bit integers; different inputs stay different."""
    x = values.astype(np.uint64) ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers for a fixed set of distinct 64-bit hashes.  Other hashes get any number, or -1."""

    def __init__(self, rows: np.ndarray, words: np.ndarray):
        self.rows = rows
        self.words = words
        self.rank = np.concatenate([[0], np.cumsum(np.bitwise_count(words))]).astype(np.int64)

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        rows, words, left = [], [], hashes.astype(np.uint64)
        while len(left):
            n = -(-ROOM * len(left) // WORD) * WORD
            at = (mix(left, len(rows) + 1) % np.uint64(n)).astype(np.int64)
            alone = np.bincount(at, minlength=n) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            rows.append(n)
            left = left[~alone[at]]
        return cls(np.array(rows, np.int64), np.concatenate(words) if words else np.zeros(0, "<u8"))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), -1, np.int64)
        open_, first = np.arange(len(hashes)), 0
        for k, n in enumerate(self.rows.tolist()):
            at = first + (mix(hashes[open_], k + 1) % np.uint64(n)).astype(np.int64)
            word, bit = self.words[at // WORD], (at % WORD).astype(np.uint64)
            set_ = (word >> bit & np.uint64(1)).astype(bool)
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[set_]] = (self.rank[at // WORD] + before)[set_]
            open_, first = open_[~set_], first + n
        return out
