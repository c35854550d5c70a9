"""A growing open-addressing table from 64-bit keys to integers, probed a whole array at a time."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """Maps uint64 keys to non-negative int64 values; a missing key gives -1."""

    def __init__(self, bits: int = 16):
        self._clear(bits)

    def _clear(self, bits: int) -> None:
        self.bits, self.size = bits, 0
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, -1, np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots, mask = self._slots(keys), (1 << self.bits) - 1
        found = self.values[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != keys))
        while open_.size:
            slots[open_] = (slots[open_] + 1) & mask
            at = slots[open_]
            found[open_] = self.values[at]
            open_ = open_[(found[open_] >= 0) & (self.keys[at] != keys[open_])]
        return found

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Adds distinct keys that the table does not hold yet."""
        if (self.size + len(keys)) * 2 > 1 << self.bits:
            full = self.values >= 0
            keys, values = np.concatenate([self.keys[full], keys]), np.concatenate([self.values[full], values])
            self._clear(max(self.bits + 1, int(len(keys) * 2).bit_length() + 1))
        self.size += len(keys)
        slots, mask = self._slots(keys), (1 << self.bits) - 1
        left = np.arange(len(keys))
        while left.size:
            free = left[self.values[slots[left]] < 0]
            self.keys[slots[free]] = keys[free]
            self.values[slots[free]] = values[free]
            left = left[(self.values[slots[left]] < 0) | (self.keys[slots[left]] != keys[left])]
            slots[left] = (slots[left] + 1) & mask
