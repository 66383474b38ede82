"""A cuckoo filter: a compact set of hashed keys that also supports deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Approximate membership of 64-bit keys, without false negatives.

    Each key leaves a 16-bit mark in one of two buckets of four slots; the second
    bucket follows from the first one and the mark, so marks can be moved and
    removed without their keys.  A full table doubles: the marks cannot be spread
    again, so the owner rebuilds it from its keys (see :meth:`of`).
    """

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = len(table) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) / (SLOTS * 0.8)))))
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made.add(int(key)) for key in keys):
                return made
            buckets *= 2

    def _marks(self, keys: np.ndarray):
        keys = keys.astype(np.uint64)
        mark = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys & np.uint64(self.mask)).astype(np.int64)
        return mark, first, first ^ self._jump(mark)

    def _jump(self, mark):
        return (mark * 0x5BD1E995) & self.mask

    def add(self, key: int) -> bool:
        """Add a key; False if there was no room, in which case the filter must be rebuilt."""
        mark, first, second = (int(x[0]) for x in self._marks(np.array([key]).astype(np.int64)))
        for bucket in (first, second):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket ^= self._jump(mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        """Take out one mark of a key that was added."""
        mark, first, second = (int(x[0]) for x in self._marks(np.array([key]).astype(np.int64)))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[bucket] == mark)
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._marks(keys)
        mark = mark[:, None]
        return ((self.table[first] == mark) | (self.table[second] == mark)).any(axis=1)

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())
