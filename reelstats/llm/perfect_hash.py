"""Minimal perfect hashing of whole numbers with numpy."""

from __future__ import annotations

import numpy as np

from reelstats.llm.words import mixed


class PerfectHash:
    """Gives each of ``keys`` (distinct) its own number from 0 to their count less one.

    Keys that meet no other in a table twice their size are settled there;
    the rest go on to a smaller table. A key's number is its rank among all
    settled places. ``keys`` in the order of their numbers are kept, so that
    a foreign key is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []  # rank of each place among the settled ones, or -1
        self.keys, left, settled = np.zeros(len(keys), np.int64), np.asarray(keys, np.int64), 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            ranks = np.where(alone, settled + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(ranks)
            own = ranks[place]
            self.keys[own[own >= 0]] = left[own >= 0]
            left, settled = left[own < 0], settled + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(mixed(keys.astype(np.uint64)) + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``; -1 for those that weren't hashed."""
        keys = np.asarray(keys, np.int64)
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, ranks in enumerate(self.levels):
            own = ranks[self._places(keys[left], level, len(ranks))]
            found[left[own >= 0]] = own[own >= 0]
            left = left[own < 0]
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found
