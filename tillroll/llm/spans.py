"""Equal stretches of text, found with a hash table of spans whose bytes are
compared, so that no two different stretches are ever taken for one."""

from __future__ import annotations

import numpy as np

from tillroll.llm.words import mixed

# Spans up to this length are hashed and compared eight bytes at a time, longer
# ones as Python bytes.
SHORT_BYTES = 64
# ``_KEEP[n]`` keeps the first n of eight bytes.
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class SpanTable:
    """A hash table of byte spans with open addressing, filled with all spans
    at once: in each step every waiting span looks at its next place."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray):
        self.data, self.starts, self.sizes, self.owner = data, starts, ends - starts, owner
        # Eight bytes from every position on, as one number each.
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self.eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.levels = min(int(self.sizes.max(initial=0)), SHORT_BYTES) + 7 >> 3

    def equal_to(self) -> np.ndarray:
        """For each span the number of one span with the same bytes and owner:
        equal spans get the same number, others a different one."""
        n = len(self.starts)
        bits = max(4, int(2 * n).bit_length())
        table = np.full(1 << bits, -1, np.int64)
        hashes = self._hashes()
        found = np.empty(n, np.int64)
        waiting, place = np.arange(n), (hashes >> np.uint64(64 - bits)).astype(np.int64)
        while len(waiting):
            free = table[place] < 0
            table[place[free]] = waiting[free]
            holder = table[place]
            same = (holder == waiting) | (hashes[holder] == hashes[waiting])
            unsure = np.flatnonzero(same & (holder != waiting))
            same[unsure] = self._same_bytes(waiting[unsure], holder[unsure])
            found[waiting[same]] = holder[same]
            waiting, place = waiting[~same], (place[~same] + 1) & (len(table) - 1)
        return found

    def _eight(self, rows: np.ndarray, level: int) -> np.ndarray:
        return self.eights[self.starts[rows] + 8 * level] & _KEEP[np.minimum(self.sizes[rows] - 8 * level, 8)]

    def _bytes(self, row: int) -> bytes:
        return self.data[self.starts[row]: self.starts[row] + self.sizes[row]].tobytes()

    def _hashes(self) -> np.ndarray:
        hashes = mixed(self.owner.astype(np.uint64) << np.uint64(32) ^ self.sizes.astype(np.uint64))
        rows = np.arange(len(self.starts))
        for level in range(self.levels):
            rows = rows[self.sizes[rows] > 8 * level]
            hashes[rows] = mixed(hashes[rows] ^ self._eight(rows, level))
        for row in np.flatnonzero(self.sizes > SHORT_BYTES).tolist():
            hashes[row] ^= np.uint64(hash(self._bytes(row)) & (1 << 64) - 1)
        return hashes

    def _same_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        same = (self.owner[left] == self.owner[right]) & (self.sizes[left] == self.sizes[right])
        rows = np.flatnonzero(same)
        for level in range(self.levels):
            rows = rows[self.sizes[left[rows]] > 8 * level]
            same[rows] = self._eight(left[rows], level) == self._eight(right[rows], level)
            rows = rows[same[rows]]
        for row in np.flatnonzero(same & (self.sizes[left] > SHORT_BYTES)).tolist():
            same[row] = self._bytes(left[row]) == self._bytes(right[row])
        return same
