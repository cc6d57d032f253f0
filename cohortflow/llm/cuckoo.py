"""Cuckoo filters: small sets of fingerprints that keys can be taken out of again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
FULL = 0.85  # share of the slots that a layer fills before the next one is begun
MOVES = 500


class CuckooFilter:
    """A set of 64-bit keys that never misses one it holds, and takes about one in 4,000 others for its own for each layer.

    Every key added must be new, and every key removed must have been added;
    then keys with the same fingerprint each own a copy of it. When the layers
    are full, one more is begun. All have the same size, so that a fingerprint
    belongs to the same two buckets in each and may be taken out of any.
    """

    def __init__(self, buckets: int, stored: bytes = b""):
        if buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self.table = np.frombuffer(stored, "<u2").reshape(-1, buckets, SLOTS).copy()
        self.buckets = buckets

    def __len__(self) -> int:
        return int(np.count_nonzero(self.table))

    def to_bytes(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype("int64").view("uint64")
        return (keys >> np.uint64(48)).astype("u2") | 1, (keys & np.uint64(self.buckets - 1)).astype("int64")

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint, given either of the two."""
        return bucket ^ (mark.astype("int64") * 0x5BD1E995 & (self.buckets - 1))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mark, bucket = self._place(keys)
        found = np.zeros(len(keys), bool)
        for layer in self.table:
            for at in (bucket, self._other(bucket, mark)):
                found |= (layer[at] == mark[:, None]).any(axis=1)
        return found

    def add(self, keys: np.ndarray) -> None:
        mark, bucket = self._place(keys)
        room = int(FULL * self.buckets * SLOTS) - (np.count_nonzero(self.table[-1]) if len(self.table) else self.buckets * SLOTS)
        while len(mark):
            if room <= 0:
                self.table = np.concatenate([self.table, np.zeros((1, self.buckets, SLOTS), "u2")])
                room = int(FULL * self.buckets * SLOTS)
            left = self._fill(self.table[-1], mark[:room], bucket[:room])
            mark, bucket = np.append(left[0], mark[room:]), np.append(left[1], bucket[room:])
            room = 0

    def _fill(self, layer: np.ndarray, mark: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put each fingerprint into its bucket; one that it pushes out moves to its own other bucket.

        Returns those still on the way after ``MOVES`` moves.
        """
        for turn in range(MOVES):
            if not len(mark):
                break
            at, first = np.unique(bucket, return_index=True)  # one a bucket at once
            free = layer[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (at + turn) % SLOTS)
            out = layer[at, slot]
            layer[at, slot] = mark[first]
            waits = np.ones(len(mark), bool)
            waits[first] = False
            pushed = out != 0
            bucket = np.append(bucket[waits], self._other(at, out)[pushed])
            mark = np.append(mark[waits], out[pushed])
        return mark, bucket

    def remove(self, keys: np.ndarray) -> None:
        for mark, bucket in zip(*self._place(keys)):
            both = [bucket, self._other(bucket, mark)]
            layer, side, slot = (found[0] for found in np.nonzero(self.table[:, both] == mark))
            self.table[layer, both[side], slot] = 0
