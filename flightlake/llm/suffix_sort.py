"""Sorting suffixes by hashed comparisons.

Prefix sums of a polynomial hash give the hash of any stretch of text in
constant time. A binary search over them finds how far two suffixes agree, so a
comparison takes as many steps as the logarithm of that length. Suffixes that
differ within their first eight bytes need no search. The merge sort works on all
blocks of one size at once. What the hashes claim about neighbours is then checked
on the bytes themselves.
"""

from __future__ import annotations

import numpy as np

from flightlake.llm.words import powers

TRIES = 4   # hash functions to go through before giving up on a text


def _leading(count: np.ndarray) -> np.ndarray:
    """Masks for the first ``count`` of eight bytes."""
    masks = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)
    return masks[np.clip(count, 0, 8)]


class Suffixes:
    """Suffixes of ``data`` that begin at ``start`` and are compared over ``size`` bytes at most."""

    def __init__(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        self.longest = int(size.max(initial=0))
        self.data = np.append(data, np.zeros(2 * self.longest + 2, np.uint8))
        self.start, self.size = start, size
        self.eight = self._eight_bytes()
        self.head = self.eight[start] & _leading(size)

    def _eight_bytes(self) -> np.ndarray:
        """At every place, the next eight bytes as one number that sorts like them."""
        padded = np.append(self.data, np.zeros(7, np.uint8))
        return np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(">u8").ravel().astype(np.uint64)

    def _hash_with(self, seed: int) -> None:
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        size = len(self.data)
        self.sums = np.append(np.uint64(0), np.cumsum(values[self.data] * powers(size), dtype=np.uint64))
        self.scale = powers(size, -1)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes numbered ``a`` and ``b`` share, by their hashes."""
        x, y = self.start[a], self.start[b]
        most, known = np.minimum(self.size[a], self.size[b]), np.zeros(len(a), np.int64)
        step = 1 << max(0, self.longest.bit_length() - 1)
        while step:
            to = known + step
            same = ((self.sums[x + to] - self.sums[x]) * self.scale[x]
                    == (self.sums[y + to] - self.sums[y]) * self.scale[y])
            known = np.where(same, to, known)
            step >>= 1
        return np.minimum(known, most)

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; a prefix comes first, then the lower number."""
        result = self.head[a] < self.head[b]
        alike = np.flatnonzero(self.head[a] == self.head[b])
        a, b = a[alike], b[alike]
        shared = self.common(a, b)
        x = np.where(shared < self.size[a], self.data[self.start[a] + shared].astype(np.int64), -1)
        y = np.where(shared < self.size[b], self.data[self.start[b] + shared].astype(np.int64), -1)
        result[alike] = (x < y) | ((x == y) & (a < b))
        return result

    def _merge_sort(self) -> np.ndarray:
        count = len(self.start)
        order, width = np.arange(count), 1
        while width < count:
            # Each element of a left block looks for its place in the right one, whose elements take the places left over.
            place = np.flatnonzero(np.arange(count) // width % 2 == 0)
            low = np.minimum(place // width * width + width, count)
            first, high = low.copy(), np.minimum(low + width, count)
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) // 2
                after = self.before(order[middle], order[place[open_]])
                low[open_[after]] = middle[after] + 1
                high[open_[~after]] = middle[~after]
                open_ = open_[low[open_] < high[open_]]
            taken = np.zeros(count, bool)
            taken[place + low - first] = True
            merged = np.empty_like(order)
            merged[place + low - first] = order[place]
            merged[~taken] = order[np.arange(count) // width % 2 == 1]
            order, width = merged, 2 * width
        return order

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """The order of the suffixes, and how many bytes each shares with the one before it."""
        for seed in range(TRIES):
            self._hash_with(seed)
            order = self._merge_sort()
            claimed = np.append(0, self.common(order[:-1], order[1:])) if len(order) else np.zeros(0, np.int64)
            if self._verified(order, claimed):
                return order, claimed
        raise ArithmeticError(f"{TRIES} hash functions collided on one text")

    def _verified(self, order: np.ndarray, claimed: np.ndarray) -> bool:
        """Whether neighbours share just the bytes that they should, and stand in order."""
        a, b, claimed = order[:-1], order[1:], claimed[1:]
        for at in range(0, self.longest, 8):
            differing = self.eight[self.start[a] + at] ^ self.eight[self.start[b] + at]
            if np.any(differing & _leading(claimed - at)):
                return False
        more = claimed < np.minimum(self.size[a], self.size[b])
        return bool(np.all(self.data[(self.start[a] + claimed)[more]] < self.data[(self.start[b] + claimed)[more]]))
