"""Suffix sorting by hashes.

With the polynomial hash of every prefix of a buffer, two stretches are compared
in one step, so the common beginning of two suffixes is found by binary search
and a comparison takes logarithmic time.  Sorting is a merge sort that merges
all pairs of runs at once.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0xD6E8FEB86659FD93)


class Suffixes:
    """Suffixes of several texts in one buffer; a text ends at its own end."""

    def __init__(self, texts: list[bytes]):
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)
        self.begin = np.cumsum([0, *map(len, texts)])
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(self.buffer), _BASE)]), dtype=np.uint64)
        letters = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
        self.prefix = np.concatenate([[np.uint64(0)], np.cumsum(letters[self.buffer] * self.powers[:-1], dtype=np.uint64)])

    def common(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes at a and b."""
        low, high = np.minimum(a, b), np.maximum(a, b)
        shift = self.powers[high - low]
        least, most = np.zeros(len(a), np.int64), np.minimum(ends_a - a, ends_b - b)
        for _ in range(int(most.max(initial=0)).bit_length()):
            middle = (least + most + 1) >> 1
            same = ((self.prefix[low + middle] - self.prefix[low]) * shift
                    == self.prefix[high + middle] - self.prefix[high])
            least, most = np.where(same, middle, least), np.where(same, most, middle - 1)
        return least

    def before(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b."""
        n = self.common(a, b, ends_a, ends_b)
        over_a, over_b = a + n >= ends_a, b + n >= ends_b
        last = len(self.buffer) - 1
        return np.where(over_a | over_b, over_a & ~over_b, self.buffer[np.minimum(a + n, last)] < self.buffer[np.minimum(b + n, last)])

    def sort(self, at: np.ndarray, ends: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order that sorts the suffixes of each group; ``group`` is ascending."""
        n, order = len(at), np.arange(len(at))
        first = np.searchsorted(group, group)
        size = np.searchsorted(group, group, "right") - first
        width = 1
        while width < size.max(initial=0):
            place = np.arange(n) - first
            run = place // width
            other = first + np.where(run % 2 == 0, run + 1, run - 1) * width  # start of the run to merge with
            low, high = np.minimum(other, first + size), np.minimum(other + width, first + size)
            start = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) >> 1
                mine, theirs = order[open_], order[middle]
                # equal suffixes of the left run stay in front
                left = run[open_] % 2 == 0
                x, y = np.where(left, theirs, mine), np.where(left, mine, theirs)
                less = self.before(at[x], at[y], ends[x], ends[y])
                right = np.where(left, less, ~less)
                low[open_] = np.where(right, middle + 1, low[open_])
                high[open_] = np.where(right, high[open_], middle)
            target = first + run // 2 * 2 * width + place % width + (low - start)
            merged = np.empty_like(order)
            merged[target] = order
            order, width = merged, 2 * width
        return order

    def longest_match(self, at: np.ndarray, ends: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix, the longest beginning it shares with another of its
        group, and that other.  It is a neighbour in sorted order.  What hashes
        call equal is compared byte by byte."""
        order = self.sort(at, ends, group)
        best, partner = np.zeros(len(at), np.int64), np.arange(len(at))
        x, y = order[:-1], order[1:]
        together = group[x] == group[y]
        x, y = x[together], y[together]
        n = self.common(at[x], at[y], ends[x], ends[y])
        for one, two in ((x, y), (y, x)):
            better = n > best[one]
            best[one[better]], partner[one[better]] = n[better], two[better]
        return best, partner
