"""A compressed full-text index of word sequences: backward search over a wavelet matrix.

The index holds the Burrows-Wheeler transform of its text as bit planes, with a
count of ones for every 64 bits, so it takes little more than one bit per word
and bit of the alphabet.  Searches run for many patterns at once.
"""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Index of ``text``, numbers from 0 on; finds patterns of up to ``depth`` of them.

    A 0 ends the text and each stretch of it; no pattern holds one."""

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        symbols = int(text.max(initial=0)) + 1
        order = self._sorted_suffixes(text, depth)
        row = text[order - 1]  # the symbol before each suffix
        self._planes: list[tuple[np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            packed = np.zeros(self.size // 64 + 1, np.uint64)
            packed.view(np.uint8)[:-(-self.size // 8)] = np.packbits(ones, bitorder="little")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)).astype(np.uint32)
            self._planes.append((packed, before, self.size - int(ones.sum())))
            row = np.concatenate([row[~ones], row[ones]])
        starts = np.append(0, np.cumsum(np.bincount(text, minlength=symbols)))[:-1]
        alphabet = np.arange(symbols)
        self._shift = starts - self._descend(alphabet, np.zeros(symbols, np.int64))

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffix starts, sorted by at least their first ``depth`` symbols."""
        rank, known = text.astype(np.int64), 1
        while True:
            following = np.zeros(len(text), np.int64)
            following[:-known] = rank[known:] + 1
            key = rank * (len(text) + 2) + following
            order, known = np.argsort(key), 2 * known
            ranked = key[order]
            new = ranked[1:] != ranked[:-1]
            if known >= depth or new.all():
                return order
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.append(0, new))

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, (packed, before, zeros) in zip(reversed(range(len(self._planes))), self._planes):
            block, inside = places >> 6, (places & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << inside) - np.uint64(1)))
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns that grow by one symbol at the front."""
        both = self._descend(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        shift = self._shift[symbols]
        return both[:len(low)] + shift, both[len(low):] + shift


def repeated_windows(index: FMIndex, text: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which windows of ``text`` occur at least twice in ``index``, as a bit mask for each stretch.

    A stretch holds ``counts`` windows (63 at most) from ``starts`` on.  A window
    is read backwards from its end.  Where the longest run of symbols that
    occurs twice breaks off, all windows over the break are single as well, so
    the search goes on behind it.
    """
    masks = np.zeros(len(starts), np.int64)
    lane = np.flatnonzero(counts > 0)
    at, read = np.zeros(len(lane), np.int64), np.zeros(len(lane), np.int64)
    low, high = np.zeros(len(lane), np.int64), np.full(len(lane), index.size)
    while len(lane):
        low, high = index.extend(text[starts[lane] + at + window - 1 - read], low, high)
        single = high - low < 2
        read += 1
        whole = ~single & (read == window)
        masks[lane[whole]] |= np.int64(1) << at[whole]
        at += np.where(single, window + 1 - read, whole)
        again = single | whole
        read[again], low[again], high[again] = 0, 0, index.size
        left = at < counts[lane]
        if not left.all():
            lane, at, read, low, high = (a[left] for a in (lane, at, read, low, high))
    return masks
