"""Hashed word shingles of whole texts, for all rows of a column at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from placemart.llm.text_arrays import word_bytes


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers (the finaliser of SplitMix64)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
# A random number for each byte; in the second table one for both cases of A-Z.
_BYTE = mixed(np.arange(256, dtype=np.uint64), 11)
_FOLDED = mixed(_LOWER.astype(np.uint64), 11)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), 0xD1342543DE82EF95, np.uint64))


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the n + 1 row boundaries among the words.

    Words are runs of anything but ASCII white space; with ``fold``, A-Z count as a-z."""
    visible, word, bounds = word_bytes(texts)
    if len(word) == 1:
        return np.empty(0, np.uint64), bounds
    length = np.diff(word)
    place = np.arange(len(visible)) - np.repeat(word[:-1], length)
    values = (_FOLDED if fold else _BYTE)[visible]
    return mixed(np.add.reduceat(values * _powers(int(length.max()))[place], word[:-1])), bounds


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words as hashes, and the row boundaries.

    A row with fewer words has one shingle, all its words; one without words has none."""
    words, bounds = word_hashes(texts)
    count = np.diff(bounds)
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words)) - bounds[row]
    total = np.zeros(len(words), np.uint64)
    for j, factor in enumerate(_powers(size)):
        part = np.zeros(len(words), np.uint64)
        part[:len(words) - j or None] = words[j:]
        part[place + j >= count[row]] = 0
        total += part * factor
    valid = (place + size <= count[row]) | (place == 0)
    row, hashes = row[valid], mixed(total[valid])
    # Rows in the upper bits, hash bits below: one sort brings equal shingles of a row together.
    bits = np.uint64(max(1, len(count)).bit_length())
    order = np.argsort((row.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(count) + 1))
