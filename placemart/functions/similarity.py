"""Token-sort address similarity, scored in Arrow batches.

score(a, b) = 100 * 2 * LCS(a', b') / (len(a') + len(b')) where a', b' are the
strings with their whitespace tokens sorted and joined by one space, and LCS is
the length of the longest common character subsequence.  Spark computes a', b'
natively (``text.token_sorted``); only the LCS runs in Python, vectorised over
a whole batch of pairs with the bit-parallel algorithm of Hyyrö (2004): one
machine word per pattern and a handful of numpy operations per text character.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's code with each task instead of importing it on the
# executors, so the scorer runs wherever numpy and pandas are installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD = 64

# Characters counted one by one for the common-character bound: the letters,
# digits and space that address keys consist of.  Every other character is
# counted in one shared class, which keeps the bound exact for any text.
COUNTED_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 "

# A count is stored as that many one bits, up to _BITS of them, and _CLASSES
# counts share one long; what exceeds _BITS is summed over all characters.
_BITS = 6
_CLASSES = 10
_LONGS = -(-(len(COUNTED_CHARACTERS) + 1) // _CLASSES)


def character_counts(col: Column | str, prefix: str) -> list[Column]:
    """How often each character class occurs, as a few longs of bits, and the rest that they don't hold."""
    text = F.col(col) if isinstance(col, str) else col
    counts = [F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit(""))) for ch in COUNTED_CHARACTERS]
    counts.append(F.length(F.translate(text, COUNTED_CHARACTERS, "")))
    one = F.lit(1).cast("long")
    longs = []
    for first in range(0, len(counts), _CLASSES):
        bits = [F.call_function("shiftleft", F.call_function("shiftleft", one, F.least(n, F.lit(_BITS))) - one, F.lit(i * _BITS))
                for i, n in enumerate(counts[first:first + _CLASSES])]
        longs.append(sum(bits[1:], bits[0]))
    held = sum((F.bit_count(v) for v in longs), F.lit(0))
    return [v.alias(f"{prefix}{i}") for i, v in enumerate(longs)] + [(F.length(text) - held).alias(f"{prefix}rest")]


def common_character_bound(left_prefix: str, right_prefix: str) -> Column:
    """Upper bound of the common subsequence of two counted strings.

    Each character of a common subsequence is matched with an equal character
    on the other side, so a character class can contribute at most the smaller
    of its two counts: the one bits that both sides share.  The bound is
    computed natively, pair by pair, before any Python scoring, and takes a
    few operations only, since most pairs of a postcode end here.
    """
    shared = [F.bit_count(F.col(f"{left_prefix}{i}").bitwiseAND(F.col(f"{right_prefix}{i}"))) for i in range(_LONGS)]
    return sum(shared, F.least(F.col(f"{left_prefix}rest"), F.col(f"{right_prefix}rest")))


def _lcs_bigint(a: str, b: str) -> int:
    """Bit-parallel LCS on Python integers, for patterns longer than one word."""
    if len(a) > len(b):
        a, b = b, a
    n = len(a)
    if n == 0:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << n) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return n - bin(v).count("1")


def _codes(strings: list[str], width: int) -> np.ndarray:
    """Code points of each string in an (n, width) uint32 array, 0-padded."""
    if width == 0:
        return np.zeros((len(strings), 0), dtype=np.uint32)
    arr = np.array(strings, dtype=f"<U{width}")
    return arr.view(np.uint32).reshape(len(strings), width)


def lcs_lengths(left: list[str], right: list[str]) -> np.ndarray:
    """LCS length of each pair (left[i], right[i])."""
    n = len(left)
    out = np.zeros(n, dtype=np.int64)
    if n == 0:
        return out
    pat = [a if len(a) <= len(b) else b for a, b in zip(left, right)]
    txt = [b if len(a) <= len(b) else a for a, b in zip(left, right)]
    plen = np.fromiter((len(p) for p in pat), dtype=np.int64, count=n)
    fast = np.flatnonzero((plen > 0) & (plen <= _WORD))
    for i in np.flatnonzero(plen > _WORD):
        out[i] = _lcs_bigint(pat[i], txt[i])
    if fast.size == 0:
        return out
    pats = [pat[i] for i in fast]
    txts = [txt[i] for i in fast]
    pw = int(plen[fast].max())
    tw = max(len(t) for t in txts)
    pc = _codes(pats, pw)
    tc = _codes(txts, tw)
    # Compact alphabet of this batch; index 0 is the padding code point 0.
    alphabet, inverse = np.unique(np.concatenate([pc.ravel(), tc.ravel(), [0]]), return_inverse=True)
    pad = int(np.searchsorted(alphabet, 0))
    pidx = inverse[: pc.size].reshape(pc.shape)
    tidx = inverse[pc.size: pc.size + tc.size].reshape(tc.shape)
    m = fast.size
    rows = np.arange(m)
    masks = np.zeros((m, alphabet.size), dtype=np.uint64)
    for k in range(pw):
        col = pidx[:, k]
        live = col != pad
        masks[rows[live], col[live]] |= np.uint64(1) << np.uint64(k)
    masks[:, pad] = 0
    lens = plen[fast]
    full = np.where(lens >= _WORD, np.uint64(0xFFFFFFFFFFFFFFFF),
                    (np.uint64(1) << lens.astype(np.uint64)) - np.uint64(1))
    v = full.copy()
    with np.errstate(over="ignore"):
        for k in range(tw):
            u = v & masks[rows, tidx[:, k]]
            v = ((v + u) | (v - u)) & full
    out[fast] = lens - np.bitwise_count(v).astype(np.int64)
    return out


def token_sort_scores(left: pd.Series, right: pd.Series) -> pd.Series:
    """Similarity 0-100 of already token-sorted strings; null when either is null.

    Two empty strings score 100.
    """
    ok = left.notna() & right.notna()
    res = pd.Series(np.nan, index=left.index, dtype="float64")
    if not ok.any():
        return res
    a = left[ok].astype(str).tolist()
    b = right[ok].astype(str).tolist()
    lcs = lcs_lengths(a, b)
    total = np.fromiter((len(x) + len(y) for x, y in zip(a, b)), dtype=np.int64, count=len(a))
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(total > 0, 200.0 * lcs / np.maximum(total, 1), 100.0)
    res[ok] = score
    return res


@F.pandas_udf(DoubleType())
def _score_batch(left: pd.Series, right: pd.Series) -> pd.Series:
    return token_sort_scores(left, right)


# Arrow-batched similarity of two token-sorted address columns.  Declared
# non-deterministic only so that the optimizer does not copy the call into a
# filter pushed below it: each pair is scored exactly once.
token_sort_score = _score_batch.asNondeterministic()
