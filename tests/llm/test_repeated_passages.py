"""Repeated passages against a plain count of all windows, on texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from placemart.llm.fm_index import FMIndex, repeated_windows
from placemart.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, marks string, words int"


def plain(texts, window):
    """Kept words, joined by spaces, of each text."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(words[i:i + window]) for words in split for i in range(len(words) - window + 1))
    out = []
    for words in split:
        gone = {i + j for i in range(len(words) - window + 1) if count[tuple(words[i:i + window])] > 1 for j in range(window)}
        out.append((" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return out


def test_index_counts_patterns_and_repeated_windows():
    numbers = np.random.default_rng(2)
    for symbols in (1, 2, 5, 300):
        text = numbers.integers(1, symbols + 1, 400)
        text[[50, 51, 222, 399]] = 0
        index = FMIndex(text, 5)
        count = Counter(tuple(text[i:i + 4].tolist()) for i in range(397))
        for pattern, times in count.items():
            if 0 not in pattern:
                low, high = np.array([0]), np.array([400])
                for symbol in reversed(pattern):
                    low, high = index.extend(np.array([symbol]), low, high)
                assert high[0] - low[0] == times
        starts = np.array([i for i in range(0, 390, 3) if 0 not in text[i:i + 9]])
        for start, mask in zip(starts, repeated_windows(index, text, starts, np.full(len(starts), 6), 4).tolist()):
            assert [mask >> j & 1 for j in range(6)] == [count[tuple(text[start + j:start + j + 4].tolist())] > 1 for j in range(6)]


@pytest.mark.parametrize("window,options", [(35, {}), (6, {"shard_words": 400}), (6, {"crowd": 1}), (1, {}), (70, {})])
def test_equals_a_plain_count_of_windows(spark, window, options):
    random.seed(window)

    def words(n, kinds=40):
        return [random.choice("abcÄ") + str(random.randrange(kinds)) for _ in range(n)]

    passages = [words(random.randint(window, 3 * window)) for _ in range(4)]
    texts = [None, "", " \n", "one", " ".join(words(window)), "x " * (window + 1), "a\tB\n" * 90, "a b\n" * 90]
    for _ in range(60):
        passage = random.choice(passages)
        a, b = sorted(random.sample(range(len(passage) + 1), 2))
        texts.append("\r\n ".join(words(random.randrange(80)) + passage[a:b] + words(random.randrange(80))))
    texts += ["  " + texts[9], texts[10], texts[10].replace("a", "A")]
    texts.append(" ".join(words(20_000, 10**6) + passages[0]))  # one very long text
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    rows += [(20, texts[20], "clash", 2), (None, texts[21], "clash", 3)]
    found = without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), window, **options)
    assert found.columns == ["doc_id", "text", "n_words", "n_removed"]
    expected = [(r[0], *kept) for r, kept in zip(rows, plain([r[1] for r in rows], window))]
    by_id = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found.collect()), key=by_id) == sorted(expected, key=by_id)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
