"""Phrases against a plain count of all pairs and triples, on texts made up here."""

import random
import re
from collections import Counter

import pytest

from placemart.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, rank int, phrase string"


def plain(rows, top, least=10, within=50):
    count, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                count.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    phrases = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    covered = {}
    for p, a in phrases.items():
        if len(p) == 4:
            for q in (p[:3], (p[0], *p[2:])):
                covered[q] = max(covered.get(q, 0), a)
    for (lang, *words), a in phrases.items():
        if 100 * covered.get((lang, *words), 0) >= within * a and (lang, *words) in covered:
            continue
        cuts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("top", [3, 25, 10_000])
def test_equals_a_plain_count(spark, top):
    random.seed(top)
    fixed = ["new york city", "Per Se", "état major général", "x y", "a\x1cb c"]
    rows = [(None, "en"), ("", "en"), (" .\n", None), ("... one two", "de")]
    for i in range(600):
        words = [random.choice("pqrstuv") + str(min(random.randrange(9), random.randrange(9))) for _ in range(30)]
        for _ in range(3):
            words.insert(random.randrange(len(words)), random.choice(fixed[:1 + i % 5]))
        rows.append((random.choice([" ", "\t", "  "]).join(w + random.choice(["", "", "", ",", ".\r\n"]) for w in words),
                     random.choice(["en", "en", "fr", None, "x y"])))
    rows += [rows[10]] * 12 + [("again and again " * 5000, "en")]  # one long text
    table = spark.createDataFrame([(i, *r, 1, "clash") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    found = collocations(table, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, top))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
