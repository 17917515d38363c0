"""Hard negatives against a plain sort of all scores, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from placemart.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, score double"


def plain(rows, every, positives=5, negatives=3):
    """All scores of each anchor, sorted; rows as (id, vector, label)."""
    usable = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                    if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v))
    out = []
    for i, anchor, label in usable:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), j, other) for j, v, other in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
            out += [(i, j, rank, n, -p, -q) for rank, (q, n, _) in enumerate(near, 1)]
    return sorted(out)


def rows_of(seed, n, scale=1.0):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(4, 12))
    rows = []
    for i in range(n):
        label = int(random.integers(4))
        rows.append((i, (scale * (centres[label] + random.normal(size=12))).tolist(), int(random.integers(4)) if i % 5 == 0 else label))
    return rows


@pytest.mark.parametrize("scale", [1.0, 0.01, 3e5])
def test_equals_a_plain_sort_of_all_scores(spark, scale):
    rows = rows_of(3, 300, scale)
    rows += [(300 + i, rows[i][1], rows[i][2]) for i in range(20)]  # equal vectors tie
    odd = [(400, None, 1), (402, [], 1), (404, [math.nan] * 12, 2), (406, [math.inf] + [0.0] * 11, 2), (408, [None] * 12, 3),
           (410, [0.0] * 12, 0), (412, rows[0][1], None), (None, rows[0][1], 1), (414, [5.0] + [0.0] * 11, 9)]
    table = spark.createDataFrame([(*r, 7, 0.5) for r in rows + odd], SCHEMA).repartition(3)
    table = table.union(table.where("vec_id % 40 = 0"))  # repeated rows count once
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, chunk_rows=70, anchor_rows=15)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows + odd, 10) != []


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).count() == 0
