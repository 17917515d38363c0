"""Property groups against a plain union of sets, on records made up here."""

import random

from placemart.operators.components import connected_components


def plain(records):
    """records: (type, id, keys); the smallest label and size of each record's group."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    labels = {f"{kind}:{name}" for kind, name, _ in records}
    for kind, name, keys in records:
        for key in keys:
            parent[root(("key", key))] = root(f"{kind}:{name}")
    groups = {}
    for label in labels:
        groups.setdefault(root(label), []).append(label)
    return {label: (min(group), len(group)) for group in groups.values() for label in group}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([("x", "x"), (None, "y")], "a string, b string")).count() == 0
