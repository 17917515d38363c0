"""Repeat-sales house price index per region and year.

Each pair of consecutive sales of one address gives the log price change
``ln(price / prev_price)`` between the year of the earlier and the later
sale.  The index solves the least-squares problem in which every pair
contributes ``log_index[later year] - log_index[earlier year] = log change``,
with the region's first year fixed at 0 (an index of 100).

Spark reduces the pairs to sufficient statistics first: one row per region and
(earlier year, later year) with the pair count and the sum of log changes, so
the data behind each regional solve is at most years x years rows, however
many sales there are.  The small normal equations of each region are then
solved by ``applyInPandas`` on the executors.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with each task instead of importing it on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INDEX_SCHEMA = "rgn string, year int, n_pairs bigint, log_index double, price_index double"


def pair_statistics(pairs: DataFrame, postcodes: DataFrame) -> DataFrame:
    """(rgn, year_from, year_to, n, sum_log_change) over pairs with positive prices
    whose two sales fall in different years; the region comes from the postcode."""
    regions = postcodes.select("postcode", "rgn").dropDuplicates(["postcode"])
    usable = (pairs.where((F.col("price") > 0) & (F.col("prev_price") > 0))
              .select("postcode", F.year("prev_date").alias("year_from"), F.year("transfer_date").alias("year_to"),
                      F.log(F.col("price").cast("double") / F.col("prev_price").cast("double")).alias("change"))
              .where(F.col("year_from") < F.col("year_to")))
    return (usable.join(regions, "postcode", "inner")
            .groupBy("rgn", "year_from", "year_to")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("sum_change")))


def solve_index(stats: pd.DataFrame) -> pd.DataFrame:
    """Least-squares log index of one region from its pair statistics.

    Only years connected to the first year through pairs can be compared with
    it; the others get a null index and keep their pair count.
    """
    rgn = stats["rgn"].iloc[0]
    years = sorted(set(stats["year_from"]) | set(stats["year_to"]))
    pos = {y: i for i, y in enumerate(years)}
    k = len(years)
    links: dict[int, set[int]] = {i: set() for i in range(k)}
    for a, b in zip(stats["year_from"], stats["year_to"]):
        links[pos[a]].add(pos[b])
        links[pos[b]].add(pos[a])
    reached, todo = {0}, [0]
    while todo:
        for j in links[todo.pop()] - reached:
            reached.add(j)
            todo.append(j)
    keep = sorted(reached)
    idx = {old: new for new, old in enumerate(keep)}
    xtx = np.zeros((len(keep), len(keep)))
    xty = np.zeros(len(keep))
    pairs_of = np.zeros(k, dtype=np.int64)
    for a, b, n, s in zip(stats["year_from"], stats["year_to"], stats["n"], stats["sum_change"]):
        pairs_of[pos[a]] += n
        pairs_of[pos[b]] += n
        if pos[a] not in idx:
            continue
        i, j = idx[pos[a]], idx[pos[b]]
        xtx[i, i] += n
        xtx[j, j] += n
        xtx[i, j] -= n
        xtx[j, i] -= n
        xty[i] -= s
        xty[j] += s
    solved = np.zeros(len(keep))
    if len(keep) > 1:
        # The first year is the base: drop its row and column, solve for the rest.
        solved[1:] = np.linalg.solve(xtx[1:, 1:], xty[1:])
    log_index = pd.Series(pd.NA, index=range(k), dtype="Float64")
    log_index[keep] = solved
    return pd.DataFrame({
        "rgn": rgn,
        "year": [int(y) for y in years],
        "n_pairs": pairs_of,
        "log_index": log_index,
        "price_index": pd.Series([pd.NA if pd.isna(v) else 100.0 * np.exp(v) for v in log_index], dtype="Float64"),
    })


def repeat_sales_index(pairs: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Index per region and year (first year of each region = 100)."""
    stats = pair_statistics(pairs, postcodes)
    return stats.groupBy("rgn").applyInPandas(solve_index, INDEX_SCHEMA)
