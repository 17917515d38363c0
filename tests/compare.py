"""Helpers to compare a Spark result with a DuckDB result as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["price_paid", "energy_certs", "postcode_dir", "crime_reports", "income_cells", "msoa_lookup",
          "region_codes", "sale_uprns"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v, digits: int):
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return f"{v:.{digits}g}"
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if hasattr(v, "is_integer"):
        return _canon(float(v), digits)
    return str(v)


def canon_rows(rows, digits: int = 9):
    return sorted(tuple(_canon(v, digits) for v in r) for r in rows)


def assert_same(spark_df, sql: str, root: str, digits: int = 9):
    cols, expected = duck(root, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = canon_rows([tuple(r) for r in spark_df.collect()], digits)
    exp = canon_rows(expected, digits)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
