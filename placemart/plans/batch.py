"""The whole batch, raw tables to the four marts and the reports, as ordered steps.

Each step builds its table from the tables written by earlier steps and writes
its own under the run folder, so every step starts from stored data (lineage
is cut at each step and a lost executor only repeats work of the current
step).  The run stops at the first failing step; ``start_at`` resumes a run
from a named step, reading the earlier steps' stored tables from the same
run folder.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placemart.plans import crime, income, reports, transactions
from placemart.plans.workspace import Workspace
from placemart.sources.sinks import write_mart, write_report, write_stage
from placemart.sources.tables import preflight


@dataclass(frozen=True)
class Step:
    name: str
    build: Callable[[Workspace], DataFrame]
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    report: bool = False
    finish: Callable[[DataFrame], DataFrame] | None = None  # adds columns that need not move with the rows


# Steps in run order.  The name of a step is also the workspace table it
# produces, so later steps pick up the stored version.
STEPS: list[Step] = [
    Step("staged_sales", lambda ws: ws.staged_sales),
    Step("staged_certificates", lambda ws: ws.staged_certificates),
    Step("staged_postcodes", lambda ws: ws.staged_postcodes),
    Step("key_quality", lambda ws: reports.key_quality(ws.staged_sales, ws.staged_certificates)),
    Step("links", lambda ws: ws.links),
    Step("address_links", lambda ws: ws.address_links),
    Step("enriched_sales", lambda ws: ws.enriched_sales),
    Step("transactions_mart", lambda ws: transactions.without_derived(ws.enriched_sales), "transfer_year", ("transaction_id",),
         finish=transactions.finished_mart),
    Step("staged_crime", lambda ws: ws.staged_crime),
    Step("crime_cells", lambda ws: ws.crime_cells),
    Step("crime_long", lambda ws: ws.crime_long, "year", ("month_date", "cell_r7")),
    Step("crime_wide", lambda ws: crime.crime_mart_wide(ws.crime_cells), "year", ("month_date", "cell_r7")),
    Step("match_report", lambda ws: reports.match_report(ws.transactions_mart, ws.crime_long), report=True),
    Step("crime_summary", lambda ws: crime.crime_summary(ws.crime_long), report=True),
    Step("staged_income", lambda ws: ws.staged_income),
    Step("income_summary", lambda ws: income.income_summary(ws.staged_income)),
    Step("price_income_mart", lambda ws: ws.price_income_mart, "year", ("rgn",)),
    Step("price_income_summary",
         lambda ws: reports.price_income_summary(ws.transactions_mart, ws.staged_income, ws.price_income_mart),
         report=True),
]

RESULT_SCHEMA = "step_no int, step string, status string, n_rows bigint, seconds double, output string, message string"


def _store(spark: SparkSession, step: Step, df: DataFrame, path: str) -> DataFrame:
    if step.report:
        write_report(df, path)
        return spark.read.schema(df.schema).json(path)
    if step.partition_by:
        write_mart(df, path, step.partition_by, step.sort_by, finish=step.finish)
        return spark.read.parquet(path).select(*(step.finish(df) if step.finish else df).columns)
    write_stage(df, path)
    return spark.read.parquet(path)


def _offer(ws: Workspace, step: Step, stored: DataFrame) -> None:
    """Let later steps read the step's stored table."""
    ws.__dict__[step.name] = stored
    if step.name == "transactions_mart":  # holds the located sales and more
        ws.__dict__["located_sales"] = stored


def _load(spark: SparkSession, step: Step, path: str) -> DataFrame:
    if step.report:
        return spark.read.json(path)
    return spark.read.parquet(path)


def run_batch(spark: SparkSession, source_root: str, run_root: str, start_at: str | None = None,
              steps: list[Step] | None = None) -> DataFrame:
    """Run the steps in order into ``run_root``; returns one status row per step.

    ``start_at`` skips the steps before it and reads their stored tables from
    ``run_root``.  ``steps`` replaces the usual steps.
    """
    steps = steps or STEPS
    names = [s.name for s in steps]
    if start_at is not None and start_at not in names:
        raise ValueError(f"unknown step {start_at!r}; steps are {', '.join(names)}")
    preflight(spark, source_root)
    ws = Workspace(spark, source_root)
    first = names.index(start_at) if start_at else 0
    results = []
    failed = False
    for i, step in enumerate(steps):
        path = f"{run_root}/{i + 1:02d}_{step.name}"
        if i < first:
            _offer(ws, step, _load(spark, step, path))
            results.append((i + 1, step.name, "reused", None, 0.0, path, None))
            continue
        if failed:
            results.append((i + 1, step.name, "not run", None, 0.0, None, None))
            continue
        t0 = time.time()
        try:
            stored = _store(spark, step, step.build(ws), path)
            _offer(ws, step, stored)
            n = stored.count()
            results.append((i + 1, step.name, "done", n, round(time.time() - t0, 3), path, None))
        except Exception as exc:  # the run stops at the first failure and reports it
            failed = True
            results.append((i + 1, step.name, "failed", None, round(time.time() - t0, 3), path,
                            f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(results, RESULT_SCHEMA)
