"""Reference SQL for the queries, for DuckDB over the raw tables registered as
views under their table names.

``staging_views.sql`` defines the staged tables, grid cells, incident marts and
the survey income series as common table expressions; every other file is the
final part of one query (its SELECT, optionally preceded by more expressions)
and is appended to it.  Each file states what its query returns, and the
tests compare the Spark jobs with it.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "staging_views"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def query(name: str) -> str:
    """Complete DuckDB query text of ``<name>.sql``."""
    return _text(PREFIX) + "\n" + _text(name)


def available() -> list[str]:
    names = (p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
    return sorted(n for n in names if n != PREFIX)
