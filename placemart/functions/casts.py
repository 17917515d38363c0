"""Tolerant casts from raw text.

Raw tables arrive as text.  Strict columns (sale price and date) fail the job
on a bad value, whatever the session's settings.  Everything else yields null
on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placemart.functions.text import strip_whitespace


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Decimal numbers only: a plain cast also reads '12F', '0x1p3', 'NaN' and 'Infinity'.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast(dtype))


def to_double(col: Column | str) -> Column:
    """Number read from text (surrounding whitespace ignored), else null."""
    return _number(strip_whitespace(col), "double")


def to_float(col: Column | str) -> Column:
    return _number(strip_whitespace(col), "float")


def strict(col: str, dtype: str) -> Column:
    """Cast that fails the job on text that does not read as ``dtype``; null stays null."""
    value = F.col(col)
    wrong = F.raise_error(F.concat(F.lit(f"{col} is no {dtype}: "), value)).cast(dtype)
    return F.when(value.isNotNull(), F.coalesce(value.try_cast(dtype), wrong))


def to_whole(col: Column | str, dtype: str = "smallint") -> Column:
    """Integer from text: read as a number, rounded half away from zero, then
    narrowed; text that is not a number or out of range gives null
    (``'67.0'`` -> 67, ``'67.5'`` -> 68, ``'NO DATA!'`` -> null)."""
    return F.round(to_double(col)).try_cast(dtype)


def iso_date(col: Column | str) -> Column:
    """Date from ``YYYY-MM-DD`` text; any other form or an impossible date gives null."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def month_start(col: Column | str) -> Column:
    """First day of the month given as trimmed ``YYYY-MM`` text, else null."""
    t = strip_whitespace(col)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.concat(t, F.lit("-01")).try_cast("date"))


def money(col: Column | str) -> Column:
    """Positive amount from text such as ``'£32,100'``; zero, negative or bad text gives null."""
    v = to_double(F.regexp_replace(_c(col), "[,£]", ""))
    return F.when(v > 0, v)


def fy_end_year(col: Column | str) -> Column:
    """Year in which a financial year ends, read from a release title.

    ``'financial year ending [March] YYYY'`` (any case, any spacing) gives YYYY;
    otherwise ``'20YY/ZZ'`` gives 20YY + 1; otherwise null.
    """
    low = F.lower(_c(col))
    ending = F.regexp_extract(low, r"financial\s+year\s+ending\s+(?:march\s+)?([0-9]{4})", 1)
    span = F.regexp_extract(low, r"(20[0-9]{2})/[0-9]{2}", 1)
    return F.coalesce(
        F.nullif(ending, F.lit("")).try_cast("int"),
        (F.nullif(span, F.lit("")).try_cast("int") + 1),
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when either is null or den is 0 (no ANSI division error)."""
    return num / F.nullif(den, F.lit(0))


def pct(part: Column, total: Column, digits: int = 2) -> Column:
    """Percentage rounded to ``digits``; 0 when the total is 0."""
    return F.coalesce(F.round(F.lit(100.0) * part / F.nullif(total, F.lit(0)), digits), F.lit(0.0))
