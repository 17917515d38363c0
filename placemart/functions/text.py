"""Text clean-up expressions shared by all staging jobs.

All functions return Spark Column expressions; they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (category Zs): space, no-break space, ogham
# space mark, en quad .. hair space, narrow no-break space, medium
# mathematical space and ideographic space.
SPACE_SEPARATORS = ("\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
                    "\u2008\u2009\u200a\u202f\u205f\u3000")
# Space separators plus tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = SPACE_SEPARATORS + "\t\n\u000b\f\r"
# The first run of postcode whitespace: space, tab, CR, LF, FF.
_FIRST_SPACE_RUN = r"^([^\t\n\f\r ]*)[\t\n\f\r ]+"

_KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators (not tabs)."""
    return F.btrim(_c(col), F.lit(SPACE_SEPARATORS))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing whitespace including tabs and line breaks."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def clean_text(col: Column | str) -> Column:
    """Upper-case text with edge spaces removed; null stays null."""
    return F.upper(strip_spaces(col))


def blank_to_null(col: Column | str) -> Column:
    return F.nullif(_c(col), F.lit(""))


def normalise_postcode(col: Column | str) -> Column:
    """Cleaned postcode whose first whitespace run becomes exactly one space.

    Only the first run is replaced, so ``'AB1  2CD  X'`` keeps its later double space.
    """
    return F.regexp_replace(clean_text(col), _FIRST_SPACE_RUN, "$1 ")


def address_key(*parts: Column | str) -> Column:
    """Linking key of an address: non-null parts joined by a space, upper-cased,
    every character outside A-Z, 0-9 and space turned into a space, space runs
    collapsed.  The result is not trimmed, so ``'(FLAT 3)'`` gives ``' FLAT 3 '``.
    Most addresses need none of this, and finding that out takes no regular expression.
    """
    joined = F.upper(F.concat_ws(" ", *[_c(p) for p in parts]))
    untidy = F.length(F.translate(joined, _KEY_CHARACTERS, "")) + F.instr(joined, "  ")
    return F.when(untidy == 0, joined).otherwise(F.regexp_replace(joined, r"[^A-Z0-9]+", " "))


def token_sorted(col: Column | str) -> Column:
    """Whitespace tokens sorted by code point and joined by single spaces."""
    tokens = F.filter(F.split(_c(col), r"[\t\n\u000B\f\r ]+"), lambda t: t != F.lit(""))
    return F.array_join(F.array_sort(tokens), " ")


def safe_column_name(value: str) -> str:
    """Column name for a category value: lower case, each space, '-' and '/' -> '_'."""
    out = value.lower()
    for ch in (" ", "-", "/"):
        out = out.replace(ch, "_")
    return out
