"""Text cleaning expressions for names, sexes and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters that count as white space: every Unicode
# white-space character plus the information separators \x1c-\x1f.
OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Missing becomes '', outer white space goes, letters are upper-cased.

    Inner spaces, accents and the composed or decomposed form are kept, so two
    spellings that differ only there stay different. Applying it twice changes
    nothing.
    """
    return F.upper(F.regexp_replace(F.coalesce(_col(c), F.lit("")), OUTER_SPACE, ""))


def empty_to_null(c) -> Column:
    """An empty string becomes null; anything else, blanks included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def fill_missing(c, fallback) -> Column:
    """``c`` when it is not null, else ``fallback`` (a column or a constant)."""
    other = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(_col(c), other)


def strip_separator(c, separator: str = ";") -> Column:
    """Delete every occurrence of ``separator``; nothing is trimmed."""
    return F.replace(_col(c), F.lit(separator), F.lit(""))
