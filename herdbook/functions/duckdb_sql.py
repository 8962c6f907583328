"""DuckDB spellings of the column functions, for reference SQL that restates a job's result.

The reference SQL of a job is a second, independent statement of what it
returns; tests run it on DuckDB over the same tables and compare.
"""

from __future__ import annotations

from herdbook.functions.dates import FIRST_VALID_DAY, LAST_VALID_DAY

# Outer white space as the text normalization removes it (DuckDB needs the 'g' flag).
OUTER_SPACE = r"'^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$'"
ISO_DATE = r"'^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?$'"


def normalize(col: str) -> str:
    return f"upper(regexp_replace(coalesce({col}, ''), {OUTER_SPACE}, '', 'g'))"


def identifier(rgd: str = "RGD", rgn: str = "RGN") -> str:
    return f"coalesce(nullif({rgd}, ''), {rgn})"


def parse_date(col: str) -> str:
    """ISO text to a timestamp, NULL when it is not a valid day and time in range."""
    hour = f"CASE WHEN length({col}) >= 16 THEN substr({col}, 12, 2) ELSE '00' END"
    minute = f"CASE WHEN length({col}) >= 16 THEN substr({col}, 15, 2) ELSE '00' END"
    second = f"CASE WHEN substr({col}, 17, 1) = ':' THEN substr({col}, 18, 2) ELSE '00' END"
    micros = f"rpad(substr(regexp_extract({col}, '^.{{19}}\\.(\\d+)', 1), 1, 6), 6, '0')"
    text = f"substr({col}, 1, 10) || ' ' || {hour} || ':' || {minute} || ':' || {second} || '.' || {micros}"
    ts = f"try_cast({text} AS TIMESTAMP)"
    return (f"(CASE WHEN regexp_full_match({col}, {ISO_DATE}) AND CAST({second} AS INT) < 60 "
            f"AND CAST({ts} AS DATE) BETWEEN DATE '{FIRST_VALID_DAY}' AND DATE '{LAST_VALID_DAY}' "
            f"THEN {ts} END)")
