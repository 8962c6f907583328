"""Birth date parsing, shifting and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 birth dates: a day, optionally a time (hh:mm, hh:mm:ss or
# hh:mm:ss.fraction) after 'T' or a space, optionally a 'Z' or a +hh:mm/-hh:mm
# offset after the time. The offset is ignored: the written wall time, group 1, is kept.
ISO_DATE = (r"^(?=.{10}(?:[T ]|\z))(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?)"
            r"(?:Z|[+-]\d{2}:\d{2})?\z")

# Days that a nanosecond timestamp can hold; dates outside are treated as
# placeholders (such as 0001-01-01) and rejected.
FIRST_VALID_DAY = "1677-09-22"
LAST_VALID_DAY = "2262-04-11"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, check_range: bool = True) -> Column:
    """Parse ISO 8601 text into a TIMESTAMP_NTZ, or null when it is not one.

    Each value is parsed on its own (no format is guessed from other rows).
    Impossible days such as 30 February, day-first dates, junk and '' give
    null, and so do days outside the valid range unless ``check_range`` is off.
    """
    ts = F.regexp_extract(_col(c), ISO_DATE, 1).try_cast("timestamp_ntz")
    if not check_range:
        return ts
    first = F.lit(FIRST_VALID_DAY).cast("timestamp_ntz")
    end = F.date_add(F.lit(LAST_VALID_DAY).cast("date"), 1).cast("timestamp_ntz")
    return F.get(F.filter(F.array(ts), lambda t: (t >= first) & (t < end)), 0)  # so that ``ts`` is computed once


def shift_year(c, years: int = 2) -> Column:
    """The same month, day and time ``years`` later; null when that day does not exist."""
    ts = _col(c)
    seconds = F.extract(F.lit("SECOND"), ts)
    return F.try_make_timestamp_ntz(F.year(ts) + F.lit(years), F.month(ts), F.dayofmonth(ts),
                                    F.hour(ts), F.minute(ts), seconds)


def _written(c) -> Column:
    """The wall time as text. (``date_format`` would go through the session's time zone, where it may not exist.)"""
    return _col(c).cast("timestamp_ntz").cast("string")


def format_date_br(c) -> Column:
    """Day-first text dd/MM/yyyy, as the report shows dates."""
    return F.regexp_replace(_written(c), r"^(\d{4})-(\d{2})-(\d{2}).*", "$3/$2/$1")


def format_date_iso(c) -> Column:
    """yyyy-MM-ddTHH:mm:ss with a literal T and no fraction, as JSON documents carry dates."""
    return F.translate(F.substring(_written(c), 1, 19), " ", "T")
