"""Column functions: pure expressions that stay inside whole-stage code generation."""

from herdbook.functions.dates import format_date_br, format_date_iso, parse_date, shift_year
from herdbook.functions.identifiers import resolve_identifier
from herdbook.functions.sampling import unit_draw
from herdbook.functions.text import empty_to_null, fill_missing, normalize_text, strip_separator

__all__ = [
    "empty_to_null", "fill_missing", "format_date_br", "format_date_iso", "normalize_text",
    "parse_date", "resolve_identifier", "shift_year", "strip_separator", "unit_draw",
]
