"""Identifier resolution shared by the import and the registry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_identifier(rgd="RGD", rgn="RGN") -> Column:
    """The definitive registration when non-empty, else the birth registration as it is.

    Identifiers are never trimmed or case-folded: ' X1' and 'x1' differ from
    'X1', and an empty birth registration stays ''.
    """
    return F.coalesce(F.nullif(_col(rgd), F.lit("")), _col(rgn))
