"""Seeded draws that depend only on a row's key, never on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_draw(*parts) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5 of the parts joined by ':'.

    Parts are strings or columns. The same key gives the same draw on every
    run, on any cluster, and in any SQL engine that has md5.
    """
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
