"""Helpers to compare DataFrame results with rows from another engine or a model."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math


def canonical(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def multiset(rows):
    return collections.Counter(tuple(canonical(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, label=""):
    a, e = multiset(actual), multiset(expected)
    if a != e:
        only_a = list((a - e).items())[:5]
        only_e = list((e - a).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} rows vs {sum(e.values())}; "
                             f"only in result {only_a}; only in expected {only_e}")
