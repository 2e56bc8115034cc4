"""Arithmetic helpers: null-safe division, growth and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is zero or NULL."""
    return F.try_divide(_col(a), _col(b))


def growth(now: str | Column, before: str | Column) -> Column:
    """(now - before) / before, NULL when before is zero or NULL."""
    now, before = _col(now), _col(before)
    return F.try_divide(now - before, before)


def round_half_away(c: str | Column, places: int = 0) -> Column:
    """Round to `places` decimals with halves away from zero (as in reports)."""
    return F.round(_col(c).cast("double"), places)


def flag01(c: str | Column) -> Column:
    """A boolean as 1/0 (NULL stays NULL)."""
    return _col(c).cast("long")
