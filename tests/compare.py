"""Comparing result sets from Spark and DuckDB as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-7, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-7) -> list[str]:
    """Differences between two row multisets (floats compared with tolerance)."""
    got = sorted((tuple(normalise(v) for v in r) for r in got), key=lambda r: repr(_key(r)))
    want = sorted((tuple(normalise(v) for v in r) for r in want), key=lambda r: repr(_key(r)))
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"got {g}\n    want {w}")
            if len(problems) > 5:
                break
    return problems
