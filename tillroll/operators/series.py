"""Per-entity time-series windows.

A panel is one row per entity per period. All frames here are ROWS frames
over an entity's rows in date order, so they count observations rather than
calendar weeks and reach across gaps. Every window partitions by the entity
key only, so a chain of them shares one exchange, and one entity's rows are
bounded by the number of periods, not by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(key: str = "store_id", order: str | list[str] = "partition_date") -> WindowSpec:
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(key).orderBy(*orders)


def entity_window(key: str = "store_id") -> WindowSpec:
    """The whole history of one entity, unordered."""
    return Window.partitionBy(key)


def trailing_frame(w: WindowSpec, n: int, include_current: bool = False) -> WindowSpec:
    """Up to n rows ending just before (or at) the current one."""
    return w.rowsBetween(-(n - 1), 0) if include_current else w.rowsBetween(-n, -1)


def trailing_stats(c: str, w: WindowSpec, n: int = 52, include_current: bool = False) -> dict[str, Column]:
    """Mean, sample deviation and count over a trailing frame."""
    fw = trailing_frame(w, n, include_current)
    x = F.col(c)
    return {"avg": F.avg(x).over(fw), "stddev": F.stddev_samp(x).over(fw),
            "count": F.count(x).over(fw)}


def forward_sum(c: str, w: WindowSpec, n: int = 4) -> tuple[Column, Column]:
    """Sum and count of the next n rows."""
    fw = w.rowsBetween(1, n)
    return F.sum(F.col(c)).over(fw), F.count(F.col(c)).over(fw)


def backward_sum(c: str, w: WindowSpec, n: int = 4) -> Column:
    """Sum of this row and up to n - 1 before it."""
    return F.sum(F.col(c)).over(w.rowsBetween(-(n - 1), 0))


def entity_stats(c: str, key: str = "store_id") -> dict[str, Column]:
    """Whole-history mean and sample deviation of an entity, on every row."""
    ew = entity_window(key)
    x = F.col(c)
    return {"avg": F.avg(x).over(ew), "stddev": F.stddev_samp(x).over(ew)}


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, NULL when the deviation is NULL or zero."""
    return F.try_divide(x - mean, sd)
