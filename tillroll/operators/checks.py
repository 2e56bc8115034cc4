"""Generic data-quality checks: each returns its violations; empty means pass.

NULL handling follows the usual declarative-test conventions: not-null
flags NULLs, every other check lets a NULL value pass, and grain checks
group NULLs together. Counting checks aggregate before any join, so a hot
key is combined map-side rather than moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Repeated non-null values with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def check_grain(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key combinations held by more than one row (NULLs group together)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def check_values(df: DataFrame, col: str, allowed: list) -> DataFrame:
    """Non-null values outside the allowed set, with their counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def check_references(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-null child values with no parent row, with the child row count."""
    counted = (child.filter(F.col(col).isNotNull()).groupBy(col)
               .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(key).alias(col)).filter(F.col(col).isNotNull())
    return counted.join(keys, col, "left_anti")


def check_expression(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where the rule is false; NULL passes."""
    return df.filter(~F.coalesce(rule, F.lit(True)))


def check_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Values outside [lo, hi]; NULL passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))
