"""Row reductions: keep one row per key, top-k lists, distributed ranking.

These are written as aggregations (``max`` of a struct whose leading fields
are the ordering) rather than ``row_number`` windows: an aggregate combines
map-side before the shuffle, so a key holding a third of all rows is reduced
in every task before anything moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   smallest: bool = False) -> DataFrame:
    """One row per key: the row greatest (or least) in ``order``, all columns kept.

    ``order`` fields are compared left to right with NULL lowest. Rows that
    tie on every order field and every column are identical, so any is fine.
    """
    payload = [c for c in df.columns if c not in keys]
    order_cols = _cols(order)
    s = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                 *[F.col(c) for c in payload])
    pick = F.min(s) if smallest else F.max(s)
    return (df.groupBy(*keys).agg(pick.alias("_pick"))
            .select(*[F.col(k) for k in keys], *[F.col(f"_pick.{c}").alias(c) for c in payload])
            .select(*df.columns))


def top_k(df: DataFrame, k: int, order: list[Column | str]) -> DataFrame:
    """The first k rows in ``order``: each task keeps k, then the k are merged."""
    return df.orderBy(*_cols(order)).limit(k)


def rank_descending(df: DataFrame, value: str, rank_col: str = "rank",
                    buckets: int = 512, rel_error: float = 0.001) -> DataFrame:
    """Competition rank by ``value`` descending (1 + rows with a larger value).

    A rank over an unpartitioned window would pull every row into one task.
    Instead distinct values are spread over quantile buckets: each bucket is
    ranked locally and offset by the row counts of all higher buckets (a
    table with one row per bucket). Equal values always share a bucket, so
    ties share a rank and the next rank is skipped. NULL values get no rank.
    ``df`` should be materialised (for example checkpointed) because the
    value column is used as a join key.
    """
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(value).agg(F.count(F.lit(1)).alias("_n")))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(counts.approxQuantile(value, probs, rel_error))) if probs else []
    cut_arr = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucketed = counts.withColumn(
        "_b", F.size(F.filter(cut_arr, lambda x: x > F.col(value).cast("double"))))
    per_bucket = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    offsets = per_bucket.select(
        "_b", F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_b").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (bucketed.join(F.broadcast(offsets), "_b")
              .withColumn(rank_col, (F.col("_off") + F.coalesce(F.sum("_n").over(local), F.lit(0))
                                     + 1).cast("long"))
              .select(value, rank_col))
    return df.join(ranked, value, "left")
