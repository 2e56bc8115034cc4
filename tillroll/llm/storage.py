"""Intermediate tables and small key filters shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import work_dir

MAX_FILTER_BITS = 1 << 27  # 16 MB, however many keys there are


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the cluster's shared folder and read it back.

    A lost executor then costs only its own tasks, and a table that is used
    twice is computed once.
    """
    path = f"{work_dir(df.sparkSession, 'llm')}/{purpose}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class KeyFilter:
    """A bitmap of 64-bit keys: says no only to keys that are certainly absent.

    Its size has a fixed upper bound. With more keys than it can tell apart it
    lets more rows through, so whoever uses it must not rely on it for the
    result, only for less work.
    """

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._mask = np.uint64(len(bits) * 64 - 1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = keys & self._mask
        return (self._bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def key_filter(keys: DataFrame, column: str, count: int):
    """Broadcast a :class:`KeyFilter` over ``count`` keys of a long column."""
    size = min(MAX_FILTER_BITS, max(1 << 16, 1 << (16 * count).bit_length()))
    at = F.col(column).bitwiseAND(size - 1)
    cells = (keys.where(F.col(column).isNotNull())
             .groupBy(F.shiftright(at, 6).cast("int").alias("cell"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(({column} & {size - 1}L) & 63 as int))")).alias("bits"))
             .toArrow())
    bits = np.zeros(size // 64, np.uint64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(KeyFilter(bits))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc`` and ``body`` identify a row of ``documents`` in every later join.

    ``doc`` is the id with NULL as the smallest number, ``body`` a hash of the
    text. Rows that repeat an id with another text stay apart; rows that repeat
    both are one document.
    """
    return docs.select(document_key().alias("doc"), F.xxhash64("text").alias("body"), "doc_id", "text")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``doc``, ``body`` and ``row``, which holds all columns of ``docs``, whatever their names."""
    return docs.select(document_key().alias("doc"), F.xxhash64("text").alias("body"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def with_results(rows: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The ``columns`` of :func:`whole_rows` again; results replace those of their name, or follow."""
    kept = [results.pop(c) if c in results else F.col("row")[c] for c in columns]
    return rows.select(*(value.alias(c) for value, c in zip(kept, columns, strict=True)),
                       *(value.alias(c) for c, value in results.items()))


def document_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")
