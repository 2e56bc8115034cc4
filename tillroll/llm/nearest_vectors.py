"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots: vectors
that lie close to each other have the same pivots nearby, in nearly the same order.

1. Pivots are taken from a sample of at most ``SAMPLE`` vectors, each as far as possible
   from those before it. Only this choice uses a sample; every vector is indexed.
2. Each vector is posted in the inverted files of its ``NEAREST`` pivots, with its rank there.
3. A query reads the files of its own nearest pivots and adds up, for every vector found
   there, how far the two orders are apart (Spearman's footrule; a pivot that is missing
   in one order counts as ranked last).
4. The nearest ``SHARE`` of the vectors by that distance are compared with the query itself,
   and so are all others whose order is half the same, so no group of near copies is cut.

The inverted files are built for shards of the table, and blocks of queries visit every
shard. A shard's and a block's size have upper bounds, so a task's memory has one too.

Nearness is the inner product. For it to follow from the order of pivots, vectors get one
component more, which brings all of them to the length of the longest.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

PIVOTS, NEAREST, SAMPLE = 512, 64, 4096
SHARE, LEAST_CANDIDATES = 0.15, 1024
SHARD_ROWS, BLOCK_ROWS = 1 << 16, 1 << 15


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings them to the greatest length, scaled to length 1."""
    rest = longest ** 2 - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack((vectors, np.sqrt(np.maximum(rest, 0)))) / longest


def _spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows of the sample, each the one least like those chosen before; never the same vector twice."""
    chosen, likeness = [0], sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        new = int(np.argmin(likeness))
        if likeness[new] > 1 - 1e-9:
            break
        chosen.append(new)
        likeness = np.maximum(likeness, sample @ sample[new])
    return sample[chosen]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector its nearest pivots, nearest first."""
    likeness = vectors @ pivots.T
    count = min(NEAREST, len(pivots))
    nearest = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
    return np.take_along_axis(nearest, np.argsort(-np.take_along_axis(likeness, nearest, 1), axis=1, kind="stable"), 1)


class InvertedFiles:
    """For each pivot the vectors that have it among their nearest, with a weight: last rank 1, first rank highest."""

    def __init__(self, nearest: np.ndarray, pivots: int):
        self._vectors, count = nearest.shape
        self._weights = np.arange(count, 0, -1, dtype=np.int16)
        order = np.argsort(nearest.ravel(), kind="stable")
        self._bounds = np.searchsorted(nearest.ravel()[order], np.arange(pivots + 1))
        self._posted, self._posted_weights = order // count, self._weights[order % count]

    def agreement(self, nearest: np.ndarray) -> np.ndarray:
        """For every vector count * (count + 1) / 2 less half the footrule distance to an order of pivots."""
        total = np.zeros(self._vectors, np.int16)
        for pivot, weight in zip(nearest.tolist(), self._weights.tolist(), strict=True):
            posted = slice(self._bounds[pivot], self._bounds[pivot + 1])
            total[self._posted[posted]] += np.minimum(self._posted_weights[posted], weight)
        return total


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed from the first component to the last, so equal vectors score the same anywhere."""
    return np.add.accumulate(vectors * query, axis=1)[:, -1]


def _search(pivots: np.ndarray, width: int, longest: float, k: int):
    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(candidates) and len(queries):
            candidates = candidates.sort_by("vec_id")
            ids, vectors = candidates["vec_id"].to_numpy(), _matrix(candidates["embedding"], width)
            files = InvertedFiles(_nearest_pivots(_levelled(vectors, longest), pivots), len(pivots))
            asked = _matrix(queries["embedding"], width)
            lengths = np.maximum(np.linalg.norm(asked, axis=1, keepdims=True), np.finfo(float).tiny)
            orders = _nearest_pivots(np.column_stack((asked / lengths, np.zeros(len(asked)))), pivots)
            half = orders.shape[1] * (orders.shape[1] + 1) // 4
            wanted = min(len(ids), max(LEAST_CANDIDATES, int(SHARE * len(ids))))
            for query_id, query, order in zip(queries["vec_id"].to_pylist(), asked, orders, strict=True):
                agreement = files.agreement(order)
                enough = min(np.partition(agreement, len(ids) - wanted)[len(ids) - wanted], half)
                near = np.flatnonzero((agreement >= enough) & (ids != query_id))
                likeness = vectors[near] @ query
                if len(near) > k:  # rounding differs from place to place, so the last digits decide afterwards
                    least = np.partition(likeness, len(near) - k)[len(near) - k]
                    near = near[likeness >= least - 1e-12 * longest * np.linalg.norm(query)]
                scores = _exact_scores(vectors[near], query)
                best = np.argsort(-scores, kind="stable")[:k]
                found.append((np.full(len(best), query_id), ids[near[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)),
                                 strict=True)))
    return search


def _one_of(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts).cast("long"))


def _each_of(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, length): one row per id, without vectors that have no direction.

    Left out are NULL ids, and vectors that are NULL, zero or hold a NULL, NaN or infinite
    component. Of rows that repeat an id the smallest vector counts.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
            .withColumn("length", length).where("length > 0 and length < double('Infinity')")
            .groupBy("vec_id").agg(F.min(F.struct("embedding", "length")).alias("row")).select("vec_id", "row.*"))


def nearest_vectors(vectors: DataFrame, wanted: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest of all other vectors for each one that meets the SQL condition ``wanted``.

    Returns query_id, rank from 1, vec_id and score, the inner product in double precision;
    equal scores are ranked by vec_id. See :func:`usable_vectors` for the vectors that take no
    part. Vectors of different sizes are compared over their common components. A query
    with fewer than ``k`` others gets them all; an empty table gives an empty result.
    """
    usable = stored(usable_vectors(vectors), "vectors")
    facts = usable.agg(F.count("*"), F.max("length"), F.max(F.size("embedding")), F.count_if(F.expr(wanted))).first()
    rows, longest, width, asked = facts[0], facts[1] or 1.0, facts[2] or 1, facts[3]
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    pivots = (_spread_pivots(_levelled(_matrix(sample["embedding"], width), longest), PIVOTS) if rows
              else np.zeros((1, width + 1)))
    shards, blocks = rows // SHARD_ROWS + isqrt(rows) // 32 + 1, asked // BLOCK_ROWS + 1
    candidates = usable.select("vec_id", "embedding", _one_of(shards).alias("shard"), _each_of(blocks).alias("block"))
    queries = usable.where(wanted).select("vec_id", "embedding", _each_of(shards).alias("shard"),
                                          _one_of(blocks).alias("block"))
    found = (candidates.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
             .applyInArrow(_search(pivots, width, longest, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 20 = 0")
