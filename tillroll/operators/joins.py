"""Joins the retail model needs beyond plain equi-joins.

``point_in_time_join`` attaches to each fact row the dimension version in
force at the fact's date. A plain join on ``key = key AND valid_from <= at
< valid_to`` compares every fact with every version of its key, which is
quadratic in history length. Here versions and facts are unioned and sorted
once per key; each fact carries the latest version seen so far forward.
That is one exchange on the key and one sort, linear in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TAG = "_pit_is_fact"
_AT = "_pit_at"
_VERSION = "_pit_version"


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, at: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       carry: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Left as-of join: the version with the same key and valid_from <= at < valid_to.

    Versions of one key must not overlap (a type-2 dimension). Columns in
    ``carry`` are copied from the matched version (NULL when none matches),
    named with ``prefix``. Facts whose key or date is NULL never match and
    are kept out of the sort, so a large NULL group cannot pile into one task.
    """
    carry = list(carry or [])
    version_struct = F.struct(*[F.col(c) for c in carry], F.col(valid_to).alias("_pit_valid_to"))
    fact_cols = facts.columns

    keyed = facts.filter(F.col(key).isNotNull() & F.col(at).isNotNull())
    unkeyed = facts.filter(F.col(key).isNull() | F.col(at).isNull())

    v_side = (versions.filter(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
              .select(F.col(key), F.col(valid_from).alias(_AT), F.lit(0).alias(_TAG),
                      version_struct.alias(_VERSION)))
    f_side = keyed.select(*[F.col(c) for c in fact_cols], F.col(at).alias(_AT),
                          F.lit(1).alias(_TAG),
                          F.lit(None).cast(v_side.schema[_VERSION].dataType).alias(_VERSION))
    both = f_side.unionByName(v_side, allowMissingColumns=True)

    w = (Window.partitionBy(key).orderBy(F.col(_AT), F.col(_TAG))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last(F.col(_VERSION), ignorenulls=True).over(w)
    matched = (both.withColumn(_VERSION, carried)
               .filter(F.col(_TAG) == 1)
               .withColumn(_VERSION, F.when(F.col(at) < F.col(f"{_VERSION}._pit_valid_to"),
                                            F.col(_VERSION))))
    out_keyed = matched.select(*[F.col(c) for c in fact_cols],
                               *[F.col(f"{_VERSION}.{c}").alias(prefix + c) for c in carry])
    out_unkeyed = unkeyed.select(
        *[F.col(c) for c in fact_cols],
        *[F.lit(None).cast(versions.schema[c].dataType).alias(prefix + c) for c in carry])
    return out_keyed.unionByName(out_unkeyed)
