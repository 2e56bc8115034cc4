"""Operators checked against brute-force versions, including hot keys and ties."""

from __future__ import annotations

import random

from feed import line
from pyspark.sql import functions as F

from tillroll.operators.reduce import latest_per_key, rank_descending, top_k
from tillroll.plans import staging
from tillroll.session import work_dir
from tillroll.sources.sinks import stash
from tillroll.sources.tables import FEED_SOURCE_COLUMNS, read_regions_csv


def test_rank_with_a_third_of_values_tied_matches_brute_force(spark):
    rng = random.Random(7)
    values = [1000.0] * 400 + [round(rng.uniform(0, 2000), 2) for _ in range(800)] + [None] * 5
    rows = [(i, v) for i, v in enumerate(values)]
    df = stash(spark.createDataFrame(rows, "store_id long, total double").repartition(5),
               work_dir(spark, "test-rank"))
    got = {r.store_id: r.rank for r in rank_descending(df, "total", buckets=16).collect()}
    present = [v for v in values if v is not None]
    for i, v in rows:
        want = None if v is None else 1 + sum(1 for o in present if o > v)
        assert got[i] == want, (i, v)


def test_latest_per_key_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = [(0 if i % 3 == 0 else rng.randint(1, 50), rng.randint(0, 20), rng.choice([None, 1.0, 2.0]), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, ts long, x double, id long").repartition(6)
    got = {r.k: (r.ts, r.x, r.id) for r in latest_per_key(df, ["k"], ["ts", "x", "id"]).collect()}

    def order(r):
        return (r[1], -1 if r[2] is None else r[2], r[3])
    want = {}
    for r in rows:
        if r[0] not in want or order(r) > order(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (r[1], r[2], r[3]) for k, r in want.items()}


def test_top_k_breaks_ties_deterministically(spark):
    df = spark.createDataFrame([(s, d, 5.0) for s in range(3) for d in range(4)],
                               "store_id long, d long, v double").repartition(4)
    got = [(r.store_id, r.d) for r in top_k(df, 5, [F.col("v").desc(), "store_id", "d"]).collect()]
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]


def test_region_seed_csv_has_declared_types(spark):
    folder = work_dir(spark, "test-regions-csv")
    spark.createDataFrame([(1, 3, "Eastvale"), (2, 1, "Harbourside")],
                          "store_id long, region_id long, region_name string") \
        .write.option("header", True).csv(folder)
    got = read_regions_csv(spark, folder)
    assert dict(got.dtypes) == {"store_id": "bigint", "region_id": "bigint", "region_name": "string"}
    assert got.count() == 2


def test_unkeyed_lines_never_pile_into_one_task(spark):
    # made-up lines: a third of them have no store number
    rows = [line(store=None if i % 3 == 0 else str(i % 40), date="01/02/2019" if i % 3 else None,
                 source_file=f"f{i // 10}.csv", line_no=i % 10 + 1, batch_id=i // 10 + 1)
            for i in range(600)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, batch_id long, received_at timestamp, "
                               + ", ".join(f"{c} string" for c in FEED_SOURCE_COLUMNS))
    unkeyed = staging.current_lines(staging.parse_keys(df)).filter(F.col("store_id").isNull())
    # measure the hash spread itself, not adaptive merging of tiny partitions
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in unkeyed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 200 and max(sizes) < 60
