"""Full and incremental warehouse builds.

``build_warehouse`` runs the whole model as a full refresh and stores every
table, each one read back before the next is derived from it, so every
stage starts from files rather than from a growing lineage.
``incremental_fact_refresh`` applies newer delivery batches by rewriting
only the fact months they touch.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import parsing as P
from tillroll.operators.upsert import RunView, path_exists, read_upserted, store_bucket, upsert_partitions
from tillroll.panel import Panel
from tillroll.plans import marts, quality, staging, warehouse
from tillroll.session import sorted_buckets
from tillroll.sources import sinks

# Each stored table, and the Panel attribute that builds it.
TABLES = {"stage_sales": "staged", "store_versions": "versions", "trading_calendar": "calendar",
          "sales_fact": "fact", "monthly_sales": "monthly", "monthly_growth": "growth",
          "sales_anomalies": "anomalies", "comeback_events": "comebacks", "fuel_response": "fuel",
          "unemployment_resilience": "resilience"}

ROW_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                 T.StructField("row_count", T.LongType())])


def read_from_staged(panel: Panel, staged: DataFrame, by_store: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Let a panel derive its tables from stored staging instead of the raw feed.

    ``by_store`` stores the lines that have a store and a date in buckets of
    stores, so that no table made from them shuffles them again. Without it,
    every table shuffles them once.
    """
    panel.staged = staged
    keyed = staged.filter(F.col("store_id").isNotNull() & F.col("partition_date").isNotNull())
    panel.staged_keyed = by_store(keyed) if by_store else keyed.repartition("store_id")
    panel.staged_valid_keyed = panel.staged_keyed.filter(~F.col("is_invalid_sales"))


def named_tables(panel: Panel) -> dict[str, DataFrame]:
    """The tables that the declared checks read, by name."""
    return {"store_regions": panel.regions} | {name: getattr(panel, attr) for name, attr in TABLES.items()}


@sorted_buckets
def materialise(spark: SparkSession, tables_dir: str, store, loaded_at=None, by_store=None) -> Panel:
    """A panel whose tables are built once, each from the stored copy of the ones before.

    ``store(name, df)`` persists a table and returns a DataFrame reading it
    back (a written table, or a checkpoint), ``by_store`` is as in
    :func:`read_from_staged`. Staging is computed once; the
    dimension, calendar, fact and marts are derived from stored staging and
    stored earlier tables.
    """
    p = Panel(spark, tables_dir, loaded_at)
    b = Panel(spark, tables_dir, loaded_at)
    b.staged = store("stage_sales", p.staged)
    read_from_staged(b, b.staged, by_store)
    b.versions = store("store_versions", b.versions)
    b.calendar = store("trading_calendar", b.calendar)
    # the stored fact is keyed against the stored dimension by the as-of join
    b.fact = store("sales_fact", warehouse.sales_fact(b.staged, b.versions, loaded_at))
    b.monthly = store("monthly_sales", b.monthly)
    b.growth = store("monthly_growth", b.growth)
    b.anomalies = store("sales_anomalies", b.anomalies)
    b.comebacks = store("comeback_events", b.comebacks)
    b.fuel = store("fuel_response", b.fuel)
    b.resilience = store("unemployment_resilience", b.resilience)
    return b


def _read_built(spark: SparkSession, root: str, name: str) -> DataFrame:
    if name == "sales_fact":
        return sinks.read_partitioned(spark, f"{root}/{name}").select(*warehouse.FACT_COLUMNS)
    return spark.read.parquet(f"{root}/{name}")


def _bucketed_name(root: str) -> str:
    """Catalog name of a build's store buckets; only the catalog knows how files are bucketed."""
    return "store_weeks_" + root.rsplit("build=", 1)[-1].replace("-", "_")


def build_warehouse(spark: SparkSession, tables_dir: str, out_dir: str,
                    loaded_at=None, view: bool = True) -> DataFrame:
    """Stage, build dimensions, fact and marts, run the checks; store every table.

    The fact is partitioned by month and sorted by store, the store dimension
    range-partitioned and sorted by store. Lines with a store and a date are also
    kept in buckets of stores, from which the dimension and the per-store marts
    are made without a shuffle. ``view`` publishes staging as a view. A
    build has a folder of its own and replaces the one before it when it is
    finished, so readers never see half of one. Returns (table_name, row_count)
    per built table; the quality report is stored beside the tables.
    """
    build = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    root = f"{out_dir}/build={build}"

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{root}/{name}"
        if name == "sales_fact":
            sinks.write_partitioned(df, path)
        elif name == "store_versions":
            sinks.write_clustered(df, path)
        else:
            sinks.write_table(df, path)
        return _read_built(spark, root, name)

    def by_store(keyed: DataFrame) -> DataFrame:
        return sinks.write_bucketed(keyed, f"{root}/store_weeks", _bucketed_name(root))

    tables = named_tables(materialise(spark, tables_dir, store, loaded_at, by_store))
    sinks.write_table(tables["store_regions"], f"{root}/store_regions")
    sinks.write_table(quality.quality_report(tables), f"{root}/quality_report")
    counts = [(name, tables[name].count()) for name in TABLES]
    spark.createDataFrame([(build,)], "build string").coalesce(1).write.mode("append").parquet(f"{out_dir}/finished")
    if view:
        staging.publish_view(tables["stage_sales"], "stage_sales")
    return spark.createDataFrame(counts, ROW_COUNT_SCHEMA)


def built_root(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the latest finished build below ``out_dir``, or None."""
    if not path_exists(spark, f"{out_dir}/finished"):
        return None
    build = spark.read.schema("build string").parquet(f"{out_dir}/finished").agg(F.max("build")).first()[0]
    return f"{out_dir}/build={build}"


def built_panel(spark: SparkSession, tables_dir: str, root: str) -> Panel:
    """A panel over the stored tables of a build, for reports that shouldn't parse the feed again."""
    panel = Panel(spark, tables_dir)
    for name, attr in TABLES.items():
        setattr(panel, attr, _read_built(spark, root, name))
    buckets = f"{sinks.BUCKETS_DATABASE}.{_bucketed_name(root)}"
    known = spark.catalog.tableExists(buckets)  # not by a session with another catalog
    read_from_staged(panel, panel.staged, (lambda _keyed: spark.table(buckets)) if known else None)
    return panel


def line_month(lines: DataFrame) -> "F.Column":
    """Calendar month of a delivered line's parsed week-ending date (NULL if unparsed)."""
    return F.trunc(P.repair_date("Week_ending_date"), "month")


# Marts kept per store, and the Panel attribute that builds the rows of each.
STORE_MARTS = {"monthly_growth": "growth_rows", "sales_anomalies": "anomalies",
               "comeback_events": "comebacks", "fuel_response": "fuel_rows",
               "unemployment_resilience": "resilience"}
BUCKET_COL = "store_bucket"
WHOLE = "part"  # partition column of a table that is always replaced whole


def _panel_for(spark, tables_dir, lines, loaded_at=None) -> Panel:
    p = Panel(spark, tables_dir, loaded_at)
    p.feed = lines
    return p


def _by_store(folder: str) -> Callable[[DataFrame], DataFrame]:
    """Keep lines in a new table of store buckets below ``folder`` (see :func:`read_from_staged`)."""
    name = f"store_weeks_{uuid.uuid4().hex}"
    return lambda keyed: sinks.write_bucketed(keyed, f"{folder}/{name}", name)


def write_monthly(spark: SparkSession, monthly: DataFrame, marts_dir: str, view: RunView | None = None) -> None:
    upsert_partitions(spark, f"{marts_dir}/monthly_sales", WHOLE, monthly.withColumn(WHOLE, F.lit("all")),
                      lambda _old, new: new, view)


def write_store_marts(spark: SparkSession, tables_dir: str, lines: DataFrame, marts_dir: str) -> None:
    """Store the network rollup and the per-store marts built from ``lines``."""
    write_panel_marts(spark, _panel_for(spark, tables_dir, lines), marts_dir)


@sorted_buckets
def write_panel_marts(spark: SparkSession, p: Panel, marts_dir: str) -> None:
    """Store the network rollup and the per-store marts of a panel.

    Per-store marts are partitioned by store bucket so a refresh can
    replace the rows of some stores without touching the others.
    """
    write_monthly(spark, p.monthly, marts_dir)
    for name, attr in STORE_MARTS.items():
        upsert_partitions(spark, os.path.join(marts_dir, name), BUCKET_COL,
                          getattr(p, attr).withColumn(BUCKET_COL, store_bucket()), lambda _old, new: new)


def read_store_mart(spark: SparkSession, marts_dir: str, name: str, view: RunView | None = None) -> DataFrame:
    """A mart kept by :func:`write_store_marts`.

    What depends on all stores together (the size of a fuel bucket, whether a month
    is whole) is added here, since one store's new week can change it everywhere.
    """
    if name == "monthly_sales":
        return read_upserted(spark, f"{marts_dir}/{name}", WHOLE, view).drop(WHOLE)
    rows = read_upserted(spark, f"{marts_dir}/{name}", BUCKET_COL, view).drop(BUCKET_COL)
    if name == "monthly_growth":
        return marts.with_comparability(rows, read_store_mart(spark, marts_dir, "monthly_sales", view))
    return marts.with_bucket_rows(rows) if name == "fuel_response" else rows


def refresh_store_marts(spark: SparkSession, tables_dir: str, feed: DataFrame, later: DataFrame,
                        marts_dir: str) -> None:
    """:func:`refresh_from_staged` for lines that aren't staged yet."""
    staged = sinks.stash(_panel_for(spark, tables_dir, feed).staged, f"{marts_dir.rstrip('/')}-staged-{uuid.uuid4().hex}")
    refresh_from_staged(spark, staged, later, marts_dir)


def refresh_from_staged(spark: SparkSession, staged: DataFrame, later: DataFrame, marts_dir: str,
                        view: RunView | None = None) -> None:
    """Recompute the mart rows that depend on changed weeks, from stored staging of all lines.

    A changed week moves the rolling figures of its store (up to 52 later
    rows, the four before it, the store's whole-history statistics), so each
    store with a newer line is re-scored from all of its lines and replaces
    its rows; other stores' rows are kept. Lines without a store number form one
    more series. The network monthly rollup (one row per month) is rebuilt whole.
    """
    scratch = f"{marts_dir.rstrip('/')}-touched-{uuid.uuid4().hex}"
    touched = sinks.stash(staging.parse_keys(later).select("store_id").distinct()
                          .withColumn(BUCKET_COL, store_bucket()), f"{scratch}/stores")
    panel, whole = Panel(spark, ""), Panel(spark, "")
    read_from_staged(panel, staged.join(touched, staged["store_id"].eqNullSafe(touched["store_id"]), "left_semi"),
                     _by_store(scratch))
    replace_store_rows(spark, panel, touched, marts_dir, view)
    whole.staged = staged
    write_monthly(spark, whole.monthly, marts_dir, view)


@sorted_buckets
def replace_store_rows(spark: SparkSession, panel: Panel, touched: DataFrame, marts_dir: str,
                       view: RunView | None = None) -> None:
    """Replace the mart rows of the ``touched`` stores (store_id, store_bucket) by those of ``panel``."""
    for name, attr in STORE_MARTS.items():
        fresh = getattr(panel, attr).withColumn(BUCKET_COL, store_bucket())

        def merge(old, _touched, fresh=fresh):
            if old is None:
                return fresh
            kept = old.join(touched, old["store_id"].eqNullSafe(touched["store_id"]), "left_anti")
            return kept.select(*fresh.columns).unionByName(fresh)

        upsert_partitions(spark, os.path.join(marts_dir, name), BUCKET_COL, touched, merge, view)


def incremental_fact_refresh(spark: SparkSession, tables_dir: str, fact_dir: str,
                             cut: int = 300, initial_loaded_at=None,
                             refresh_loaded_at=None, marts_dir: str | None = None) -> DataFrame:
    """Build the fact from batches up to ``cut``, then apply the later batches.

    Only the months holding the later lines' weeks are recomputed and
    rewritten (dynamic partition overwrite); other partitions keep their
    files and load times. A store-week's lines all fall in one month, so
    recomputing a month from every line of that month is exact. Each line is
    parsed once: the later lines are merged into the stored staging of the
    earlier ones, and the fact and all marts are made from that. With
    ``marts_dir`` the per-store marts are kept beside the fact and the rows
    of stores with newer lines are recomputed. Returns (month_start,
    fact_rows) for each affected month (NULL for lines whose date did not
    parse).
    """
    feed, scratch = Panel(spark, tables_dir).feed, fact_dir.rstrip("/")
    applied = F.coalesce(F.col("batch_id") <= cut, F.lit(False))
    later = feed.filter(F.col("batch_id") > cut)
    p = _panel_for(spark, tables_dir, feed.filter(applied), initial_loaded_at)
    first = sinks.stash(p.staged, f"{scratch}-staged-first")
    read_from_staged(p, first, _by_store(scratch + "-first") if marts_dir else None)
    sinks.write_partitioned(p.fact, fact_dir)
    if marts_dir:
        write_panel_marts(spark, p, marts_dir)

    affected = sinks.stash(later.select(line_month(later).alias("_month")).distinct(), f"{scratch}-affected")
    newer = staging.parse_lines(feed.filter(~applied)).select(*staging.STAGE_COLUMNS)
    staged = sinks.stash(staging.current_lines(first.unionByName(newer)).select(*staging.STAGE_COLUMNS), f"{scratch}-staged")
    months = staged.join(F.broadcast(affected), F.trunc("partition_date", "month").eqNullSafe(F.col("_month")), "left_semi")
    sinks.write_partitioned(warehouse.sales_fact_by_key(months, refresh_loaded_at), fact_dir, overwrite_all=False)
    if marts_dir:
        refresh_from_staged(spark, staged, later, marts_dir)

    stored = spark.read.parquet(fact_dir)
    per_month = stored.groupBy(F.col(sinks.MONTH_COL).alias("_stored_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    return (affected.join(per_month, F.col("_month").eqNullSafe(F.col("_stored_month")), "left")
            .select(F.col("_month").alias("month_start"),
                    F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows")))
