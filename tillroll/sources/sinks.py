"""Writing built tables.

Tables are Parquet folders. The fact is partitioned by month of its date and
sorted by store inside each file, so a date-range read prunes partitions and
a store filter skips row groups by their min/max statistics; the store
dimension is range-partitioned and sorted by store for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH_COL = "partition_month"
BUCKETS_DATABASE = "store_buckets"


def write_table(df: DataFrame, path: str) -> None:
    """Replace a table in full."""
    df.write.mode("overwrite").parquet(path)


def with_month(df: DataFrame, date_col: str = "partition_date") -> DataFrame:
    return df.withColumn(MONTH_COL, F.trunc(F.col(date_col), "month"))


def write_partitioned(df: DataFrame, path: str, date_col: str = "partition_date",
                      cluster: str = "store_id", overwrite_all: bool = True) -> None:
    """Store by month of ``date_col``, each file sorted by ``cluster``.

    Rows are rebalanced by month: adaptive execution splits a busy month
    over several tasks and merges small ones, so no month is one task and
    files are not tiny. With
    ``overwrite_all`` false only the months present in ``df`` are replaced
    (dynamic partition overwrite); others keep their files.
    """
    out = (with_month(df, date_col)
           .hint("rebalance", MONTH_COL)
           .sortWithinPartitions(MONTH_COL, cluster, date_col))
    writer = out.write.mode("overwrite").partitionBy(MONTH_COL)
    writer = writer.option("partitionOverwriteMode", "static" if overwrite_all else "dynamic")
    writer.parquet(path)


def write_clustered(df: DataFrame, path: str, cluster: str = "store_id") -> None:
    """Store range-partitioned and sorted by ``cluster``."""
    (df.repartitionByRange(cluster).sortWithinPartitions(cluster)
     .write.mode("overwrite").parquet(path))


def write_bucketed(df: DataFrame, path: str, name: str, cluster: str = "store_id",
                   date_col: str = "partition_date") -> DataFrame:
    """Store in buckets of ``cluster``, each one file sorted by it, date and source file; read back without a later shuffle.

    There are as many buckets as the session has shuffle partitions. The table
    is registered as ``name`` in a database of its own.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {BUCKETS_DATABASE}")
    (df.repartition(buckets, cluster).write.bucketBy(buckets, cluster).sortBy(cluster, date_col, "source_file")
     .option("path", path).saveAsTable(f"{BUCKETS_DATABASE}.{name}"))
    return spark.table(f"{BUCKETS_DATABASE}.{name}")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned table back without its partition column."""
    return spark.read.parquet(path).drop(MONTH_COL)


def read_periods(spark: SparkSession, path: str, periods: list[tuple[str, str]],
                 date_col: str = "partition_date") -> DataFrame:
    """Rows of a month-partitioned table inside any period (ends included); other months aren't read."""
    wanted = F.lit(False)
    for first, last in periods:
        lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
        wanted |= F.col(MONTH_COL).between(F.trunc(lo, "month"), hi) & F.col(date_col).between(lo, hi)
    return spark.read.parquet(path).filter(wanted).drop(MONTH_COL)


def stash(df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result once and read it back, cutting its lineage.

    Unlike an eager checkpoint, which computes its plan once for the action
    and again to save it, this computes the plan once. ``path`` should be a
    fresh folder below the shared checkpoint folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
