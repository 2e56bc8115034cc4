"""CSV extracts: write with a header, report counts, read back typed.

Executors write the files (one folder per extract, every part file with
its header row), so no result passes through the driver. Counts are taken
by reading the written files back, which also proves they parse.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_SCHEMA = T.StructType([
    T.StructField("extract_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
])


def write_extract(df: DataFrame, path: str) -> None:
    """Write a result as header CSV (ISO dates, empty field for NULL)."""
    (df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 key: str | None = None) -> DataFrame:
    """Read an extract with a declared schema, never inferring; drop rows without a key."""
    df = (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
          .option("mode", "PERMISSIVE").csv(path))
    return df.filter(F.col(key).isNotNull()) if key else df


def count_written(spark: SparkSession, path: str) -> int:
    return spark.read.option("header", True).csv(path).count()


def export_extracts(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each named result under ``out_dir/<name>``; one failure does not stop the rest.

    Returns (extract_name, row_count, status): 'ok' with the data rows
    written, or 'failed' with a NULL count.
    """
    results = []
    for name, df in frames.items():
        path = os.path.join(out_dir, name)
        try:
            write_extract(df, path)
            results.append((name, count_written(spark, path), "ok"))
        except Exception:  # report and continue with the next extract
            results.append((name, None, "failed"))
    return spark.createDataFrame(results, STATUS_SCHEMA)


# Declared schema of the anomaly-tails extract as the dashboard reads it.
TAILS_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("partition_date", T.DateType()),
    T.StructField("weekly_sales_amount_vnd", T.DoubleType()),
    T.StructField("rolling_52w_avg", T.DoubleType()),
    T.StructField("z_score", T.DoubleType()),
    T.StructField("anomaly_type", T.StringType()),
    T.StructField("requires_investigation", T.BooleanType()),
    T.StructField("is_holiday_week", T.BooleanType()),
    T.StructField("baseline_weeks", T.LongType()),
    T.StructField("has_full_52w_baseline", T.BooleanType()),
])
