"""Reading the input tables with declared schemas.

Each input is one Parquet table per name below a tables folder. Schemas are
declared rather than inferred, so a malformed delivery can never change a
column's type, and only the selected columns reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven text columns of the raw weekly feed, as the sender names them.
FEED_SOURCE_COLUMNS = ["Store", "Week_ending_date", "Weekly_Sales", "Is_holiday_week",
                       "Fuel_price", "CPI", "Unemployment"]
# Lineage recorded for every delivered line.
FEED_LINEAGE_COLUMNS = ["source_file", "line_no", "batch_id", "received_at"]

FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_SOURCE_COLUMNS])

FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    *FEED_TEXT_SCHEMA.fields,
])

FEED_FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_lines", T.LongType()),
])

STORE_REGIONS_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("region_name", T.StringType()),
])

WEATHER_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("week_ending", T.DateType()),
    T.StructField("mean_temp_c", T.DoubleType()),
    T.StructField("rain_mm", T.DoubleType()),
    T.StructField("severe_days", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MARKETING_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("spend_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("spend", T.DoubleType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("pulled_at", T.TimestampType()),
])

PRICE_CHECKS_SCHEMA = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("competitor_id", T.LongType()),
    T.StructField("product_ref", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("was_price", T.DoubleType()),
    T.StructField("in_stock", T.BooleanType()),
])

SCHEMAS = {
    "weekly_feed": FEED_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "store_regions": STORE_REGIONS_SCHEMA,
    "weather_weekly": WEATHER_SCHEMA,
    "marketing_spend": MARKETING_SCHEMA,
    "price_checks": PRICE_CHECKS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered feed lines: lineage plus the seven source columns as text."""
    return read_table(spark, tables_dir, "weekly_feed")


def read_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store-to-region lookup."""
    return read_table(spark, tables_dir, "store_regions")


def read_regions_csv(spark: SparkSession, path: str) -> DataFrame:
    """The store-to-region seed from a header CSV, with its declared types."""
    return spark.read.schema(STORE_REGIONS_SCHEMA).option("header", True).csv(path)
