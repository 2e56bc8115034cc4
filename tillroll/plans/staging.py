"""Staging: type, repair and flag the raw feed without dropping bad rows.

Pipeline, per delivered line:

1. ``distinct_lines`` - a file loaded twice repeats identical lines; each
   (source_file, line_no) counts once.
2. ``parse_lines`` - lenient typing of the seven text columns (one narrow
   projection, no shuffle).
3. ``current_lines`` - a restated store-week supersedes earlier deliveries:
   of lines with the same parsed store and week-ending date only those with
   the greatest (batch_id, line_no) remain. Lines without a store or date
   can't be matched and all stay.

All lines are hash-partitioned by store once (lines without a store are
spread by file and line, so they never form one hot partition); the
supersede window, the copy removal and every later per-store window
(dimension, fact, marts) reuse that partitioning, and the feed is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import parsing as P
from tillroll.sources.tables import FEED_LINEAGE_COLUMNS, FEED_SOURCE_COLUMNS

STAGE_COLUMNS = ["source_file", "line_no", "batch_id", "store_id", "partition_date",
                 "is_date_recovered", "raw_weekly_sales_amount", "weekly_sales_amount_vnd",
                 "sales_quality_code", "is_holiday_week", "fuel_price_amount_vnd", "cpi",
                 "unemployment_rate", "is_invalid_sales"]


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Each (source_file, line_no) once; copies of a line are identical."""
    return feed.dropDuplicates(["source_file", "line_no"])


def parse_keys(feed: DataFrame) -> DataFrame:
    """Add the parsed store and week-ending date that identify a store-week."""
    return feed.withColumns({
        "store_id": P.whole_number("Store"),
        "partition_date": P.repair_date("Week_ending_date"),
    })


def parse_lines(feed: DataFrame) -> DataFrame:
    """Typed, repaired and flagged columns for every line (no line is dropped)."""
    sales = P.lenient_number("Weekly_Sales")
    return (parse_keys(feed)
            .withColumns({
                "is_date_recovered": P.date_was_unparsed("Week_ending_date"),
                "raw_weekly_sales_amount": sales,
                "is_holiday_week": P.lenient_flag("Is_holiday_week"),
                "fuel_price_amount_vnd": P.lenient_number("Fuel_price"),
                "cpi": P.lenient_number("CPI"),
                "unemployment_rate": P.lenient_number("Unemployment"),
            })
            .withColumns({
                "weekly_sales_amount_vnd": F.coalesce(F.col("raw_weekly_sales_amount"),
                                                      F.lit(0.0)),
                "sales_quality_code": P.quality_code("raw_weekly_sales_amount"),
            })
            .withColumn("is_invalid_sales", F.col("sales_quality_code") != "VALID"))


def _is_keyed():
    return F.col("store_id").isNotNull() & F.col("partition_date").isNotNull()


# Partition key of a line: its store, or for a line without a store a value
# spread by a hash of (source_file, line_no), so such lines never form one
# hot partition. Collisions with real store numbers only share a task.
_PART = "_store_part"


def _store_part():
    spread = F.lit(-1) - F.pmod(F.xxhash64("source_file", "line_no"), F.lit(1 << 30))
    return F.coalesce(F.col("store_id"), spread)


def current_lines(lines: DataFrame) -> DataFrame:
    """Every line still in force, in one pass, partitioned by store.

    Lines are shuffled once on their store (lines without a store spread by
    file and line). Keyed lines keep only the greatest (batch_id, line_no)
    per store-week; unkeyed lines are never superseded. Copies of a line
    share their partition and are removed there. The result keeps a hidden
    partition column that ``keyed_current`` turns back into ``store_id``.
    """
    keyed = _is_keyed()
    latest = F.max(F.when(keyed, F.struct("batch_id", "line_no"))).over(
        Window.partitionBy(_PART, "partition_date"))
    return (lines.withColumn(_PART, _store_part())
            .repartition(_PART)
            .withColumn("_latest", latest)
            .filter(~keyed | ((F.col("_latest.batch_id") == F.col("batch_id"))
                              & (F.col("_latest.line_no") == F.col("line_no"))))
            .drop("_latest")
            # copies of a line share its partition key, so this keeps the partitioning
            .dropDuplicates([_PART, "source_file", "line_no"]))


def keyed_current(current: DataFrame) -> DataFrame:
    """Keyed lines of ``current_lines``, hash-partitioned by ``store_id``.

    For keyed lines the partition key is the store, so renaming it to
    ``store_id`` keeps the partitioning that later per-store windows reuse.
    """
    return (current.filter(_is_keyed())
            .drop("store_id").withColumnRenamed(_PART, "store_id"))


def stage_keyed(feed: DataFrame) -> DataFrame:
    """Staged rows with a store and a date, partitioned by store."""
    return keyed_current(current_lines(parse_lines(feed))).select(*STAGE_COLUMNS)


def stage_sales(feed: DataFrame) -> DataFrame:
    """One staged row per current delivered line; bad rows are flagged, never dropped."""
    return current_lines(parse_lines(feed)).select(*STAGE_COLUMNS)


def refresh_current_feed(feed: DataFrame) -> DataFrame:
    """The current feed as delivered text: one line per store-week, latest delivery winning."""
    cols = FEED_LINEAGE_COLUMNS + FEED_SOURCE_COLUMNS
    return current_lines(parse_keys(feed)).select(*cols)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df
