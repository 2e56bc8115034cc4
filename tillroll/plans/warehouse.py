"""The star schema: point-in-time store dimension, trading calendar, sales fact.

* ``store_versions`` - a type-2 store dimension: every staged store-week opens
  a version valid until the store's next week; the last one is open-ended.
* ``trading_calendar`` - one row per day with week numbers and trading flags
  derived from the feed's holiday flags.
* ``sales_fact`` - every staged row, keyed to the store version in force
  that week through the point-in-time join.

All per-store work partitions by ``store_id`` only, so the staging exchange
is reused; the region lookup and the holiday flags are joined after being
reduced to a size bounded by the number of stores or days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.keys import store_day_key
from tillroll.operators import series as S
from tillroll.operators.joins import point_in_time_join

VERSION_COLUMNS = ["store_sk", "store_id", "region_id", "region_name", "fuel_price_amount_vnd",
                   "cpi", "unemployment_rate", "valid_from", "valid_to", "is_current"]
CALENDAR_COLUMNS = ["date_id", "year_num", "month_num", "week_num", "iso_week_num",
                    "day_of_week_num", "year_month", "is_weekend", "is_holiday",
                    "is_pre_christmas_week", "is_trading_peak_week"]
FACT_COLUMNS = ["sales_sk", "store_sk", "store_id", "partition_date", "is_holiday_week",
                "weekly_sales_amount_vnd", "is_invalid_sales", "sales_quality_code",
                "is_date_recovered", "loaded_at"]
# Attributes a fact row takes from its store version.
VERSION_ATTRIBUTES = ["store_sk", "region_id", "region_name", "fuel_price_amount_vnd", "cpi",
                      "unemployment_rate"]

CALENDAR_START = "2019-01-01"
CALENDAR_END = "2026-12-31"


def store_key(store: str = "store_id", date: str = "partition_date"):
    """The surrogate key of a store-week (the same in the dimension and the fact)."""
    return store_day_key(F.col(store).cast("long"), F.col(date))


def store_versions(staged_keyed: DataFrame, regions: DataFrame) -> DataFrame:
    """Type-2 store dimension from staged rows that have a store and a date.

    ``valid_to`` is the store's next week (exclusive) or 9999-12-31. If two
    files of one batch hold the same store-week, the attributes come from the
    one with the greatest name. The region lookup has one row per store; the planner broadcasts it from its
    measured size and falls back to a shuffle join when it is large.
    """
    w = S.series_window("store_id", "partition_date")
    nxt = F.lead("partition_date").over(w)
    files = Window.partitionBy("store_id", "partition_date").orderBy("source_file")
    versions = (staged_keyed
                .select("store_id", "partition_date", "fuel_price_amount_vnd", "cpi",
                        "unemployment_rate", F.lead(F.lit(True)).over(files).alias("_later_file"))
                .filter(F.col("_later_file").isNull())
                .withColumns({
                    "store_sk": store_key(),
                    "valid_from": F.col("partition_date"),
                    "valid_to": F.coalesce(nxt, F.lit(D.OPEN_END).cast("date")),
                    "is_current": nxt.isNull(),
                }))
    return (versions.join(regions.select("store_id", "region_id", "region_name"),
                          "store_id", "left")
            .select(*VERSION_COLUMNS))


def trading_calendar(staged: DataFrame, start: str = CALENDAR_START,
                     end: str = CALENDAR_END) -> DataFrame:
    """Daily calendar; a day is a holiday if any staged row that day says so."""
    spark = staged.sparkSession
    flags = (staged.filter(F.col("partition_date").isNotNull())
             .groupBy(F.col("partition_date").alias("date_id"))
             .agg(F.bool_or("is_holiday_week").alias("_any_holiday")))
    d = F.col("date_id")
    cal = (D.date_spine(spark, start, end)
           .join(flags, "date_id", "left")
           .select(
               d,
               F.year(d).cast("long").alias("year_num"),
               F.month(d).cast("long").alias("month_num"),
               D.sunday_week(d).alias("week_num"),
               F.weekofyear(d).cast("long").alias("iso_week_num"),
               F.dayofweek(d).cast("long").alias("day_of_week_num"),
               F.date_format(d, "yyyy-MM").alias("year_month"),
               F.dayofweek(d).isin(1, 7).alias("is_weekend"),
               F.coalesce(F.col("_any_holiday"), F.lit(False)).alias("is_holiday"),
               ((F.month(d) == 12) & F.dayofmonth(d).between(15, 24)).alias("is_pre_christmas_week"),
           ))
    return cal.withColumn("is_trading_peak_week",
                          F.col("is_holiday") | F.col("is_pre_christmas_week")).select(*CALENDAR_COLUMNS)


def fact_with_versions(staged: DataFrame, versions: DataFrame,
                       loaded_at=None) -> DataFrame:
    """Staged rows with their fact keys and the attributes of the version in force.

    Wider than the stored fact: the marts read fuel price, unemployment and
    region through the same point-in-time match, so no second join is needed.
    """
    loaded = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    facts = staged.withColumns({"sales_sk": store_key(), "loaded_at": loaded})
    facts = facts.drop("fuel_price_amount_vnd", "cpi", "unemployment_rate")
    return point_in_time_join(facts, versions, key="store_id", at="partition_date",
                              carry=VERSION_ATTRIBUTES)


def with_own_version(staged_keyed: DataFrame) -> DataFrame:
    """Keyed staged rows with the key and attributes of the version in force at their week.

    Every keyed staged row opens a version that starts at its own week, and versions of a
    store do not overlap, so the version in force at a row's week is the one opened there.
    If several files hold that week, all rows take the attributes of the one with the
    greatest name, as the dimension does. This is the point-in-time match resolved by the
    dimension's definition, without a second pass over the feed; ``fact_with_versions``
    performs the general as-of join.
    """
    files = Window.partitionBy("store_id", "partition_date").orderBy("source_file").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    attributes = ["fuel_price_amount_vnd", "cpi", "unemployment_rate"]
    return (staged_keyed.withColumn("_version", F.last(F.struct(*attributes)).over(files))
            .withColumns({name: F.col(f"_version.{name}") for name in attributes} | {"store_sk": store_key()})
            .drop("_version"))


def sales_fact_by_key(staged: DataFrame, loaded_at=None) -> DataFrame:
    """The sales fact with its version key resolved by the dimension's definition.

    A keyed row's version in force is the one it opened (see
    ``with_own_version``), so ``store_sk`` is the row's own key and NULL
    when the store or date is missing. Equal to ``sales_fact`` against a
    dimension built from the same staging, without the join.
    """
    loaded = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return (staged.withColumns({"sales_sk": store_key(), "loaded_at": loaded})
            .withColumn("store_sk", F.col("sales_sk"))
            .select(*FACT_COLUMNS))


def sales_fact(staged: DataFrame, versions: DataFrame, loaded_at=None) -> DataFrame:
    """Weekly sales fact: one row per staged row, keyed to its store version."""
    return fact_with_versions(staged, versions, loaded_at).select(*FACT_COLUMNS)


def versions_as_of(versions: DataFrame, as_of: str) -> DataFrame:
    """Each store's version in force on a date (at most one per store)."""
    a = F.lit(str(as_of)).cast("date")
    return (versions.filter((F.col("valid_from") <= a) & (a < F.col("valid_to")))
            .select("store_id", "region_id", "region_name", "fuel_price_amount_vnd", "cpi",
                    "unemployment_rate", "valid_from", "valid_to"))
