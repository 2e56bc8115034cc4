"""Side feeds joined to sales at a safe grain: weather, ad spend, competitor prices.

Each side feed is first reduced to its own latest figures (re-pulls and
repeated scrapes collapse to one row), then rolled up to the grain of the
sales it meets - store-week for weather, region-week for marketing and
competitor prices - so joins never multiply sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.numeric import safe_divide
from tillroll.operators.reduce import latest_per_key
from tillroll.plans.marts import DROP

# Sentinel the weather provider writes for a failed temperature reading.
FAILED_READING = -999.0


def latest_weather(weather: DataFrame) -> DataFrame:
    """One row per store-week: the latest pull, failed readings nulled."""
    latest = latest_per_key(weather, ["store_id", "week_ending"],
                            ["fetched_at", "rain_mm", "mean_temp_c"])
    return latest.select(
        "store_id", "week_ending",
        F.when(F.col("mean_temp_c") != FAILED_READING, F.col("mean_temp_c")).alias("mean_temp_c"),
        "rain_mm", "severe_days", "fetched_at")


def drops_with_weather(anomalies: DataFrame, weather: DataFrame) -> DataFrame:
    """Negative anomalies with that store-week's weather (same grain, no fan-out)."""
    drops = anomalies.filter(F.col("anomaly_type") == DROP).select("store_id", "partition_date", "z_score")
    w = weather.select("store_id", F.col("week_ending").alias("partition_date"),
                       "mean_temp_c", "rain_mm", "severe_days")
    return drops.join(w, ["store_id", "partition_date"], "left")


def marketing_spend_clean(spend: DataFrame) -> DataFrame:
    """Daily spend with normalised channel names, re-pulls reduced to the latest."""
    rows = (spend.filter(F.col("region_id").isNotNull())
            .withColumn("channel", F.lower(F.regexp_replace("channel", r"^\s+|\s+$", ""))))
    latest = latest_per_key(rows, ["campaign_id", "region_id", "spend_date", "channel"],
                            ["pulled_at", "spend"])
    return latest.select("campaign_id", "region_id", "spend_date", "channel", "spend",
                         "impressions", "clicks", "pulled_at")


def regional_marketing_weekly(clean: DataFrame) -> DataFrame:
    """Spend rolled up to region and sales week (weeks run Saturday to Friday)."""
    return (clean.groupBy("region_id", D.friday_on_or_after("spend_date").alias("week_ending"))
            .agg(F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
                 F.sum("clicks").alias("clicks"),
                 F.count_distinct("campaign_id").alias("campaigns"),
                 F.count_distinct("channel").alias("channels")))


def marketing_roas(weekly_spend: DataFrame, region_sales: DataFrame) -> DataFrame:
    """Sales per unit of spend by region-week, joined on both region and week."""
    sales = region_sales.select("region_id", F.col("partition_date").alias("week_ending"),
                                "total_sales")
    return (weekly_spend.filter(F.col("spend") > 0)
            .join(sales, ["region_id", "week_ending"])
            .select("region_id", "week_ending", "spend", "total_sales",
                    safe_divide("total_sales", "spend").alias("sales_per_spend"),
                    safe_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("ctr")))


def price_checks_clean(checks: DataFrame) -> DataFrame:
    """Usable prices, each scrape (competitor, product, region, minute) counted once."""
    rows = (checks.filter(F.col("price") > 0)
            .withColumn("_minute", F.date_trunc("minute", F.col("checked_at"))))
    kept = latest_per_key(rows, ["competitor_id", "product_ref", "region_id", "_minute"],
                          ["check_id"], smallest=True)
    return kept.select("check_id", "checked_at", "region_id", "category_id", "competitor_id",
                       "product_ref", "price", "was_price", "in_stock")


def _promo():
    return F.coalesce(F.col("was_price") > F.col("price"), F.lit(False)).cast("double")


def competitor_price_index(clean: DataFrame) -> DataFrame:
    """Prices per region, category and sales week: volume, breadth, mean, min, promo share."""
    week = D.friday_on_or_after(D.utc_date("checked_at"))
    return (clean.groupBy("region_id", "category_id", week.alias("week_ending")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_distinct("competitor_id").alias("competitors"),
        F.avg("price").alias("mean_price"), F.min("price").alias("min_price"),
        F.avg(_promo()).alias("promo_share")))


def sales_vs_competitor_prices(index: DataFrame, region_sales: DataFrame) -> DataFrame:
    """Regional weekly sales beside price pressure, categories pre-aggregated first."""
    pressure = index.groupBy("region_id", "week_ending").agg(
        F.sum("checks").alias("checks"),
        F.avg("mean_price").alias("mean_category_price"),
        safe_divide(F.sum(F.col("promo_share") * F.col("checks")), F.sum("checks")).alias("promo_share"))
    sales = region_sales.select("region_id", F.col("partition_date").alias("week_ending"),
                                "total_sales", "stores")
    return (sales.join(pressure, ["region_id", "week_ending"])
            .select("region_id", "week_ending", "total_sales", "stores", "checks",
                    "mean_category_price", "promo_share"))


def competitor_markdown_rate(clean: DataFrame) -> DataFrame:
    """Per competitor and month: checks, promotion share, out-of-stock share."""
    oos = F.when(F.col("in_stock").isNotNull(), (~F.col("in_stock")).cast("double"))
    return (clean.groupBy("competitor_id",
                          F.trunc(D.utc_date("checked_at"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("checks"), F.avg(_promo()).alias("promo_share"),
                 F.avg(oos).alias("out_of_stock_share")))


def repair_price_units(clean: DataFrame, factor: float = 50.0) -> DataFrame:
    """Prices typed in cents divided by 100; ``price`` is the repaired one, ``seen_price`` the original.

    A price counts as typed in cents from ``factor`` times the median of its
    competitor's product, which a merely high price doesn't reach.
    """
    typical = clean.groupBy("competitor_id", "product_ref").agg(F.median("price").alias("typical_price")).select(
        F.col("competitor_id").alias("_competitor"), F.col("product_ref").alias("_product"), "typical_price")
    return (clean.join(typical, F.col("competitor_id").eqNullSafe(F.col("_competitor"))
                       & F.col("product_ref").eqNullSafe(F.col("_product"))).drop("_competitor", "_product")
            .withColumn("seen_price", F.col("price"))
            .withColumn("in_cents", F.col("price") >= factor * F.col("typical_price"))
            .withColumn("price", F.when(F.col("in_cents"), F.col("price") / 100).otherwise(F.col("price"))))


def price_unit_errors(repaired: DataFrame) -> DataFrame:
    """The checks of ``repair_price_units`` whose price was typed in cents."""
    return repaired.filter("in_cents").select("check_id", "competitor_id", "product_ref",
                                              F.col("seen_price").alias("price"), "typical_price",
                                              F.col("price").alias("repaired_price"))
