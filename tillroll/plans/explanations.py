"""What may lie behind an abnormal store-week: weather, competitors' promotions, ad spend.

Evidence is reduced to the grain at which it meets the store-weeks (region and
week, or store and week) before any join, so it never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.numeric import safe_divide
from tillroll.operators import series as S
from tillroll.plans import marts


def regional_promotions(price_checks: DataFrame) -> DataFrame:
    """Price checks per region and sales week, and how many saw a promotion."""
    week = D.friday_on_or_after(D.utc_date("checked_at"))
    return price_checks.groupBy("region_id", week.alias("partition_date")).agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("was_price") > F.col("price")).alias("promotions"))


def promo_pressure_anomalies(anomalies: DataFrame, regions: DataFrame, price_checks: DataFrame) -> DataFrame:
    """Each sales drop beside the competitors' promotion share of its region, that week and usually.

    A drop in a week of heavy promotions points to competitors, one in a usual week
    to something in the store.
    """
    weekly = regional_promotions(price_checks)
    usual = weekly.groupBy("region_id").agg(
        safe_divide(F.sum("promotions"), F.sum("checks")).alias("usual_promo_share"))
    return (anomalies.filter(F.col("anomaly_type") == marts.DROP).select("store_id", "partition_date", "z_score")
            .join(regions.select("store_id", "region_id"), "store_id", "left")
            .join(weekly, ["region_id", "partition_date"], "left")
            .join(usual, "region_id", "left")
            .select("store_id", "partition_date", "z_score", "region_id",
                    F.coalesce("checks", F.lit(0)).cast("long").alias("checks"),
                    safe_divide("promotions", "checks").alias("promo_share"), "usual_promo_share"))


def weather_adjusted_anomalies(scored: DataFrame, weather: DataFrame, window: int = 52,
                               min_history: int = 10, k: float = 3.0) -> DataFrame:
    """Rolling z-scores against calm weeks only, and what that changes about each drop.

    A storm week is no measure of normal sales: it hides later drops by widening the
    baseline, and is itself explained. A drop is ``explained`` by severe weather in
    its own week, ``remaining`` if it stands out against calm weeks too, ``cleared``
    if not, and ``unscored`` without enough calm weeks. Rows that only the calm
    baseline shows to be drops are ``new drop``.
    """
    severe = weather.filter(F.col("severe_days") > 0).select(
        "store_id", F.col("week_ending").alias("partition_date"), F.lit(True).alias("_severe"))
    rows = (scored.join(severe, ["store_id", "partition_date"], "left")
            .withColumn("is_severe_week", F.coalesce("_severe", F.lit(False))))
    # among a store's calm rows alone, the rows before one are its calm baseline
    calm = S.trailing_stats("weekly_sales_amount_vnd",
                            Window.partitionBy("store_id", "is_severe_week").orderBy("partition_date"), window)
    earlier = S.series_window().rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "calm_weeks": F.least(F.count_if(~F.col("is_severe_week")).over(earlier), F.lit(window)),
        "_calm_z": S.zscore(F.col("weekly_sales_amount_vnd"), calm["avg"], calm["stddev"])})
    adjusted, drop = F.col("adjusted_z_score"), F.col("z_score") < -k
    return (marts.rolling_scores(rows, window, min_history)
            .withColumn("adjusted_z_score", F.when(~F.col("is_severe_week") & (F.col("calm_weeks") > min_history),
                                                   F.col("_calm_z")))
            .select("store_id", "partition_date", "z_score", "is_severe_week", "calm_weeks", "adjusted_z_score",
                    F.when(drop & F.col("is_severe_week"), "explained")
                    .when(drop & adjusted.isNull(), "unscored")
                    .when(drop & (adjusted < -k), "remaining")
                    .when(drop, "cleared")
                    .when(adjusted < -k, "new drop")
                    .otherwise("none").alias("weather_effect")))


def investigation_queue(scored: DataFrame, regions: DataFrame, calendar: DataFrame, weather: DataFrame,
                        price_checks: DataFrame, weekly_spend: DataFrame) -> DataFrame:
    """Every store-week to investigate, with the evidence that may explain it.

    ``stores_alike`` counts the other stores with the same kind of week at the same
    time: many point to a cause outside the store.
    """
    labelled = marts.label_anomalies(marts.rolling_scores(scored))
    alike = labelled.groupBy("partition_date", "anomaly_type").agg(F.count_distinct("store_id").alias("_stores"))
    promotions = regional_promotions(price_checks).select(
        "region_id", "partition_date", safe_divide("promotions", "checks").alias("promo_share"))
    spend = weekly_spend.select("region_id", F.col("week_ending").alias("partition_date"),
                                F.col("spend").alias("ad_spend"))
    return (labelled.filter("requires_investigation")
            .join(alike, ["partition_date", "anomaly_type"])
            .join(regions.select("store_id", "region_id"), "store_id", "left")
            .join(calendar.select(F.col("date_id").alias("partition_date"), "is_trading_peak_week"),
                  "partition_date", "left")
            .join(weather.select("store_id", F.col("week_ending").alias("partition_date"), "severe_days"),
                  ["store_id", "partition_date"], "left")
            .join(promotions, ["region_id", "partition_date"], "left")
            .join(spend, ["region_id", "partition_date"], "left")
            .select("store_id", "partition_date", "anomaly_type", "z_score", "is_date_recovered",
                    (F.col("_stores") - 1).alias("stores_alike"), "region_id", "is_trading_peak_week",
                    "severe_days", "promo_share", "ad_spend"))


def campaign_uplift(spend: DataFrame, region_sales: DataFrame, base_days: int = 56) -> DataFrame:
    """What a campaign added to sales in each region it targeted, against the regions it left out.

    Sales per store-week during the campaign are compared with the ``base_days``
    before it; the same change in untargeted regions is what would have happened anyway.
    """
    week = D.friday_on_or_after("spend_date")
    runs = spend.groupBy("campaign_id", "region_id").agg(
        F.min(week).alias("first_week"), F.max(week).alias("last_week"), F.sum("spend").alias("spend"))
    # at most one entry per region
    targets = runs.groupBy("campaign_id").agg(F.collect_set("region_id").alias("_targets"))
    weeks = F.sequence(F.date_sub("first_week", base_days), F.col("last_week"), F.expr("INTERVAL 7 DAYS"))
    sales = region_sales.filter(F.col("region_id").isNotNull()).select(
        F.col("region_id").alias("_region"), F.col("partition_date").alias("_date"),
        D.friday_on_or_after("partition_date").alias("_week"), "total_sales", "stores")
    during = F.col("_date").between(F.col("first_week"), F.col("last_week"))
    before = (F.col("_date") >= F.date_sub("first_week", base_days)) & (F.col("_date") < F.col("first_week"))
    own = F.col("_region") == F.col("region_id")
    control = ~F.array_contains("_targets", F.col("_region"))

    def rate(rows):
        return F.try_divide(F.sum(F.when(rows, F.col("total_sales"))), F.sum(F.when(rows, F.col("stores"))))
    sums = (runs.join(targets, "campaign_id").withColumn("_week", F.explode(weeks)).join(sales, "_week")
            .groupBy("campaign_id", "region_id").agg(
                rate(own & during).alias("_own"), rate(own & before).alias("_own_base"),
                rate(control & during).alias("_control"), rate(control & before).alias("_control_base"),
                F.sum(F.when(own & during, F.col("stores"))).alias("_stores")))
    return (runs.join(sums, ["campaign_id", "region_id"], "left")
            .withColumns({"region_change": F.try_divide("_own", "_own_base"),
                          "control_change": F.try_divide("_control", "_control_base")})
            .withColumn("uplift", F.col("region_change") - F.col("control_change"))
            .select("campaign_id", "region_id", "first_week", "last_week", "spend", "region_change",
                    "control_change", "uplift",
                    (F.col("uplift") * F.col("_own_base") * F.col("_stores")).alias("incremental_sales")))
