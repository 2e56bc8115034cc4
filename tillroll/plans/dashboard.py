"""Dashboard figures computed as tables from the published extracts.

These are the last-mile calculations a dashboard would otherwise do in the
browser: headline growth, leaderboards, bands and chart points. They run on
Spark over the extract DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reduce import top_k


def like_for_like_growth(lfl: DataFrame) -> DataFrame:
    """Growth of mean sales per store-week from the first to the last year; no row under two years."""
    return (lfl.agg(F.min("year_num").alias("first_year"), F.max("year_num").alias("last_year"),
                    F.min_by("avg_sales_per_store_week", "year_num").alias("_first"),
                    F.max_by("avg_sales_per_store_week", "year_num").alias("_last"),
                    F.count(F.lit(1)).alias("_years"))
            .filter(F.col("_years") >= 2)
            .select("first_year", "last_year",
                    ((F.try_divide(F.col("_last"), F.col("_first")) - 1) * 100).alias("growth_pct")))


def fuel_headline(spikes: DataFrame) -> DataFrame:
    """Unrounded mean growth and rising share over fuel-spike weeks; no row on empty input."""
    s = F.col("sales_growth_pct")
    return (spikes.filter(F.col("store_id").isNotNull() & s.isNotNull())
            .agg((F.avg(s) * 100).alias("mean_growth_pct"), F.count(F.lit(1)).alias("n"),
                 (F.avg((s > 0).cast("double")) * 100).alias("resilient_share_pct"))
            .filter(F.col("n") > 0))


def comeback_leaderboard(extremes: DataFrame, label: str = "Comeback King",
                         ranked_by: str = "absolute", n: int = 1) -> DataFrame:
    """Best comebacks or worst failures by the chosen measure."""
    measure = F.col("absolute_comeback_growth" if ranked_by == "absolute" else "pct_comeback_growth")
    order = measure.desc_nulls_last() if label == "Comeback King" else measure.asc_nulls_last()
    rows = extremes.filter((F.col("label") == label) & (F.col("ranked_by") == ranked_by)
                           & F.col("store_id").isNotNull())
    return top_k(rows, n, [order, "store_id", "comeback_start_date"])


def broad_spike_weeks(spikes: DataFrame, min_stores: int = 4) -> DataFrame:
    """Weeks that moved at least ``min_stores`` stores, and whether the source flagged them."""
    return (spikes.filter(F.col("stores_flagged") >= min_stores)
            .orderBy(F.col("stores_flagged").desc(), "partition_date")
            .select("partition_date", "stores_flagged", "avg_z_score", "max_z_score",
                    F.coalesce(F.col("source_flagged_holiday") == 1, F.lit(False)).alias("flagged")))


def resilience_bands(high_weeks: DataFrame, baseline: str = "trailing") -> DataFrame:
    """Chosen resilience index in percent, banded: at least 100, 80 up to 100, under 80."""
    idx = F.col("resilience_index_trailing" if baseline == "trailing" else "resilience_index_alltime")
    pct = F.col("index_pct")
    return (high_weeks.filter(F.col("store_id").isNotNull() & idx.isNotNull() & (idx != 0))
            .select("store_id", "partition_date", "unemployment_rate", (idx * 100).alias("index_pct"))
            .withColumn("band", F.when(pct >= 100, ">=100").when(pct < 80, "<80").otherwise("80-100")))


def fuel_points(spikes: DataFrame) -> DataFrame:
    return (spikes.filter(F.col("store_id").isNotNull())
            .select("store_id", "partition_date",
                    (F.col("fuel_growth_pct") * 100).alias("fuel_growth"),
                    (F.col("sales_growth_pct") * 100).alias("sales_growth"),
                    "economic_trend_type", "fuel_spike_bucket"))


def anomaly_points(tails: DataFrame, highlight: int | None = None) -> DataFrame:
    """Baseline against z with direction; one store may be marked, none is removed."""
    mark = (F.col("store_id") == F.lit(highlight)) if highlight is not None else F.lit(False)
    return (tails.filter(F.col("store_id").isNotNull())
            .select("store_id", "partition_date", F.col("rolling_52w_avg").alias("baseline"),
                    F.col("z_score").alias("z"), F.col("weekly_sales_amount_vnd").alias("sales"),
                    F.when(F.col("z_score") > 0, "up").otherwise("down").alias("direction"),
                    F.coalesce(mark, F.lit(False)).alias("highlighted")))


def quality_issues(log: DataFrame) -> DataFrame:
    """One label per logged row; a recovered date outranks the sales quality code."""
    return log.select("store_id", "partition_date",
                      F.when(F.col("is_date_recovered"), "DATE RECOVERED")
                      .otherwise(F.col("sales_quality_code")).alias("issue"),
                      "weekly_sales_amount_vnd")
