"""How stores and regions develop: reporting discipline, seasons, growth, sensitivity, outlook."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.numeric import safe_divide

YEAR = 364  # days; a whole number of weeks, so Fridays meet Fridays


def store_cadence_summary(staged: DataFrame) -> DataFrame:
    """One data-quality profile per store: span, weeks reported, missing, invalid and undated.

    Missing weeks are the Fridays of the store's span less those it reported, so one
    aggregate is enough.
    """
    date = F.col("partition_date")
    per_store = staged.filter(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.min(date).alias("first_week"), F.max(date).alias("last_week"),
        F.count_distinct(date).alias("weeks_reported"),
        F.count_distinct(F.when(F.dayofweek(date) == D.FRIDAY, date)).alias("_fridays"),
        F.count_distinct(F.when(F.col("is_invalid_sales"), date)).alias("invalid_weeks"),
        F.count_if(date.isNull()).alias("undated_rows"))
    span = F.floor((F.datediff("last_week", D.friday_on_or_after("first_week")) + 7) / 7)
    return per_store.select(
        "store_id", "first_week", "last_week", "weeks_reported",
        F.coalesce(span - F.col("_fridays"), F.lit(0)).cast("long").alias("gap_weeks"), "invalid_weeks", "undated_rows")


def weekly_trend_by_region(fact: DataFrame, regions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Valid sales per region and week, against the region's and the network's own mean.

    A peak that shows in ``network_uplift`` as well is no regional one.
    """
    weekly = (fact.filter(~F.col("is_invalid_sales"))
              .join(regions.select("store_id", "region_id"), "store_id", "left")
              .groupBy("region_id", "partition_date").agg(F.sum("weekly_sales_amount_vnd").alias("total_weekly_sales"))
              .join(calendar.select(F.col("date_id").alias("partition_date"), "is_trading_peak_week"), "partition_date"))
    # from here on there is one row per region and week
    network = weekly.groupBy("partition_date").agg(F.sum("total_weekly_sales").alias("_network"))
    mean = network.agg(F.avg("_network").alias("_network_mean"))
    return (weekly.join(network, "partition_date").join(F.broadcast(mean))
            .select("region_id", "partition_date", "total_weekly_sales",
                    F.col("is_trading_peak_week").cast("long").alias("is_trading_peak_week"),
                    safe_divide("total_weekly_sales", F.avg("total_weekly_sales").over(Window.partitionBy("region_id")))
                    .alias("region_uplift"),
                    safe_divide("_network", "_network_mean").alias("network_uplift")))


def seasonally_adjusted_sales(scored: DataFrame) -> DataFrame:
    """Sales without the store's own seasonal pattern, to tell a yearly dip from a decline.

    The trend is the mean of the year around a week, the pattern the mean ratio of
    sales to trend in the same ISO week of any year.
    """
    day, sales = F.unix_date("partition_date"), F.col("weekly_sales_amount_vnd")
    store = Window.partitionBy("store_id")
    whole_year = (day - F.min(day).over(store) >= 182) & (F.max(day).over(store) - day >= 181)
    pattern = Window.partitionBy("store_id", F.weekofyear("partition_date"))
    return (scored.withColumn("trend_sales", F.when(whole_year, F.avg(sales).over(store.orderBy(day).rangeBetween(-182, 181))))
            .withColumn("seasonal_index", F.avg(sales / F.col("trend_sales")).over(pattern))
            .select("store_id", "partition_date", "weekly_sales_amount_vnd", "trend_sales", "seasonal_index",
                    safe_divide(sales, "seasonal_index").alias("adjusted_sales")))


def fuel_elasticity(fuel: DataFrame, min_weeks: int = 3, enough_weeks: int = 30) -> DataFrame:
    """Least-squares slope of each store's sales growth on fuel-price growth, with its standard error."""
    x, y = F.col("fuel_growth_pct"), F.col("sales_growth_pct")
    per_store = fuel.filter(x.isNotNull()).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("store_weeks"), (F.min(x) < F.max(x)).alias("_varies"),
        F.regr_slope(y, x).alias("elasticity"), F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"))
    # an exact fit may leave a residual just below zero
    residuals = F.greatest(F.col("_syy") - F.col("elasticity") ** 2 * F.col("_sxx"), F.lit(0.0))
    return per_store.filter((F.col("store_weeks") >= min_weeks) & F.col("_varies")).select(
        "store_id", "elasticity", F.sqrt(residuals / (F.col("store_weeks") - 2) / F.col("_sxx")).alias("std_error"),
        "store_weeks", (F.col("store_weeks") >= enough_weeks).alias("has_enough_evidence"))


def year_before(first: str, last: str) -> tuple[str, str]:
    return tuple(str(dt.date.fromisoformat(day) - dt.timedelta(days=YEAR)) for day in (first, last))


def store_year_on_year(fact: DataFrame, versions: DataFrame, first: str, last: str) -> DataFrame:
    """Each store's sales in a period and in the same weeks a year earlier.

    Growth counts only weeks reported in both years, so that openings, closures and
    missing weeks don't pass for growth. In a period of more than a year a week can be
    both, current and a year before another.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    rows = fact.filter(~F.col("is_invalid_sales") & F.col("store_id").isNotNull())
    weeks = F.array(F.col("partition_date"), F.date_add("partition_date", YEAR))  # as itself, and a year before
    weeks = (rows.select("store_id", "weekly_sales_amount_vnd", F.posexplode(weeks).alias("_years", "_week"))
             .filter(F.col("_week").between(lo, hi)).groupBy("store_id", "_week")
             .agg(F.sum(F.when(F.col("_years") == 0, F.col("weekly_sales_amount_vnd"))).alias("_now"),
                  F.sum(F.when(F.col("_years") == 1, F.col("weekly_sales_amount_vnd"))).alias("_before")))
    paired = F.col("_now").isNotNull() & F.col("_before").isNotNull()
    per_store = weeks.groupBy("store_id").agg(
        F.coalesce(F.sum("_now"), F.lit(0.0)).alias("sales"), F.coalesce(F.sum("_before"), F.lit(0.0)).alias("prior_sales"),
        F.count_if(paired).alias("paired_weeks"),
        (F.try_divide(F.sum(F.when(paired, F.col("_now"))), F.sum(F.when(paired, F.col("_before")))) - 1).alias("paired_growth"))
    region = versions.filter("is_current").select("store_id", "region_id")
    return per_store.join(region, "store_id", "left").select(
        "store_id", "region_id", "sales", "prior_sales", "paired_weeks", "paired_growth")


def store_sales_forecast(scored: DataFrame, cutoff: str, weeks: int = 13, level_days: int = 182,
                         open_days: int = 28) -> DataFrame:
    """Sales expected of every open store for the weeks after ``cutoff``, beside what happened.

    A store's level is the median of its last ``level_days``, each week measured against
    the network's same week a year earlier; the network's next weeks of that year give
    the season. So a store without a year of its own is forecast too, and one odd
    week a year ago doesn't decide.
    """
    end = dt.date.fromisoformat(cutoff)
    date, sales = F.col("partition_date"), F.col("weekly_sales_amount_vnd")
    known = scored.filter(date <= F.lit(end))
    # one row per date of a year
    season = (known.filter(date > F.lit(end - dt.timedelta(days=YEAR + level_days)))
              .groupBy(F.date_add(date, YEAR).alias("partition_date")).agg(F.median(sales).alias("_season")))
    usual = season.agg(F.avg("_season").alias("_usual"))
    level = (known.filter(date > F.lit(end - dt.timedelta(days=level_days)))
             .join(F.broadcast(season), "partition_date", "left").join(F.broadcast(usual))
             .groupBy("store_id").agg(F.median(sales / F.coalesce("_season", "_usual")).alias("_level"), F.max(date).alias("_last"))
             .filter(F.col("_last") > F.lit(end - dt.timedelta(days=open_days))))
    first = D.friday_on_or_after(F.lit(end + dt.timedelta(days=1)))
    ahead = F.explode(F.sequence(first, F.date_add(first, 7 * (weeks - 1)), F.expr("INTERVAL 7 DAYS")))
    per_week = (scored.filter(date > F.lit(end - dt.timedelta(days=YEAR))).groupBy("store_id", "partition_date")
                .agg(F.sum(sales).alias("_sales")))
    actual = per_week.select("store_id", F.col("partition_date").alias("week_ending"), F.col("_sales").alias("actual_sales"))
    last_year = per_week.select("store_id", F.date_add("partition_date", YEAR).alias("week_ending"),
                                F.col("_sales").alias("last_year_sales"))
    return (level.select("store_id", "_level", ahead.alias("week_ending"))
            .join(F.broadcast(season.withColumnRenamed("partition_date", "week_ending")), "week_ending", "left")
            .join(F.broadcast(usual))
            .join(actual, ["store_id", "week_ending"], "left").join(last_year, ["store_id", "week_ending"], "left")
            .select("store_id", "week_ending", (F.col("_level") * F.coalesce("_season", "_usual")).alias("forecast_sales"),
                    "actual_sales", "last_year_sales"))
