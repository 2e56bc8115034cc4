"""The ten reporting extracts published for the dashboard.

Each is a DataFrame; ``tillroll.sources.extracts`` writes them as CSV on the
executors, so nothing is collected. Top-k lists are ``orderBy().limit()``,
which plans as a per-task top-k merged once; ties always fall back to store
and date so the lists are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.numeric import flag01, round_half_away
from tillroll.operators.reduce import top_k
from tillroll.plans.marts import SPIKE
from tillroll.plans.warehouse import CALENDAR_END, CALENDAR_START


def high_unemployment_weeks(resilience: DataFrame) -> DataFrame:
    return (resilience.filter(F.col("is_high_unemployment_period"))
            .select("store_id", "partition_date", "unemployment_rate", "resilience_index_alltime",
                    "resilience_index_trailing", "is_high_unemployment_period"))


EXTREME_COLUMNS = ["store_id", "comeback_start_date", "absolute_comeback_growth",
                   "pct_comeback_growth", "label", "ranked_by"]


def comeback_extremes(events: DataFrame, k: int = 10) -> DataFrame:
    """Top and bottom k events by absolute and by relative growth, labelled."""
    base = events.select("store_id", "comeback_start_date", "absolute_comeback_growth",
                         "pct_comeback_growth")
    tie = [F.col("store_id").asc(), F.col("comeback_start_date").asc()]
    lists = []
    for measure, ranked_by in (("absolute_comeback_growth", "absolute"),
                               ("pct_comeback_growth", "relative")):
        for label, order in (("Comeback King", F.col(measure).desc_nulls_last()),
                             ("Fail King", F.col(measure).asc_nulls_last())):
            lists.append(top_k(base, k, [order, *tie])
                         .withColumns({"label": F.lit(label), "ranked_by": F.lit(ranked_by)}))
    out = lists[0]
    for more in lists[1:]:
        out = out.unionByName(more)
    return out.select(*EXTREME_COLUMNS)


TAIL_COLUMNS = ["store_id", "partition_date", "weekly_sales_amount_vnd", "rolling_52w_avg",
                "z_score", "anomaly_type", "requires_investigation", "is_holiday_week",
                "baseline_weeks", "has_full_52w_baseline"]


def anomaly_tails(anomalies: DataFrame, k: float = 3.0) -> DataFrame:
    """Store-weeks with |z| > k, highest z first."""
    return (anomalies.filter(F.abs("z_score") > k)
            .orderBy(F.col("z_score").desc(), "store_id", "partition_date")
            .select(*TAIL_COLUMNS))


def spike_weeks(anomalies: DataFrame) -> DataFrame:
    """Per date, over spikes: store count, mean and max z, holiday 0/1; broadest first."""
    return (anomalies.filter(F.col("anomaly_type") == SPIKE)
            .groupBy("partition_date").agg(
                F.count(F.lit(1)).alias("stores_flagged"),
                round_half_away(F.avg("z_score"), 2).alias("avg_z_score"),
                round_half_away(F.max("z_score"), 2).alias("max_z_score"),
                F.max(flag01("is_holiday_week")).alias("source_flagged_holiday"))
            .orderBy(F.col("stores_flagged").desc(), "partition_date"))


def fuel_spike_weeks(fuel: DataFrame, spike: float = 0.05) -> DataFrame:
    """Every row whose fuel price rose more than the threshold, whatever sales did."""
    return (fuel.filter(F.col("fuel_growth_pct") > spike)
            .select("store_id", "partition_date", "sales_growth_pct", "fuel_growth_pct",
                    "economic_trend_type", "fuel_spike_bucket"))


def _valid(fact: DataFrame) -> DataFrame:
    return fact.filter(~F.col("is_invalid_sales"))


def network_kpis(fact: DataFrame) -> DataFrame:
    """One-row summary of valid sales, keyless rows included."""
    return _valid(fact).agg(
        F.sum("weekly_sales_amount_vnd").alias("total_sales"),
        F.count_distinct("store_id").alias("unique_stores"),
        F.count_distinct("partition_date").alias("total_weeks"),
        F.avg("weekly_sales_amount_vnd").alias("avg_weekly_sales_per_store"),
        F.min("partition_date").alias("first_week"),
        F.max("partition_date").alias("last_week"))


def like_for_like(fact: DataFrame, start_mmdd: int = 201, end_mmdd: int = 1022) -> DataFrame:
    """Per year, valid sales inside the same month-day window of every year."""
    return (_valid(fact).filter(D.in_season("partition_date", start_mmdd, end_mmdd))
            .groupBy(F.year("partition_date").cast("long").alias("year_num")).agg(
                F.count_distinct("partition_date").alias("weeks_in_window"),
                F.sum("weekly_sales_amount_vnd").alias("total_sales"),
                F.avg("weekly_sales_amount_vnd").alias("avg_sales_per_store_week")))


def weekly_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Valid network sales per date with the holiday flag and the calendar's peak flag.

    Sales are reduced to one row per date before meeting the calendar, so
    the join is between two tables bounded by the number of days.
    """
    per_date = (_valid(fact)
                .filter(F.col("partition_date").between(F.lit(CALENDAR_START).cast("date"),
                                                        F.lit(CALENDAR_END).cast("date")))
                .groupBy("partition_date").agg(
                    F.sum("weekly_sales_amount_vnd").alias("total_weekly_sales"),
                    F.max(flag01("is_holiday_week")).alias("source_flagged_holiday")))
    cal = calendar.select(F.col("date_id").alias("partition_date"),
                          flag01("is_trading_peak_week").alias("is_trading_peak_week"))
    return per_date.join(cal, "partition_date").select(
        "partition_date", "total_weekly_sales", "source_flagged_holiday", "is_trading_peak_week")


def top_stores(fact: DataFrame, regions: DataFrame, k: int = 10) -> DataFrame:
    """The k largest stores by valid sales, with region.

    Totals are reduced to one row per store and cut to k before the region
    lookup, so the join touches k rows. Region is static per store, so the
    lookup equals reading it from the store's versions.
    """
    totals = (_valid(fact).filter(F.col("store_sk").isNotNull())
              .groupBy("store_id").agg(F.sum("weekly_sales_amount_vnd").alias("total_sales")))
    top = top_k(totals, k, [F.col("total_sales").desc(), F.col("store_id").asc()])
    return (top.join(regions.select("store_id", "region_name"), "store_id", "left")
            .orderBy(F.col("total_sales").desc(), "store_id")
            .select("store_id", "region_name", "total_sales"))


def quality_log(fact: DataFrame) -> DataFrame:
    """Fact rows excluded as invalid or with a recovered date, NULL dates first."""
    return (fact.filter(F.col("is_invalid_sales") | F.col("is_date_recovered"))
            .orderBy(F.col("partition_date").asc_nulls_first(), F.col("store_id").asc_nulls_first(),
                     "sales_quality_code")
            .select("store_id", "partition_date", "sales_quality_code", "is_date_recovered",
                    "weekly_sales_amount_vnd"))
