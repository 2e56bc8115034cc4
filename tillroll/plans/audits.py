"""Audit analyses: recompute the headline findings from staging.

The dual-frame scores show how much the choice of rolling frame matters: the
inclusive frame puts the scored week inside its own baseline (damping every
spike), the exclusive frame does not. The remaining audits profile the feed,
test the comeback, fuel and unemployment findings and recompute the
headline KPIs. Reported figures are rounded half away from zero, last, and
every ranking sorts on unrounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.numeric import round_half_away
from tillroll.operators import series as S
from tillroll.operators.reduce import top_k
from tillroll.plans import marts


def source_audit(staged: DataFrame) -> DataFrame:
    """One-row profile of the staged feed."""
    return staged.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("partition_date").alias("weeks"),
        F.min("partition_date").alias("first_week"),
        F.max("partition_date").alias("last_week"),
        F.count_if(F.col("raw_weekly_sales_amount").isNull()).alias("null_sales"),
        F.count_if(F.col("raw_weekly_sales_amount") < 0).alias("negative_sales"),
        F.count_if(F.col("fuel_price_amount_vnd").isNull()).alias("null_fuel"),
        F.count_if(F.col("is_invalid_sales")).alias("invalid_flagged"))


def weekday_cadence(staged: DataFrame) -> DataFrame:
    """Rows per weekday name of the week-ending date (NULL dates form one row)."""
    return (staged.groupBy(D.weekday_name("partition_date").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n")))


def dual_frame_scores(valid_keyed: DataFrame, window: int = 52, min_history: int = 10) -> DataFrame:
    """z of each valid store-week under an inclusive and an exclusive trailing frame."""
    w = S.series_window()
    cur = S.trailing_stats("weekly_sales_amount_vnd", w, window, include_current=True)
    fix = S.trailing_stats("weekly_sales_amount_vnd", w, window)
    x = F.col("weekly_sales_amount_vnd")
    scored = valid_keyed.select(
        "store_id", "partition_date", x.alias("weekly_sales_amount"), "is_holiday_week",
        cur["avg"].alias("avg_cur"), cur["stddev"].alias("sd_cur"), cur["count"].alias("n_cur"),
        fix["avg"].alias("avg_fix"), fix["stddev"].alias("sd_fix"), fix["count"].alias("n_fix"))
    sales = F.col("weekly_sales_amount")
    return (scored.filter(F.col("n_cur") > min_history)
            .withColumns({"z_cur": S.zscore(sales, F.col("avg_cur"), F.col("sd_cur")),
                          "z_fix": S.zscore(sales, F.col("avg_fix"), F.col("sd_fix"))}))


def _mature(min_history: int = 10):
    return F.col("n_fix") > min_history


def frame_sensitivity(dual: DataFrame, k: float = 3.0) -> DataFrame:
    return dual.agg(
        F.count_if(F.col("z_cur") > k).alias("spikes_current_logic"),
        F.count_if((F.col("z_fix") > k) & _mature()).alias("spikes_corrected_logic"),
        F.count_if(F.col("z_cur") < -k).alias("drops_current_logic"),
        F.count_if((F.col("z_fix") < -k) & _mature()).alias("drops_corrected_logic"),
        F.max("z_cur").alias("max_z_current"),
        F.max("z_fix").alias("max_z_corrected"))


def dominant_weeks(dual: DataFrame, k: float = 3.0) -> DataFrame:
    return (dual.filter((F.col("z_fix") > k) & _mature())
            .groupBy("partition_date").agg(
                F.count(F.lit(1)).alias("stores_flagged"),
                round_half_away(F.avg("z_fix"), 2).alias("avg_z"),
                round_half_away(F.max("z_fix"), 2).alias("max_z"),
                F.bool_or("is_holiday_week").alias("flagged_holiday_week"))
            .orderBy(F.col("stores_flagged").desc(), "partition_date"))


def _score_report(df: DataFrame) -> DataFrame:
    return df.select("store_id", "partition_date",
                     round_half_away("z_fix", 2).alias("z_corrected"),
                     round_half_away("z_cur", 2).alias("z_as_shipped"),
                     round_half_away("weekly_sales_amount", 0).alias("sales"),
                     round_half_away("avg_fix", 0).alias("baseline_52w"))


def top_spikes(dual: DataFrame, k: int = 10) -> DataFrame:
    rows = dual.filter(_mature() & F.col("z_fix").isNotNull())
    return _score_report(top_k(rows, k, [F.col("z_fix").desc(), "store_id", "partition_date"]))


def negative_anomalies(dual: DataFrame, k: float = 3.0) -> DataFrame:
    rows = dual.filter(_mature() & ((F.col("z_fix") < -k) | (F.col("z_cur") < -k)))
    return _score_report(rows.orderBy(F.col("z_fix").asc_nulls_last(), "store_id",
                                      "partition_date"))


def baseline_maturity(dual: DataFrame, window: int = 52) -> DataFrame:
    return dual.agg(F.min(F.when(F.col("n_fix") >= window, F.col("partition_date")))
                    .alias("first_date_with_full_52w_baseline"))


def _comeback_report(events: DataFrame, order, pct_first: bool = False) -> DataFrame:
    abs_g = round_half_away("absolute_comeback_growth", 0).alias("abs_growth")
    pct_g = round_half_away(F.col("pct_comeback_growth") * 100, 1).alias("pct_growth")
    cols = [pct_g, abs_g] if pct_first else [abs_g, pct_g]
    return top_k(events, 5, [order, "store_id", "comeback_start_date"]).select(
        "store_id", "comeback_start_date", *cols)


def top_comebacks_absolute(events: DataFrame) -> DataFrame:
    return _comeback_report(events, F.col("absolute_comeback_growth").desc())


def top_comebacks_relative(events: DataFrame) -> DataFrame:
    return _comeback_report(events, F.col("pct_comeback_growth").desc_nulls_last(), pct_first=True)


def worst_comebacks(events: DataFrame) -> DataFrame:
    return _comeback_report(events, F.col("absolute_comeback_growth").asc())


def store_totals(staged: DataFrame) -> DataFrame:
    """Valid sales per store (one row per store)."""
    return (staged.filter(~F.col("is_invalid_sales") & F.col("store_id").isNotNull())
            .groupBy("store_id").agg(F.sum("weekly_sales_amount_vnd").alias("total_sales")))


def ranking_size_bias(totals: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """Mean size rank of the distinct stores leading each comeback ranking.

    Only the leaders' ranks are needed: each is 1 + the number of stores
    with a larger total. The leader list has at most 2k stores, so it is
    broadcast against the per-store totals and the comparison is counted. Pass
    stored ``totals``, so that a store is compared with one value of itself.
    """
    tie = ["store_id", "comeback_start_date"]
    leaders = (top_k(events, k, [F.col("absolute_comeback_growth").desc(), *tie])
               .select("store_id", F.lit("absolute").alias("ranking"))
               .unionByName(top_k(events, k, [F.col("pct_comeback_growth").desc_nulls_last(), *tie])
                            .select("store_id", F.lit("relative").alias("ranking")))
               .distinct())
    leader_totals = leaders.join(totals, "store_id").select(
        "ranking", "store_id", F.col("total_sales").alias("_own"))
    larger = (totals.select(F.col("total_sales").alias("_other"))
              .join(F.broadcast(leader_totals), F.col("_other") > F.col("_own"))
              .groupBy("ranking", "store_id").agg(F.count(F.lit(1)).alias("_larger")))
    ranked = (leader_totals.join(larger, ["ranking", "store_id"], "left")
              .withColumn("size_rank", F.coalesce(F.col("_larger"), F.lit(0)) + 1))
    return (ranked.groupBy("ranking")
            .agg(round_half_away(F.avg("size_rank"), 1).alias("avg_store_size_rank"))
            .orderBy("ranking"))


def _fuel_spikes(fuel: DataFrame, spike: float) -> DataFrame:
    return fuel.filter(F.col("fuel_growth_pct") > spike)


def fuel_evidence(fuel: DataFrame) -> DataFrame:
    g = F.col("fuel_growth_pct")
    return fuel.agg(
        F.count(F.lit(1)).alias("store_weeks_total"),
        F.count_if(g > 0.05).alias("spike_gt_5pct"),
        F.count_distinct(F.when(g > 0.05, F.col("store_id"))).alias("stores_gt_5pct"),
        F.count_distinct(F.when(g > 0.05, F.col("partition_date"))).alias("weeks_gt_5pct"),
        F.count_if(g > 0.10).alias("spike_gt_10pct"),
        F.count_distinct(F.when(g > 0.10, F.col("store_id"))).alias("stores_gt_10pct"),
        F.count_distinct(F.when(g > 0.10, F.col("partition_date"))).alias("weeks_gt_10pct"))


def fuel_scorecard(fuel: DataFrame, spike: float = 0.05) -> DataFrame:
    s = F.col("sales_growth_pct")
    return _fuel_spikes(fuel, spike).agg(
        round_half_away(F.avg(s) * 100, 4).alias("mean_sales_growth_pct"),
        F.count(F.lit(1)).alias("n_store_weeks"),
        round_half_away(F.avg(F.when(s.isNotNull(), (s > 0).cast("double"))) * 100, 1)
        .alias("pct_resilient"))


def severe_fuel_weeks(fuel: DataFrame, severe: float = 0.10) -> DataFrame:
    return (_fuel_spikes(fuel, severe)
            .orderBy(F.col("fuel_growth_pct").desc(), "store_id", "partition_date")
            .select("partition_date", "store_id",
                    round_half_away(F.col("fuel_growth_pct") * 100, 1).alias("fuel_growth"),
                    round_half_away(F.col("sales_growth_pct") * 100, 1).alias("sales_growth")))


def fuel_resilient_stores(fuel: DataFrame, min_weeks: int = 8, spike: float = 0.05) -> DataFrame:
    s = F.col("sales_growth_pct")
    per = (_fuel_spikes(fuel, spike).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("spike_weeks"),
        F.count_if(s > 0).alias("positive_weeks"),
        (F.avg(s) * 100).alias("_all"),
        (F.avg(F.when(s > 0, s)) * 100).alias("_pos"))
        .filter(F.col("spike_weeks") >= min_weeks))
    return (per.orderBy(F.col("_all").desc(), "store_id")
            .select("store_id", "spike_weeks", "positive_weeks",
                    round_half_away("_all", 2).alias("mean_growth_all_weeks"),
                    round_half_away("_pos", 2).alias("mean_growth_positive_only")))


def _high_weeks(resilience: DataFrame) -> DataFrame:
    return resilience.filter(F.col("is_high_unemployment_period"))


def resilience_leaders(resilience: DataFrame, min_weeks: int = 10, k: int = 6) -> DataFrame:
    per = (_high_weeks(resilience).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("high_u_weeks"),
        F.avg("resilience_index_alltime").alias("_all"),
        F.avg("resilience_index_trailing").alias("_trail"))
        .filter(F.col("high_u_weeks") >= min_weeks))
    return top_k(per, k, [F.col("_all").desc_nulls_last(), "store_id"]).select(
        "store_id", "high_u_weeks",
        round_half_away(F.col("_all") * 100, 1).alias("resilience_alltime_baseline"),
        round_half_away(F.col("_trail") * 100, 1).alias("resilience_trailing_52w"))


def store_resilience(scored: DataFrame, store: int | None = None) -> DataFrame:
    """Figures for one store's high-unemployment weeks; one row even when there are none.

    Only that store's valid weeks are scored. Without a store, the least store_id is used (a
    one-row aggregate, joined by broadcast).
    """
    if store is None:
        chosen = scored.agg(F.min("store_id").alias("_store"))
    else:
        chosen = scored.sparkSession.range(1).select(F.lit(store).cast("long").alias("_store"))
    weeks = scored.join(F.broadcast(chosen), F.col("store_id") == F.col("_store"), "left_semi")
    return _high_weeks(marts.unemployment_resilience(weeks)).agg(
        F.count(F.lit(1)).alias("high_u_weeks"),
        round_half_away(F.avg("resilience_index_alltime") * 100, 1).alias("idx_alltime"),
        round_half_away(F.avg("resilience_index_trailing") * 100, 1).alias("idx_trailing"))


def _valid_staged(staged: DataFrame) -> DataFrame:
    return staged.filter(~F.col("is_invalid_sales"))


def headline_kpis(staged: DataFrame) -> DataFrame:
    return _valid_staged(staged).agg(
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("partition_date").alias("weeks"),
        round_half_away(F.sum("weekly_sales_amount_vnd") / 1e9, 2).alias("total_sales_bn"),
        round_half_away(F.avg("weekly_sales_amount_vnd"), 0).alias("avg_weekly_sales_per_store"))


def yearly_sales(staged: DataFrame) -> DataFrame:
    return (_valid_staged(staged)
            .groupBy(F.year("partition_date").cast("long").alias("yr")).agg(
                F.count_distinct("partition_date").alias("weeks"),
                round_half_away(F.sum("weekly_sales_amount_vnd") / 1e6, 1).alias("total_mn"),
                round_half_away(F.avg("weekly_sales_amount_vnd"), 0).alias("avg_per_store_week")))


def season_totals(staged: DataFrame, start_mmdd: int = 201, end_mmdd: int = 1022) -> DataFrame:
    return (_valid_staged(staged).filter(D.in_season("partition_date", start_mmdd, end_mmdd))
            .groupBy(F.year("partition_date").cast("long").alias("yr")).agg(
                F.count_distinct("partition_date").alias("weeks"),
                round_half_away(F.sum("weekly_sales_amount_vnd") / 1e6, 1).alias("total_mn")))


def holiday_uplift(staged: DataFrame) -> DataFrame:
    return (_valid_staged(staged).groupBy("is_holiday_week").agg(
        F.count(F.lit(1)).alias("store_weeks"),
        round_half_away(F.avg("weekly_sales_amount_vnd"), 0).alias("avg_sales")))


def excluded_weeks(staged: DataFrame) -> DataFrame:
    return (staged.filter(F.col("is_invalid_sales")).groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("excluded_weeks")))
