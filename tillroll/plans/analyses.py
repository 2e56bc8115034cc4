"""Further analyses of the panel: reporting gaps, date repair, holiday-flag
audit, concentration, period-to-date, size ranks and the region-week rollup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.numeric import safe_divide
from tillroll.operators.reduce import rank_descending


def cadence_gaps(staged_keyed: DataFrame) -> DataFrame:
    """Fridays inside each store's own reporting span on which it has no row.

    Each store's expected Fridays are generated from its span (bounded by
    the number of weeks), then matched against its rows with an anti join.
    """
    spans = staged_keyed.groupBy("store_id").agg(F.min("partition_date").alias("_lo"),
                                                 F.max("partition_date").alias("_hi"))
    first = D.friday_on_or_after("_lo")
    expected = (spans.filter(first <= F.col("_hi"))
                .select("store_id", F.explode(F.sequence(first, F.col("_hi"),
                                                         F.expr("INTERVAL 7 DAYS")))
                        .alias("missing_date")))
    have = staged_keyed.select("store_id", F.col("partition_date").alias("missing_date"))
    return expected.join(have, ["store_id", "missing_date"], "left_anti")


def date_repair_candidates(staged: DataFrame, gaps: DataFrame) -> DataFrame:
    """Propose the gap week for a store's single unparsed-date row, checked against neighbours.

    The row is corroborated when its CPI and unemployment each lie between
    the store's values a week before and a week after the proposed date.
    """
    one_gap = (gaps.groupBy("store_id").agg(F.count(F.lit(1)).alias("_g"),
                                            F.min("missing_date").alias("proposed_date"))
               .filter(F.col("_g") == 1))
    undated = staged.filter(F.col("store_id").isNotNull() & F.col("partition_date").isNull())
    one_row = (undated.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("_u"),
        F.min(F.struct("source_file", "line_no", "cpi", "unemployment_rate")).alias("_r"))
        .filter(F.col("_u") == 1))
    cand = one_gap.join(one_row, "store_id")
    keyed = staged.filter(F.col("store_id").isNotNull() & F.col("partition_date").isNotNull())
    before = keyed.select("store_id", F.col("partition_date").alias("_d_before"),
                          F.col("cpi").alias("_cpi_b"), F.col("unemployment_rate").alias("_u_b"))
    after = keyed.select("store_id", F.col("partition_date").alias("_d_after"),
                         F.col("cpi").alias("_cpi_a"), F.col("unemployment_rate").alias("_u_a"))
    cand = (cand.withColumns({"_d_before": F.date_sub("proposed_date", 7),
                              "_d_after": F.date_add("proposed_date", 7)})
            .join(before, ["store_id", "_d_before"], "left")
            .join(after, ["store_id", "_d_after"], "left"))

    def between(v, a, b):
        return F.when(v.isNotNull() & a.isNotNull() & b.isNotNull(),
                      v.between(F.least(a, b), F.greatest(a, b)))

    ok = (between(F.col("_r.cpi"), F.col("_cpi_b"), F.col("_cpi_a"))
          & between(F.col("_r.unemployment_rate"), F.col("_u_b"), F.col("_u_a")))
    return cand.select("store_id", "proposed_date", F.col("_r.source_file").alias("source_file"),
                       F.col("_r.line_no").alias("line_no"), ok.alias("corroborated"))


def holiday_flag_audit(trend: DataFrame, peak: float = 1.25) -> DataFrame:
    """Each week's sales over the mean week: unflagged peaks and flagged lows."""
    mean_week = trend.agg(F.avg("total_weekly_sales").alias("_mean"))
    up = F.col("uplift")
    return (trend.crossJoin(F.broadcast(mean_week))
            .withColumn("uplift", safe_divide("total_weekly_sales", "_mean"))
            .select("partition_date", "total_weekly_sales", "source_flagged_holiday",
                    "is_trading_peak_week", "uplift",
                    F.when((F.col("source_flagged_holiday") == 0) & (up >= peak), "unflagged peak")
                    .when((F.col("source_flagged_holiday") == 1) & (up < 1), "flagged low")
                    .otherwise("consistent").alias("verdict")))


def sales_concentration(top: DataFrame, kpis: DataFrame) -> DataFrame:
    """Share of valid network sales held by the top stores."""
    t = top.agg(F.count(F.lit(1)).alias("top_k"), F.sum("total_sales").alias("top_sales"))
    return (t.crossJoin(kpis.select("total_sales"))
            .select("top_k", "top_sales", "total_sales",
                    safe_divide("top_sales", "total_sales").alias("share")))


def period_to_date(fact: DataFrame, as_of: str | dt.date = "2025-10-17") -> DataFrame:
    """Month-to-date and year-to-date valid network sales as of a date."""
    a = F.lit(str(as_of)).cast("date")
    d = F.col("partition_date")
    rows = fact.filter(~F.col("is_invalid_sales") & d.isNotNull()
                       & d.between(F.trunc(a, "year"), a))
    in_month = d >= F.trunc(a, "month")
    return rows.agg(
        F.coalesce(F.sum(F.when(in_month, F.col("weekly_sales_amount_vnd"))), F.lit(0.0)).alias("mtd_sales"),
        F.count_distinct(F.when(in_month, d)).alias("mtd_weeks"),
        F.coalesce(F.sum("weekly_sales_amount_vnd"), F.lit(0.0)).alias("ytd_sales"),
        F.count_distinct(d).alias("ytd_weeks"),
    ).select(a.alias("as_of"), "mtd_sales", "mtd_weeks", "ytd_sales", "ytd_weeks")


def store_size_ranks(totals: DataFrame) -> DataFrame:
    """Every store ranked by total valid sales, largest first, gaps after ties.

    ``totals`` (one row per store) should be materialised (a stored table):
    ranking samples it and joins on the total, so it must not be recomputed
    with a different summation order in between.
    """
    return rank_descending(totals, "total_sales", "size_rank").select(
        "store_id", "total_sales", "size_rank")


def region_weekly_sales(scored: DataFrame, regions: DataFrame) -> DataFrame:
    """Valid keyed sales rolled up to region and week (stores without a region form NULL).

    The region comes from the store's version, where it is the store's
    seed region; the lookup has one row per store and joins on the fact's
    existing store partitioning (or is broadcast when small).
    """
    with_region = scored.filter(F.col("store_sk").isNotNull()).join(
        regions.select("store_id", "region_id"), "store_id", "left")
    return (with_region
            .groupBy("region_id", "partition_date").agg(
                F.sum("weekly_sales_amount_vnd").alias("total_sales"),
                F.count_distinct("store_id").alias("stores")))
