"""The five analytical marts and the monthly rollup.

Each mart takes the fact rows it scores (already carrying the attributes of
their store version) and returns one DataFrame. Per-store windows all
partition by ``store_id`` and share one exchange; network-level figures are
reduced to one row per month or bucket before they are joined back, and only
such bounded tables are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.numeric import growth, safe_divide
from tillroll.operators import series as S
from tillroll.plans.warehouse import CALENDAR_END, CALENDAR_START

# Anomaly labels, fuel response labels and fuel growth buckets.
SPIKE = "Positive Anomaly (Spike)"
DROP = "Negative Anomaly (Drop)"
NORMAL = "Normal"
ANOMALY_TYPES = [SPIKE, DROP, NORMAL]
RESILIENT = "Counter-Cyclical (Resilient)"
VULNERABLE = "Pro-Cyclical (Vulnerable)"
NEUTRAL = "Normal / Neutral"
TREND_TYPES = [RESILIENT, VULNERABLE, NEUTRAL]
FUEL_BUCKETS = [">10%", "5-10%", "<=5%"]
ANOMALY_COLUMNS = ["store_id", "partition_date", "is_holiday_week", "weekly_sales_amount_vnd",
                   "rolling_52w_avg", "rolling_52w_stddev", "baseline_weeks", "has_full_52w_baseline",
                   "z_score", "anomaly_type", "requires_investigation"]


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Network rollup of valid sales per calendar month, marking partly covered months.

    A month is partial when the feed starts after its first day or ends
    before its last day. Feed bounds come from the month rows (one per
    month), so the fact is read once.
    """
    rows = fact.filter(~F.col("is_invalid_sales") & F.col("partition_date").isNotNull())
    monthly = rows.groupBy(D.month_start("partition_date").alias("_m")).agg(
        F.sum("weekly_sales_amount_vnd").alias("total_monthly_sales"),
        F.count_distinct("partition_date").alias("weeks_in_month"),
        F.count_distinct("store_id").alias("active_stores"),
        F.min("partition_date").alias("_first"), F.max("partition_date").alias("_last"))
    # feed bounds from the month rows themselves (one row per month, so a
    # window over all of them is small), not a second pass over the fact
    every_month = Window.partitionBy()
    monthly = monthly.withColumns({"_start": F.min("_first").over(every_month),
                                   "_end": F.max("_last").over(every_month)})
    m = F.col("_m")
    partial = (((m == D.month_start("_start")) & (F.col("_start") > m))
               | (F.last_day(m) > F.col("_end")))
    return (monthly
            .select(F.year(m).cast("long").alias("year_num"),
                    F.month(m).cast("long").alias("month_num"),
                    F.date_format(m, "yyyy-MM").alias("year_month"),
                    "total_monthly_sales", "weeks_in_month", "active_stores",
                    (F.col("total_monthly_sales") / F.col("weeks_in_month"))
                    .alias("avg_weekly_sales_in_month"),
                    partial.alias("is_partial_month")))


def monthly_growth(fact: DataFrame, monthly: DataFrame, calendar_start: str = CALENDAR_START,
                   calendar_end: str = CALENDAR_END) -> DataFrame:
    """Store month-over-month growth against the store's previous observed month.

    Only dates inside the trading calendar count; the calendar is a daily
    spine, so that is a range filter the scan can push down. A NULL store is
    one series of its own.
    """
    return with_comparability(growth_rows(fact, calendar_start, calendar_end), monthly)


def growth_rows(fact: DataFrame, calendar_start: str = CALENDAR_START,
                calendar_end: str = CALENDAR_END) -> DataFrame:
    """The part of ``monthly_growth`` that depends on a store's own rows only."""
    rows = fact.filter(~F.col("is_invalid_sales")
                       & F.col("partition_date").between(F.lit(calendar_start).cast("date"),
                                                         F.lit(calendar_end).cast("date")))
    sm = rows.groupBy("store_id", F.year("partition_date").cast("long").alias("year_num"),
                      F.month("partition_date").cast("long").alias("month_num")).agg(
        F.sum("weekly_sales_amount_vnd").alias("total_monthly_sales"),
        F.count_distinct("partition_date").alias("weeks_in_month"))
    w = S.series_window("store_id", ["year_num", "month_num"])
    return (sm.withColumns({
        "prev_month_sales": F.lag("total_monthly_sales").over(w),
        "prev_weeks_in_month": F.lag("weeks_in_month").over(w),
        "_prev_year": F.lag("year_num").over(w),
        "_prev_month": F.lag("month_num").over(w),
    }).filter(F.col("_prev_year").isNotNull()))


def with_comparability(with_prev: DataFrame, monthly: DataFrame) -> DataFrame:
    """Growth figures of ``growth_rows``; ``monthly`` (one row per month) tells which months are whole."""
    flags = F.broadcast(monthly.select("year_num", "month_num",
                                       F.col("is_partial_month").alias("_partial")))
    prev_flags = flags.select(F.col("year_num").alias("_prev_year"),
                              F.col("month_num").alias("_prev_month"),
                              F.col("_partial").alias("_prev_partial"))
    joined = (with_prev.join(flags, ["year_num", "month_num"], "left")
              .join(prev_flags, ["_prev_year", "_prev_month"], "left"))
    avg_now = F.col("total_monthly_sales") / F.col("weeks_in_month")
    avg_prev = safe_divide("prev_month_sales", "prev_weeks_in_month")
    return joined.select(
        "store_id", "year_num", "month_num",
        F.format_string("%04d-%02d", "year_num", "month_num").alias("year_month"),
        "total_monthly_sales", "prev_month_sales", "weeks_in_month", "prev_weeks_in_month",
        (F.col("total_monthly_sales") - F.col("prev_month_sales")).alias("sales_growth_abs"),
        growth("total_monthly_sales", "prev_month_sales").alias("sales_growth_pct"),
        ((F.col("weeks_in_month") == F.col("prev_weeks_in_month"))
         & ~F.coalesce(F.col("_partial"), F.lit(True))
         & ~F.coalesce(F.col("_prev_partial"), F.lit(True))).alias("is_comparable"),
        growth(avg_now, avg_prev).alias("avg_weekly_growth_pct"))


def sales_anomalies(scored: DataFrame, window: int = 52, min_history: int = 10,
                    k: float = 3.0, holiday_col: str = "is_holiday_week") -> DataFrame:
    """Rolling z-score of each valid store-week against up to 52 earlier rows.

    Rows need more than ``min_history`` earlier rows. A zero deviation gives
    a NULL z, the label Normal and a NULL triage flag. Every drop needs
    investigation, and so does a spike outside a source-flagged holiday.
    """
    return label_anomalies(rolling_scores(scored, window, min_history), k, holiday_col).select(*ANOMALY_COLUMNS)


def rolling_scores(scored: DataFrame, window: int = 52, min_history: int = 10) -> DataFrame:
    """Rows with enough history, with their rolling baseline and z-score; other columns stay."""
    st = S.trailing_stats("weekly_sales_amount_vnd", S.series_window(), window)
    return (scored.withColumns({"rolling_52w_avg": st["avg"], "rolling_52w_stddev": st["stddev"],
                               "baseline_weeks": st["count"]})
           .filter(F.col("baseline_weeks") > min_history)
           .withColumn("z_score", S.zscore(F.col("weekly_sales_amount_vnd"),
                                           F.col("rolling_52w_avg"), F.col("rolling_52w_stddev")))
            .withColumn("has_full_52w_baseline", F.col("baseline_weeks") == window))


def label_anomalies(rows: DataFrame, k: float = 3.0, holiday_col: str = "is_holiday_week") -> DataFrame:
    """Label scored rows and tell which need investigation."""
    z = F.col("z_score")
    return rows.withColumns({
        "is_holiday_week": F.col(holiday_col),
        "anomaly_type": F.when(z > k, SPIKE).when(z < -k, DROP).otherwise(NORMAL),
        "requires_investigation": F.when(z.isNotNull(), (z < -k) | ((z > k) & ~F.col(holiday_col)))})


def comeback_events(scored: DataFrame, horizon: int = 4,
                    require_full_base: bool = False) -> DataFrame:
    """What followed each valid week whose sales did not rise.

    The base sums the event row and up to three before it; the outcome sums
    the next four rows, all of which must exist. With ``require_full_base``
    the base must also hold four rows (the default keeps short bases, so a
    dip in a store's second week compares four weeks with two).
    """
    w = S.series_window()
    nxt_sum, nxt_n = S.forward_sum("weekly_sales_amount_vnd", w, horizon)
    past = S.backward_sum("weekly_sales_amount_vnd", w, horizon)
    past_n = F.count("weekly_sales_amount_vnd").over(w.rowsBetween(-(horizon - 1), 0))
    ev = (scored.withColumns({
        "_prev": F.lag("weekly_sales_amount_vnd").over(w),
        "cumulative_sales_past_4_weeks": past, "_past_n": past_n,
        "cumulative_sales_next_4_weeks": nxt_sum, "_next_n": nxt_n})
        .filter((F.col("weekly_sales_amount_vnd") <= F.col("_prev"))
                & (F.col("_next_n") == horizon)))
    if require_full_base:
        ev = ev.filter(F.col("_past_n") == horizon)
    diff = F.col("cumulative_sales_next_4_weeks") - F.col("cumulative_sales_past_4_weeks")
    return ev.select(
        "store_id", F.col("partition_date").alias("comeback_start_date"),
        "cumulative_sales_past_4_weeks", "cumulative_sales_next_4_weeks",
        diff.alias("absolute_comeback_growth"),
        safe_divide(diff, F.col("cumulative_sales_past_4_weeks")).alias("pct_comeback_growth"))


def fuel_bucket(g) -> "F.Column":
    return F.when(g > 0.10, ">10%").when(g > 0.05, "5-10%").otherwise("<=5%")


def fuel_response(scored: DataFrame, spike: float = 0.05) -> DataFrame:
    """Week-over-week sales growth against fuel-price growth, classed and bucketed.

    Rows need a previous row with positive sales and fuel price. A row with
    no fuel price stays (neutral, lowest bucket); the row after it drops out.
    """
    return with_bucket_rows(fuel_rows(scored, spike))


def fuel_rows(scored: DataFrame, spike: float = 0.05) -> DataFrame:
    """The part of ``fuel_response`` that depends on a store's own rows only."""
    w = S.series_window()
    staged = scored.withColumns({
        "_prev_sales": F.lag("weekly_sales_amount_vnd").over(w),
        "_prev_fuel": F.lag("fuel_price_amount_vnd").over(w)})
    rows = (staged.filter((F.col("_prev_sales") > 0) & (F.col("_prev_fuel") > 0))
            .withColumns({
                "sales_growth_pct": growth("weekly_sales_amount_vnd", "_prev_sales"),
                "fuel_growth_pct": growth("fuel_price_amount_vnd", "_prev_fuel")}))
    g = F.col("fuel_growth_pct")
    rows = rows.withColumns({
        "fuel_spike_bucket": fuel_bucket(g),
        "economic_trend_type": F.when((g > spike) & (F.col("sales_growth_pct") > 0), RESILIENT)
        .when(g > spike, VULNERABLE).otherwise(NEUTRAL)})
    cols = ["store_id", "partition_date", "weekly_sales_amount_vnd", "fuel_price_amount_vnd",
            "sales_growth_pct", "fuel_growth_pct", "fuel_spike_bucket", "economic_trend_type"]
    return rows.select(*cols)


def with_bucket_rows(rows: DataFrame) -> DataFrame:
    """Add the size of each row's fuel bucket: a three-row aggregate joined back by broadcast."""
    sizes = rows.groupBy("fuel_spike_bucket").agg(F.count(F.lit(1)).alias("bucket_rows"))
    return rows.join(F.broadcast(sizes), "fuel_spike_bucket", "left").select(*rows.columns, "bucket_rows")


def unemployment_resilience(scored: DataFrame, window: int = 52, k: float = 1.0) -> DataFrame:
    """Sales against all-period and trailing baselines, flagging high-unemployment weeks.

    Unemployment is high when strictly above the store's own mean plus k
    sample deviations; an unknown comparison counts as not high.
    """
    w = S.series_window()
    ust = S.entity_stats("unemployment_rate")
    sst = S.entity_stats("weekly_sales_amount_vnd")
    trail = S.trailing_stats("weekly_sales_amount_vnd", w, window)["avg"]
    out = scored.withColumns({
        "_u_mean": ust["avg"], "_u_sd": ust["stddev"],
        "baseline_sales_alltime": sst["avg"], "baseline_sales_trailing_52w": trail})
    high = F.coalesce(F.col("unemployment_rate") > F.col("_u_mean") + k * F.col("_u_sd"),
                      F.lit(False))
    return out.select(
        "store_id", "partition_date", "weekly_sales_amount_vnd", "unemployment_rate",
        "baseline_sales_alltime", "baseline_sales_trailing_52w",
        high.alias("is_high_unemployment_period"),
        safe_divide("weekly_sales_amount_vnd", "baseline_sales_alltime").alias("resilience_index_alltime"),
        safe_divide("weekly_sales_amount_vnd", "baseline_sales_trailing_52w")
        .alias("resilience_index_trailing"))
