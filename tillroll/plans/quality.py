"""The declared data-quality suite over the built tables.

Named checks return their violations. ``quality_report`` runs the whole
suite as one table of (table_name, check_name, violations, passed): the
column-level checks of a table are counted in a single aggregate pass over
it, and the key checks (grain, uniqueness, references) add one small
aggregate each, so the suite is a handful of scans rather than one job per
check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.functions.parsing import QUALITY_CODES
from tillroll.operators import checks as C
from tillroll.plans import marts

# The twelve region names of the store-to-region seed.
REGION_NAMES = ["Harbourside", "Northfield", "Eastvale", "Westbrook", "Southmoor", "Highlands",
                "Riverlands", "Lakeshore", "Midplains", "Coastline", "Redhill", "Stonebridge"]

STAGING_NOT_NULL = ["store_id", "partition_date", "is_date_recovered", "weekly_sales_amount_vnd",
                    "sales_quality_code", "is_invalid_sales", "is_holiday_week", "cpi",
                    "unemployment_rate"]


def _count_nulls(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: (column_name, violations), counted in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "violations")


def check_staging_not_null(staged: DataFrame) -> DataFrame:
    return (_count_nulls(staged, STAGING_NOT_NULL)
            .withColumn("passed", F.col("violations") == 0))


def check_store_week_grain(staged: DataFrame) -> DataFrame:
    return C.check_grain(staged, ["store_id", "partition_date"])


def check_friday_dates(staged: DataFrame) -> DataFrame:
    return (C.check_expression(staged, F.dayofweek("partition_date") == D.FRIDAY)
            .select("source_file", "line_no", "store_id", "partition_date",
                    D.weekday_name("partition_date").alias("weekday")))


def check_seed_references(staged: DataFrame, regions: DataFrame) -> DataFrame:
    return C.check_references(staged, "store_id", regions, "store_id")


def check_fact_references(fact: DataFrame, versions: DataFrame) -> DataFrame:
    return C.check_references(fact, "store_sk", versions, "store_sk")


def unknown_dates(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose date is no day of the calendar."""
    return (fact.filter(F.col("partition_date").isNotNull())
            .join(calendar, F.col("partition_date") == F.col("date_id"), "left_anti"))


def check_star_schema(fact: DataFrame, versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """The checks on the stored fact and dimension: violations and pass or fail, one row each."""
    counted = {
        "fact_grain": C.check_grain(fact, ["store_id", "partition_date"]),
        "fact_unique_sales_sk": C.check_unique(fact, "sales_sk"),
        "fact_date_in_calendar": unknown_dates(fact, calendar),
        "fact_quality_code": fact.filter(~F.col("sales_quality_code").isin(*QUALITY_CODES)),
        "dimension_region_name": versions.filter(~F.col("region_name").isin(*REGION_NAMES)),
    }
    rows = [bad.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
            for name, bad in counted.items()]
    return reduce(DataFrame.unionByName, rows).withColumn("passed", F.col("violations") == 0)


def check_version_keys(versions: DataFrame) -> DataFrame:
    dup = C.check_unique(versions, "store_sk").select(
        F.lit("unique_store_sk").alias("check_name"), "store_sk",
        F.lit(None).cast("date").alias("valid_from"), "n")
    bad = C.check_expression(versions, F.col("valid_from") < F.col("valid_to")).select(
        F.lit("valid_from_before_valid_to").alias("check_name"), "store_sk", "valid_from",
        F.lit(1).cast("long").alias("n"))
    return dup.unionByName(bad)


def accepted_value_rules(staged, regions, anomalies, fuel) -> list[tuple[str, DataFrame, str, list]]:
    return [
        ("stage_sales", staged, "sales_quality_code", QUALITY_CODES),
        ("store_regions", regions, "region_name", REGION_NAMES),
        ("sales_anomalies", anomalies, "anomaly_type", marts.ANOMALY_TYPES),
        ("fuel_response", fuel, "economic_trend_type", marts.TREND_TYPES),
        ("fuel_response", fuel, "fuel_spike_bucket", marts.FUEL_BUCKETS),
    ]


def check_accepted_values(staged, regions, anomalies, fuel) -> DataFrame:
    parts = [C.check_values(df, col, allowed).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
        F.col(col).cast("string").alias("value"), "n")
        for table, df, col, allowed in accepted_value_rules(staged, regions, anomalies, fuel)]
    return reduce(DataFrame.unionByName, parts)


def check_ranges(calendar: DataFrame, monthly: DataFrame) -> DataFrame:
    months = C.check_range(calendar, "month_num", 1, 12).select(
        F.lit("trading_calendar").alias("table_name"), "year_month",
        F.lit("month_num").alias("column_name"), F.col("month_num").cast("long").alias("value"))
    weeks = C.check_range(monthly, "weeks_in_month", 4, 5).select(
        F.lit("monthly_sales").alias("table_name"), "year_month",
        F.lit("weeks_in_month").alias("column_name"), F.col("weeks_in_month").cast("long").alias("value"))
    return months.unionByName(weeks)


# Not-null checks declared per built table.
NOT_NULL = {
    "store_regions": ["store_id", "region_id", "region_name"],
    "sales_fact": ["sales_sk", "store_sk", "store_id", "partition_date", "is_holiday_week",
                   "weekly_sales_amount_vnd", "is_invalid_sales", "sales_quality_code",
                   "is_date_recovered"],
    "store_versions": ["store_sk", "store_id", "cpi", "unemployment_rate", "valid_from",
                       "valid_to", "is_current", "region_id", "region_name"],
    "trading_calendar": ["date_id", "year_num", "month_num", "week_num", "iso_week_num",
                         "day_of_week_num", "year_month", "is_weekend", "is_holiday",
                         "is_pre_christmas_week", "is_trading_peak_week"],
    "monthly_sales": ["year_num", "month_num", "year_month", "total_monthly_sales",
                      "weeks_in_month", "active_stores", "avg_weekly_sales_in_month",
                      "is_partial_month"],
    "monthly_growth": ["store_id", "year_num", "month_num", "year_month", "total_monthly_sales",
                       "prev_month_sales", "weeks_in_month", "prev_weeks_in_month",
                       "sales_growth_abs", "sales_growth_pct", "is_comparable",
                       "avg_weekly_growth_pct"],
    "unemployment_resilience": ["store_id", "partition_date", "weekly_sales_amount_vnd",
                                "unemployment_rate", "baseline_sales_alltime",
                                "is_high_unemployment_period", "resilience_index_alltime"],
    "comeback_events": ["store_id", "comeback_start_date", "cumulative_sales_past_4_weeks",
                        "cumulative_sales_next_4_weeks", "absolute_comeback_growth",
                        "pct_comeback_growth"],
    "sales_anomalies": ["store_id", "partition_date", "is_holiday_week", "weekly_sales_amount_vnd",
                        "rolling_52w_avg", "rolling_52w_stddev", "baseline_weeks",
                        "has_full_52w_baseline", "anomaly_type", "requires_investigation",
                        "z_score"],
    "fuel_response": ["store_id", "partition_date", "weekly_sales_amount_vnd",
                      "sales_growth_pct", "fuel_spike_bucket", "economic_trend_type"],
}


def _row_rules(t: dict[str, DataFrame]) -> dict[str, dict[str, "F.Column"]]:
    """Row-level rules per table: check name -> condition that marks a violation."""
    rules: dict[str, dict] = {}
    for name, cols in {"stage_sales": STAGING_NOT_NULL, **NOT_NULL}.items():
        rules.setdefault(name, {}).update({f"not_null:{c}": F.col(c).isNull() for c in cols})
    for table, _df, col, allowed in accepted_value_rules(*(t[n] for n in (
            "stage_sales", "store_regions", "sales_anomalies", "fuel_response"))):
        rules[table][f"accepted_values:{col}"] = F.col(col).isNotNull() & ~F.col(col).isin(*allowed)
    for table, col, allowed in [("sales_fact", "sales_quality_code", QUALITY_CODES),
                                ("store_versions", "region_name", REGION_NAMES)]:
        rules[table][f"accepted_values:{col}"] = F.col(col).isNotNull() & ~F.col(col).isin(*allowed)
    rules["stage_sales"]["friday_dates"] = ~F.coalesce(
        F.dayofweek("partition_date") == D.FRIDAY, F.lit(True))
    rules["store_versions"]["valid_from_before_valid_to"] = ~F.coalesce(
        F.col("valid_from") < F.col("valid_to"), F.lit(True))
    rules["trading_calendar"]["range:month_num"] = ~F.col("month_num").between(1, 12)
    rules["monthly_sales"]["range:weeks_in_month"] = ~F.col("weeks_in_month").between(4, 5)
    return rules


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared check over the built tables: violations and pass/fail.

    ``tables`` maps names (stage_sales, store_regions, store_versions,
    trading_calendar, sales_fact, monthly_sales, monthly_growth,
    sales_anomalies, comeback_events, fuel_response, unemployment_resilience)
    to DataFrames. Row-level rules of a table are counted in one aggregate
    pass over it; each key rule (grain, uniqueness, reference) is one more
    small aggregate.
    """
    t = tables
    rows: list[DataFrame] = []
    for table, rules in _row_rules(t).items():
        names = list(rules)
        counts = t[table].agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"c{i}")
                                for i, n in enumerate(names)])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("violations"))
            for i, n in enumerate(names)])).alias("r"))
        rows.append(stacked.select(F.lit(table).alias("table_name"), "r.check_name", "r.violations"))

    def add(table: str, check: str, violations: DataFrame):
        rows.append(violations.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "violations"))

    add("stage_sales", "grain:store_id,partition_date", check_store_week_grain(t["stage_sales"]))
    add("stage_sales", "references:store_regions", check_seed_references(t["stage_sales"], t["store_regions"]))
    add("store_regions", "unique:store_id", C.check_unique(t["store_regions"], "store_id"))
    add("sales_fact", "references:store_versions", check_fact_references(t["sales_fact"], t["store_versions"]))
    add("sales_fact", "grain:store_id,partition_date", C.check_grain(t["sales_fact"], ["store_id", "partition_date"]))
    add("sales_fact", "unique:sales_sk", C.check_unique(t["sales_fact"], "sales_sk"))
    add("sales_fact", "references:trading_calendar", unknown_dates(t["sales_fact"], t["trading_calendar"]))
    add("store_versions", "unique:store_sk", C.check_unique(t["store_versions"], "store_sk"))
    add("store_versions", "grain:store_id,valid_from", C.check_grain(t["store_versions"], ["store_id", "valid_from"]))
    add("trading_calendar", "unique:date_id", C.check_unique(t["trading_calendar"], "date_id"))
    add("monthly_sales", "grain:year_num,month_num", C.check_grain(t["monthly_sales"], ["year_num", "month_num"]))
    add("monthly_growth", "grain:store_id,year_num,month_num",
        C.check_grain(t["monthly_growth"], ["store_id", "year_num", "month_num"]))
    report = reduce(DataFrame.unionByName, rows)
    return report.withColumn("passed", F.col("violations") == 0)
