"""Hand-computed cases for staging, the dimension, calendar and marts."""

from __future__ import annotations

import datetime as dt

import pytest
from feed import feed, fridays, line, panel, series
from pyspark.sql import functions as F

from tillroll.operators.joins import point_in_time_join
from tillroll.plans import marts, quality, staging, warehouse

D = dt.date


def by(rows, key):
    return {getattr(r, key): r for r in rows}


# --- staging -------------------------------------------------------------------
def test_sales_codes_and_reported_amounts(spark):
    texts = ["10.5", None, "abc", "-3", "0", "NaN", "1,234.50", " 7 "]
    rows = [line(store=str(i + 1), sales=t, line_no=i + 1) for i, t in enumerate(texts)]
    got = sorted(staging.stage_sales(feed(spark, rows)).collect(), key=lambda r: r.line_no)
    assert [r.sales_quality_code for r in got] == [
        "VALID", "MISSING", "MISSING", "NEGATIVE", "ZERO", "MISSING", "MISSING", "VALID"]
    assert [r.weekly_sales_amount_vnd for r in got] == [10.5, 0.0, 0.0, -3.0, 0.0, 0.0, 0.0, 7.0]
    assert [r.is_invalid_sales for r in got] == [False, True, True, True, True, True, True, False]
    assert got[1].raw_weekly_sales_amount is None


def test_dates_are_parsed_repaired_and_flagged(spark):
    texts = ["01/02/2019", "1/2/2019", "14/13/2019", "31/02/2019", "2019-06-14", None, " 8/2/2019 "]
    rows = [line(store=str(i + 1), date=t, line_no=i + 1) for i, t in enumerate(texts)]
    got = sorted(staging.stage_sales(feed(spark, rows)).collect(), key=lambda r: r.line_no)
    assert [r.partition_date for r in got] == [
        D(2019, 2, 1), D(2019, 2, 1), D(2019, 6, 14), None, None, None, D(2019, 2, 8)]
    assert [r.is_date_recovered for r in got] == [False, False, True, True, True, True, False]


def test_holiday_flag_is_lenient(spark):
    texts = ["1", "2", "TRUE", "0", "yes", None, "false", "-1", "True"]
    rows = [line(store=str(i + 1), holiday=t, line_no=i + 1) for i, t in enumerate(texts)]
    got = sorted(staging.stage_sales(feed(spark, rows)).collect(), key=lambda r: r.line_no)
    assert [r.is_holiday_week for r in got] == [True, True, True, False, False, False, False, True, True]


def test_store_number_must_be_whole(spark):
    # made-up store texts: padded, zero fraction, fraction, a free-text note, missing, signed
    texts = ["  12 ", "12.0", "12.5", "12 - resent after outage", None, "-4", "13.00"]
    weeks = fridays("2019-02-01", len(texts))
    rows = [line(store=t, date=weeks[i], line_no=i + 1) for i, t in enumerate(texts)]
    got = sorted(staging.stage_sales(feed(spark, rows)).collect(), key=lambda r: r.line_no)
    assert [r.store_id for r in got] == [12, 12, None, None, None, -4, 13]


def test_later_delivery_supersedes_and_copies_count_once(spark):
    rows = [
        line(store="1", sales="100", source_file="a.csv", line_no=1, batch_id=1),
        line(store="1", sales="150", source_file="b.csv", line_no=1, batch_id=2),  # restated
        line(store="2", sales="200", source_file="a.csv", line_no=2, batch_id=1),
        line(store="2", sales="200", source_file="a.csv", line_no=2, batch_id=1),  # reloaded copy
        line(store=None, sales="5", source_file="a.csv", line_no=3, batch_id=1),  # unkeyable
        line(store=None, sales="5", source_file="a.csv", line_no=4, batch_id=1),
        line(store="3", date="14/13/2019", source_file="c.csv", line_no=1, batch_id=1),
        line(store="3", date="14/06/2019", source_file="d.csv", line_no=1, batch_id=3),
    ]
    got = staging.stage_sales(feed(spark, rows)).collect()
    keys = sorted((r.source_file, r.line_no) for r in got)
    assert keys == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1), ("d.csv", 1)]
    assert by(got, "source_file")["b.csv"].weekly_sales_amount_vnd == 150.0


def test_equal_batch_and_line_in_two_files_both_stay(spark):
    rows = [line(store="1", source_file="a.csv", line_no=1, batch_id=1),
            line(store="1", source_file="b.csv", line_no=1, batch_id=1)]
    got = staging.stage_sales(feed(spark, rows))
    assert got.count() == 2
    assert quality.check_store_week_grain(got).collect()[0].n == 2


def test_staging_is_independent_of_partitioning(spark):
    rows = series("1", "2019-02-01", [100 + i for i in range(30)]) + \
        series("2", "2019-02-01", [None, 5, -1] * 5)
    df = feed(spark, rows)
    a = sorted(map(tuple, staging.stage_sales(df).collect()))
    b = sorted(map(tuple, staging.stage_sales(df.repartition(7)).collect()))
    assert a == b and len(a) == 45


# --- dimension and the as-of join ----------------------------------------------
def test_point_in_time_join_picks_the_version_in_force(spark):
    versions = spark.createDataFrame(
        [(1, D(2019, 2, 1), D(2019, 2, 15), "first"), (1, D(2019, 2, 15), D(9999, 12, 31), "second")],
        "store_id long, valid_from date, valid_to date, label string")
    facts = spark.createDataFrame(
        [(1, D(2019, 1, 25)), (1, D(2019, 2, 8)), (1, D(2019, 2, 15)), (2, D(2019, 2, 8)),
         (None, D(2019, 2, 8)), (1, None)],
        "store_id long, at date")
    got = point_in_time_join(facts, versions, "store_id", "at", carry=["label"]).collect()
    labels = sorted(((r.store_id or -1, str(r.at)), r.label) for r in got)
    assert labels == [((-1, "2019-02-08"), None), ((1, "2019-01-25"), None), ((1, "2019-02-08"), "first"),
                      ((1, "2019-02-15"), "second"), ((1, "None"), None), ((2, "2019-02-08"), None)]


def test_versions_tile_time_and_fact_keys_match(spark):
    rows = series("1", "2019-02-01", [100, 110, None, 120]) + series("7", "2019-03-01", [50, 60])
    p = panel(spark, rows)
    v = sorted(p.versions.collect(), key=lambda r: (r.store_id, r.valid_from))
    assert [(r.store_id, r.valid_from, r.valid_to, r.is_current) for r in v] == [
        (1, D(2019, 2, 1), D(2019, 2, 8), False), (1, D(2019, 2, 8), D(2019, 2, 15), False),
        (1, D(2019, 2, 15), D(2019, 2, 22), False), (1, D(2019, 2, 22), D(9999, 12, 31), True),
        (7, D(2019, 3, 1), D(2019, 3, 8), False), (7, D(2019, 3, 8), D(9999, 12, 31), True)]
    assert [r.region_name for r in v if r.store_id == 7] == [None, None]
    fact = p.fact.collect()
    assert len(fact) == 6 and all(r.store_sk == r.sales_sk for r in fact)
    assert len({r.store_sk for r in v}) == 6
    assert quality.check_fact_references(p.fact, p.versions).count() == 0


# --- calendar ------------------------------------------------------------------
def test_calendar_weeks_and_flags(spark):
    rows = [line(store="1", date="17/12/2021", holiday="0", line_no=1),
            line(store="2", date="24/12/2021", holiday="0", line_no=2),
            line(store="3", date="24/12/2021", holiday="1", line_no=3, sales=None)]
    cal = by(warehouse.trading_calendar(staging.stage_sales(feed(spark, rows))).collect(), "date_id")
    assert len(cal) == 2922
    assert [cal[d].week_num for d in (D(2019, 1, 1), D(2019, 1, 6), D(2019, 12, 30))] == [0, 1, 52]
    assert [cal[d].iso_week_num for d in (D(2019, 1, 1), D(2019, 1, 6), D(2019, 12, 30))] == [1, 1, 1]
    assert cal[D(2021, 12, 17)].is_pre_christmas_week and cal[D(2021, 12, 24)].is_pre_christmas_week
    assert cal[D(2021, 12, 24)].is_holiday and not cal[D(2021, 12, 17)].is_holiday
    assert cal[D(2021, 12, 17)].is_trading_peak_week
    assert cal[D(2019, 1, 4)].day_of_week_num == 6 and cal[D(2019, 1, 5)].is_weekend


# --- monthly rollups -----------------------------------------------------------
def test_monthly_weeks_partial_months_and_growth(spark):
    n = len([d for d in fridays("2019-02-01", 40) if d.endswith("2019")
             and dt.datetime.strptime(d, "%d/%m/%Y").date() <= D(2019, 8, 9)])
    p = panel(spark, series("1", "2019-02-01", [100] * n))
    monthly = sorted(p.monthly.collect(), key=lambda r: r.month_num)
    assert [r.weeks_in_month for r in monthly] == [4, 5, 4, 5, 4, 4, 2]
    assert [r.is_partial_month for r in monthly] == [False] * 6 + [True]
    growth = by(p.growth.collect(), "month_num")
    assert growth[3].sales_growth_pct == pytest.approx(0.25)
    assert [m for m, r in sorted(growth.items()) if r.is_comparable] == [7]
    assert all(r.avg_weekly_growth_pct == pytest.approx(0.0) for r in growth.values())
    assert 2 not in growth


# --- anomalies -----------------------------------------------------------------
@pytest.mark.parametrize("x, label", [(131, marts.SPIKE), (129, marts.NORMAL), (69, marts.DROP)])
def test_zscore_against_earlier_rows(spark, x, label):
    p = panel(spark, series("1", "2019-02-01", [90] * 5 + [110] * 5 + [100, x]))
    rows = p.anomalies.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.rolling_52w_avg == pytest.approx(100) and r.rolling_52w_stddev == pytest.approx(10)
    assert r.baseline_weeks == 11 and not r.has_full_52w_baseline
    assert r.anomaly_type == label
    assert r.requires_investigation == (label != marts.NORMAL)


def test_zero_deviation_gives_null_score(spark):
    r = panel(spark, series("1", "2019-02-01", [100] * 11 + [500])).anomalies.collect()[0]
    assert r.z_score is None and r.anomaly_type == marts.NORMAL and r.requires_investigation is None


def test_spike_in_flagged_holiday_needs_no_investigation(spark):
    sales = [90] * 5 + [110] * 5 + [100, 200]
    p = panel(spark, series("1", "2019-02-01", sales, holiday=["0"] * 11 + ["1"]))
    r = p.anomalies.collect()[0]
    assert r.anomaly_type == marts.SPIKE and r.requires_investigation is False


# --- comebacks -----------------------------------------------------------------
def test_comeback_with_short_base(spark):
    p = panel(spark, series("1", "2019-02-01", [100, 90, 100, 100, 100, 100]))
    rows = p.comebacks.collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.comeback_start_date == D(2019, 2, 8)
    assert (r.cumulative_sales_past_4_weeks, r.cumulative_sales_next_4_weeks, r.absolute_comeback_growth) == (190, 400, 210)
    assert marts.comeback_events(p.scored, require_full_base=True).count() == 0


def test_invalid_weeks_are_skipped_not_counted(spark):
    p = panel(spark, series("1", "2019-02-01", [100, 90, None, 100, 100, 100, 100]))
    r = p.comebacks.collect()[0]
    assert (r.comeback_start_date, r.cumulative_sales_past_4_weeks, r.absolute_comeback_growth) == (D(2019, 2, 8), 190, 210)


# --- fuel ----------------------------------------------------------------------
def test_fuel_response_classes_and_buckets(spark):
    p = panel(spark, series("1", "2019-02-01", [100, 110, 120, 130, 130],
                            fuel=["2.00", "2.12", None, "2.20", "2.50"]))
    got = by(p.fuel.collect(), "partition_date")
    d = [D(2019, 2, 1) + dt.timedelta(days=7 * i) for i in range(5)]
    assert set(got) == {d[1], d[2], d[4]}
    assert (got[d[1]].economic_trend_type, got[d[1]].fuel_spike_bucket) == (marts.RESILIENT, "5-10%")
    assert got[d[2]].fuel_growth_pct is None and got[d[2]].economic_trend_type == marts.NEUTRAL
    assert got[d[2]].fuel_spike_bucket == "<=5%"
    assert (got[d[4]].economic_trend_type, got[d[4]].fuel_spike_bucket) == (marts.VULNERABLE, ">10%")
    assert {r.fuel_spike_bucket: r.bucket_rows for r in got.values()} == {"5-10%": 1, "<=5%": 1, ">10%": 1}


# --- unemployment --------------------------------------------------------------
def test_unemployment_threshold_and_indices(spark):
    p = panel(spark, series("1", "2019-02-01", [100, 100, 100, 200],
                            unemployment=["5", "5", "5", "9"]))
    rows = sorted(p.resilience.collect(), key=lambda r: r.partition_date)
    assert [r.is_high_unemployment_period for r in rows] == [False, False, False, True]
    assert rows[3].resilience_index_alltime == pytest.approx(1.6)
    assert rows[3].resilience_index_trailing == pytest.approx(2.0)
    assert rows[0].baseline_sales_trailing_52w is None and rows[0].resilience_index_trailing is None


def test_unknown_unemployment_is_not_high(spark):
    p = panel(spark, series("1", "2019-02-01", [100, 100], unemployment=[None, None]))
    assert [r.is_high_unemployment_period for r in p.resilience.collect()] == [False, False]


# --- checks --------------------------------------------------------------------
def test_checks_find_planted_faults(spark):
    rows = [line(store="1", date="01/02/2019", source_file="a.csv", line_no=1, batch_id=1),
            line(store="1", date="01/02/2019", source_file="b.csv", line_no=1, batch_id=1),
            line(store="2", date="31/01/2019", source_file="a.csv", line_no=2, batch_id=1),
            line(store="99", date="08/02/2019", source_file="a.csv", line_no=3, batch_id=1,
                 cpi=None)]
    p = panel(spark, rows, regions=[(1, 1, "Harbourside"), (2, 2, "Atlantis")])
    assert quality.check_store_week_grain(p.staged).collect()[0].n == 2
    assert [(r.store_id, r.weekday) for r in quality.check_friday_dates(p.staged).collect()] == [(2, "Thursday")]
    assert [(r.store_id, r.rows) for r in quality.check_seed_references(p.staged, p.regions).collect()] == [(99, 1)]
    # the dimension keeps one version of each store-week, so its faults are planted in the table itself
    twice = p.versions.union(p.versions.filter("store_id = 1").withColumn("valid_to", F.col("valid_from")))
    keys = quality.check_version_keys(twice).collect()
    assert {r.check_name for r in keys} == {"unique_store_sk", "valid_from_before_valid_to"}
    nn = by(quality.check_staging_not_null(p.staged).collect(), "column_name")
    assert len(nn) == 9 and nn["cpi"].violations == 1 and not nn["cpi"].passed and nn["store_id"].passed
    bad = quality.check_accepted_values(p.staged, p.regions, p.anomalies, p.fuel).collect()
    assert [(r.table_name, r.value, r.n) for r in bad] == [("store_regions", "Atlantis", 1)]
    report = quality.quality_report({"stage_sales": p.staged, "store_regions": p.regions,
                                     "store_versions": twice, "trading_calendar": p.calendar,
                                     "sales_fact": p.fact, "monthly_sales": p.monthly,
                                     "monthly_growth": p.growth, "sales_anomalies": p.anomalies,
                                     "comeback_events": p.comebacks, "fuel_response": p.fuel,
                                     "unemployment_resilience": p.resilience})
    failed = {(r.table_name, r.check_name) for r in report.filter(~F.col("passed")).collect()}
    assert ("stage_sales", "grain:store_id,partition_date") in failed
    assert ("store_versions", "unique:store_sk") in failed
    assert ("store_versions", "valid_from_before_valid_to") in failed
    assert ("stage_sales", "friday_dates") in failed
    assert ("store_regions", "accepted_values:region_name") in failed


# --- reporting gaps and date repair ----------------------------------------------
def test_cadence_gaps_and_date_repair_candidates(spark):
    from tillroll.plans import analyses

    def store(s, cpi_row, gaps=(1,), extra=()):
        weeks = fridays("2019-02-01", 4)
        rows = [line(store=s, date=d, cpi=str(130 + 2 * i), unemployment=str(5 + 0.2 * i),
                     source_file=f"s{s}.csv", line_no=i + 1)
                for i, d in enumerate(weeks) if i not in gaps]
        # made-up unparseable date text for the test
        rows.append(line(store=s, date="week six", cpi=cpi_row, unemployment="5.2",
                         source_file=f"s{s}.csv", line_no=9))
        return rows + list(extra)

    rows = (store("1", "131") + store("2", "140") + store("3", None)
            + store("4", "131", gaps=(1, 2))
            + [line(store="5", date=d, source_file="s5.csv", line_no=i + 1)
               for i, d in enumerate(["01/02/2019", "07/02/2019", "15/02/2019"])])
    p = panel(spark, rows)
    gaps = analyses.cadence_gaps(p.staged_keyed)
    got_gaps = sorted((r.store_id, r.missing_date) for r in gaps.collect())
    assert got_gaps == [(1, D(2019, 2, 8)), (2, D(2019, 2, 8)), (3, D(2019, 2, 8)),
                        (4, D(2019, 2, 8)), (4, D(2019, 2, 15)), (5, D(2019, 2, 8))]
    cands = {r.store_id: r for r in analyses.date_repair_candidates(p.staged, gaps).collect()}
    assert set(cands) == {1, 2, 3}
    assert cands[1].proposed_date == D(2019, 2, 8) and cands[1].line_no == 9
    assert (cands[1].corroborated, cands[2].corroborated, cands[3].corroborated) == (True, False, None)


# --- report edge cases -----------------------------------------------------------
def test_report_edge_cases(spark):
    from tillroll.plans import analyses, audits, dashboard

    trend = spark.createDataFrame(
        [(D(2019, 2, 1), 100.0, 0, 0), (D(2019, 2, 8), 100.0, 0, 0), (D(2019, 2, 15), 100.0, 1, 1),
         (D(2019, 2, 22), 200.0, 0, 0), (D(2019, 3, 1), 50.0, 1, 1)],
        "partition_date date, total_weekly_sales double, source_flagged_holiday long, "
        "is_trading_peak_week long")
    verdicts = {r.partition_date: r.verdict for r in analyses.holiday_flag_audit(trend).collect()}
    assert verdicts[D(2019, 2, 22)] == "unflagged peak" and verdicts[D(2019, 3, 1)] == "flagged low"
    # the mean week is 110, so a flagged week of 100 is low too; unflagged 100 is consistent
    assert verdicts[D(2019, 2, 15)] == "flagged low" and verdicts[D(2019, 2, 1)] == "consistent"

    p = panel(spark, series("1", "2019-02-01", [100, 120]))
    ptd = analyses.period_to_date(p.fact, "2018-06-30").collect()[0]
    assert (ptd.mtd_sales, ptd.mtd_weeks, ptd.ytd_sales, ptd.ytd_weeks) == (0.0, 0, 0.0, 0)
    ptd = analyses.period_to_date(p.fact, "2019-02-10").collect()[0]
    assert (ptd.mtd_sales, ptd.mtd_weeks, ptd.ytd_sales, ptd.ytd_weeks) == (220.0, 2, 220.0, 2)

    one_year = spark.createDataFrame([(2019, 2, 220.0, 110.0)],
                                     "year_num long, weeks_in_window long, total_sales double, "
                                     "avg_sales_per_store_week double")
    assert dashboard.like_for_like_growth(one_year).count() == 0
    assert dashboard.fuel_headline(p.fuel.limit(0).select(
        "store_id", "sales_growth_pct")).count() == 0

    none = audits.store_resilience(p.scored, store=999).collect()
    assert [tuple(r) for r in none] == [(0, None, None)]
    card = audits.fuel_scorecard(p.fuel).collect()[0]
    assert (card.n_store_weeks, card.mean_sales_growth_pct, card.pct_resilient) == (0, None, None)


def test_extremes_with_fewer_events_than_k(spark):
    from tillroll.plans import dashboard, extracts
    sales = [100, 90, 100, 100, 100, 100, 80, 120, 130, 140, 150, 70, 90, 100, 110, 120]
    p = panel(spark, series("1", "2019-02-01", sales))
    events = p.comebacks.collect()
    ext = extracts.comeback_extremes(p.comebacks).collect()
    # dips at weeks 2 and 7 and 12, and three flat weeks (flat counts as not rising)
    assert len(events) == 6 and len(ext) == 4 * len(events)
    assert {(r.label, r.ranked_by) for r in ext} == {
        ("Comeback King", "absolute"), ("Fail King", "absolute"),
        ("Comeback King", "relative"), ("Fail King", "relative")}
    best = dashboard.comeback_leaderboard(extracts.comeback_extremes(p.comebacks)).collect()
    assert best[0].absolute_comeback_growth == max(e.absolute_comeback_growth for e in events)
    worst = dashboard.comeback_leaderboard(extracts.comeback_extremes(p.comebacks),
                                           label="Fail King", ranked_by="relative", n=2).collect()
    assert [r.pct_comeback_growth for r in worst] == sorted(e.pct_comeback_growth for e in events)[:2]


def test_marts_take_attributes_from_the_store_version(spark):
    """Two files of one batch hold the same store-week: both rows follow the file with the greatest name."""
    weeks = series("1", "2019-01-04", [100.0, 110.0, 120.0], fuel=["2.0", "2.0", "2.0"])
    third = fridays("2019-01-04", 3)[2]
    twins = [line(date=third, sales="130", fuel="4.0", unemployment="9.0", source_file="a.csv", batch_id=9),
             line(date=third, sales="n/a", fuel="3.0", unemployment="7.0", source_file="z.csv", batch_id=9)]
    p = panel(spark, weeks[:2] + twins)
    version = p.versions.filter("is_current").first()
    assert (version.fuel_price_amount_vnd, version.unemployment_rate) == (3.0, 7.0)
    assert [r.fuel_price_amount_vnd for r in p.fuel.orderBy("partition_date").collect()] == [2.0, 3.0]
    assert p.resilience.orderBy("partition_date").collect()[-1].unemployment_rate == 7.0
