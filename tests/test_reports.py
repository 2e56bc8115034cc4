"""Hand-computed cases of the reports on stores over time and on what explains abnormal weeks."""

from __future__ import annotations

import datetime as dt

import pytest
from feed import line, panel, series

from tillroll.plans import explanations, quality, side_feeds, store_trends

D = dt.date


def test_cadence_summary_counts_gaps_invalid_and_undated(spark):
    rows = [line(date="04/01/2019", line_no=1), line(date="18/01/2019", sales="n/a", line_no=2),
            line(date="24/01/2019", line_no=3), line(date="01/02/2019", line_no=4), line(date="soon", line_no=5),
            line(store="2", date=None, line_no=6), line(store="x", line_no=7)]
    got = {r[0]: tuple(r)[1:] for r in store_trends.store_cadence_summary(panel(spark, rows).staged).collect()}
    assert got == {1: (D(2019, 1, 4), D(2019, 2, 1), 4, 2, 1, 1), 2: (None, None, 0, 0, 0, 1)}


def test_calm_baseline_leaves_storm_weeks_out(spark):
    sales = [100 + i % 3 for i in range(14)] + [20, 101, 60]
    p = panel(spark, series("1", "2019-01-04", sales))
    storm = D(2019, 1, 4) + dt.timedelta(weeks=14)
    weather = spark.createDataFrame([(1, storm, 2), (1, storm + dt.timedelta(weeks=1), None)],
                                    "store_id long, week_ending date, severe_days long")
    got = {r.partition_date: r for r in explanations.weather_adjusted_anomalies(p.scored, weather).collect()}
    assert got[storm].weather_effect == "explained" and got[storm].adjusted_z_score is None
    last = got[storm + dt.timedelta(weeks=2)]
    # the storm hid this drop: it widened the plain baseline
    assert last.z_score > -3 > last.adjusted_z_score and last.weather_effect == "new drop"
    assert last.calm_weeks == 15


def test_elasticity_of_an_exact_line_and_of_too_few_weeks(spark):
    rows = [(1, x, 0.5 - 2 * x) for x in (0.0, 0.1, 0.2, 0.3)] + [(2, 0.1, 1.0)] * 3 + [(3, None, 1.0), (3, 0.1, 1.0)]
    fuel = spark.createDataFrame(rows, "store_id long, fuel_growth_pct double, sales_growth_pct double")
    (only,) = store_trends.fuel_elasticity(fuel).collect()
    assert only.store_id == 1 and only.elasticity == pytest.approx(-2) and only.std_error == pytest.approx(0, abs=1e-6)
    assert (only.store_weeks, only.has_enough_evidence) == (4, False)


def test_weeks_of_a_long_period_count_in_both_years(spark):
    p = panel(spark, series("1", "2019-01-04", [10.0] * 130))
    row = store_trends.store_year_on_year(p.fact, p.versions, "2020-01-03", "2021-03-26").first()
    assert (row.sales, row.prior_sales, row.paired_weeks, row.paired_growth) == (650.0, 650.0, 65, 0.0)


def test_year_on_year_pairs_weeks_reported_in_both_years(spark):
    this_year = [("later_" + r[0], *r[1:]) for r in series("1", "2024-07-05", [150, 90, 80])]
    p = panel(spark, series("1", "2023-07-07", [100, 100]) + this_year + series("2", "2024-07-05", [10]))
    got = {r[0]: tuple(r)[2:] for r in
           store_trends.store_year_on_year(p.fact, p.versions, "2024-07-01", "2024-07-31").collect()}
    assert got == {1: (320.0, 200.0, 2, pytest.approx(0.2)), 2: (10.0, 0.0, 0, None)}


def test_forecast_ignores_what_came_later(spark):
    sales = [100 + 10 * (i % 4) for i in range(80)]
    rows = series("1", "2023-01-06", sales) + series("2", "2024-03-01", [50] * 5)
    cutoff = "2024-03-15"

    def forecast(p):
        return {(r.store_id, r.week_ending): r.forecast_sales
                for r in store_trends.store_sales_forecast(p.scored, cutoff).collect()}
    whole = forecast(panel(spark, rows))
    p = panel(spark, rows)
    p.scored = p.scored.filter(f"partition_date <= '{cutoff}'")
    assert whole == forecast(p) and len(whole) == 26 and min(whole.values()) > 0


def test_prices_in_cents_are_repaired(spark):
    clean = spark.createDataFrame([(1, 7, "a", 2.0), (2, 7, "a", 200.0), (3, 7, "a", 2.5), (4, 7, None, 900.0)],
                                  "check_id long, competitor_id long, product_ref string, price double")
    repaired = side_feeds.repair_price_units(clean)
    assert {r.check_id: r.price for r in repaired.collect()} == {1: 2.0, 2: 2.0, 3: 2.5, 4: 900.0}
    assert [tuple(r) for r in side_feeds.price_unit_errors(repaired).collect()] == [(2, 7, "a", 200.0, 2.5, 2.0)]


def test_uplift_against_regions_left_out(spark):
    spend = spark.createDataFrame([(1, 1, D(2024, 3, 2), 5.0), (1, 1, D(2024, 3, 8), None)],
                                  "campaign_id long, region_id long, spend_date date, spend double")
    sales = spark.createDataFrame(
        [(1, D(2024, 3, 1), 100.0, 2), (1, D(2024, 3, 8), 150.0, 2), (2, D(2024, 3, 1), 50.0, 1), (2, D(2024, 3, 8), 55.0, 1)],
        "region_id long, partition_date date, total_sales double, stores long")
    (row,) = explanations.campaign_uplift(spend, sales).collect()
    assert tuple(row) == (1, 1, D(2024, 3, 8), D(2024, 3, 8), 5.0, 1.5, pytest.approx(1.1), pytest.approx(0.4),
                          pytest.approx(0.4 * 50 * 2))


def test_star_schema_checks_show_planted_faults(spark):
    p = panel(spark, series("1", "2019-01-04", [100, 101]))
    sound = quality.check_star_schema(p.fact, p.versions, p.calendar)
    assert all(r.passed for r in sound.collect()) and sound.count() == 5
    bad = p.fact.unionByName(p.fact).replace("VALID", "valid", "sales_quality_code")
    faults = quality.check_star_schema(bad, p.versions.replace("Harbourside", "Harborside", "region_name"),
                                       p.calendar.filter("date_id > '2019-01-04'"))
    assert {r.check_name: r.violations for r in faults.collect()} == {
        "fact_grain": 2, "fact_unique_sales_sk": 2, "fact_date_in_calendar": 2, "fact_quality_code": 4,
        "dimension_region_name": 2}


def test_regional_trend_shows_which_peaks_are_regional(spark):
    rows = (series("1", "2019-03-01", [100.0, 300.0, 100.0]) + series("2", "2019-03-01", [100.0, 100.0, 100.0])
            + series("3", "2019-03-01", [None, 50.0, 50.0]))
    p = panel(spark, rows, regions=[(1, 1, "Harbourside"), (2, 2, "Eastvale")])
    got = {(r.region_id, r.partition_date.day): tuple(r)[2:] for r in
           store_trends.weekly_trend_by_region(p.fact, p.regions, p.calendar).collect()}
    assert len(got) == 8 and (None, 1) not in got  # store 3 has no region and no valid first week
    total, peak, region, network = got[1, 8]
    assert (total, peak, region) == (300.0, 0, pytest.approx(1.8)) and network == pytest.approx(450 / 300)
    assert got[2, 8][2] == 1.0 and got[None, 8][0] == 50.0


def test_seasonal_pattern_is_taken_out(spark):
    sales = [200.0 if i % 52 == 40 else 100.0 for i in range(156)]
    got = store_trends.seasonally_adjusted_sales(panel(spark, series("1", "2019-01-04", sales)).scored).orderBy(
        "partition_date").collect()
    assert got[0].trend_sales is None and got[-1].trend_sales is None
    peak, usual = got[92], got[80]
    assert peak.weekly_sales_amount_vnd == 200.0 and peak.seasonal_index == pytest.approx(1.962, abs=0.01)
    assert peak.adjusted_sales == pytest.approx(usual.adjusted_sales, rel=0.01)


def test_drops_and_spikes_come_with_their_evidence(spark):
    usual = [100.0 + i % 3 for i in range(14)]
    rows = series("1", "2019-03-01", [*usual, 10.0]) + series("2", "2019-03-01", [*usual, 20.0]) + series(
        "3", "2019-03-01", [*usual, 500.0])
    p = panel(spark, rows, regions=[(1, 1, "Harbourside"), (2, 2, "Eastvale")])
    week = D(2019, 6, 7)
    # made-up price checks of region 1: two of three on promotion in the week itself, none the week before
    checks = spark.createDataFrame(
        [(1, dt.datetime(2019, 6, 5, 9), 8.0, 10.0), (1, dt.datetime(2019, 6, 6, 9), 8.0, 10.0), (1, dt.datetime(2019, 6, 7, 9), 8.0, None),
         (1, dt.datetime(2019, 5, 30, 9), 8.0, None)], "region_id long, checked_at timestamp, price double, was_price double")
    drops = {r.store_id: r for r in explanations.promo_pressure_anomalies(p.anomalies, p.regions, checks).collect()}
    assert drops.keys() == {1, 2} and drops[1].partition_date == week
    assert (drops[1].checks, drops[1].promo_share, drops[1].usual_promo_share) == (3, pytest.approx(2 / 3), 0.5)
    assert (drops[2].region_id, drops[2].checks, drops[2].promo_share) == (2, 0, None)
    weather = spark.createDataFrame([(1, week, 4)], "store_id long, week_ending date, severe_days long")
    spend = spark.createDataFrame([(2, week, 70.0)], "region_id long, week_ending date, spend double")
    queue = {r.store_id: r for r in explanations.investigation_queue(p.scored, p.regions, p.calendar, weather, checks, spend).collect()}
    assert queue.keys() == {1, 2, 3}
    assert [queue[i].stores_alike for i in (1, 2, 3)] == [1, 1, 0]
    assert (queue[1].severe_days, queue[1].ad_spend, queue[1].promo_share) == (4, None, pytest.approx(2 / 3))
    assert (queue[2].severe_days, queue[2].ad_spend, queue[3].region_id) == (None, 70.0, None)
