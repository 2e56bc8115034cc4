"""Laws of the jobs that store tables, and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import diff_rows
from feed import panel, series
from pyspark.sql import functions as F
from tillroll import jobs
from tillroll.panel import Panel
from tillroll.plans import build, staging, warehouse
from tillroll.session import sorted_buckets, work_dir
from tillroll.sources import sinks
from tillroll.sources.extracts import export_extracts


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


def test_build_stores_every_table_equal_to_its_job(spark, small):
    out = work_dir(spark, "test-build")
    counts = {r.table_name: r.row_count for r in build.build_warehouse(spark, small, out).collect()}
    assert set(counts) == set(build.TABLES)
    root = build.built_root(spark, out)
    p = Panel(spark, small)
    for name, attr in [("stage_sales", "staged"), ("store_versions", "versions"),
                       ("trading_calendar", "calendar"), ("monthly_growth", "growth"),
                       ("sales_anomalies", "anomalies"), ("fuel_response", "fuel"),
                       ("unemployment_resilience", "resilience"), ("comeback_events", "comebacks"),
                       ("monthly_sales", "monthly")]:
        stored = spark.read.parquet(os.path.join(root, name))
        assert counts[name] == stored.count()
        assert not diff_rows(rows(stored), rows(getattr(p, attr))), name
    fact = sinks.read_partitioned(spark, os.path.join(root, "sales_fact"))
    assert not diff_rows(rows(fact, ["loaded_at"]), rows(p.fact, ["loaded_at"]))
    assert fact.select("loaded_at").distinct().count() == 1
    report = spark.read.parquet(os.path.join(root, "quality_report"))
    assert report.count() > 100
    assert spark.table("stage_sales").count() == counts["stage_sales"]
    reread = build.built_panel(spark, small, root)
    assert not diff_rows(rows(jobs.extracts.top_stores(reread.fact, reread.regions)), rows(jobs.top_stores(spark, small)))
    os.makedirs(os.path.join(out.removeprefix("file:"), "build=9"))  # made up: a later build that never finished
    assert build.built_root(spark, out) == root


def test_stored_fact_prunes_months(spark, small):
    out = work_dir(spark, "test-prune")
    sinks.write_partitioned(Panel(spark, small).fact, out)
    df = (spark.read.parquet(out)
          .filter(F.col(sinks.MONTH_COL) == F.lit("2024-03-01").cast("date")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_month" in plan
    assert df.count() == Panel(spark, small).fact.filter(
        F.trunc("partition_date", "month") == F.lit("2024-03-01").cast("date")).count()


def test_incremental_refresh_equals_full_rebuild(spark, small):
    out = work_dir(spark, "test-incremental")
    first = dt.datetime(2020, 1, 1, 0, 0)
    second = dt.datetime(2021, 1, 1, 0, 0)
    marts_dir = out + "-marts"
    months = build.incremental_fact_refresh(spark, small, out, cut=300, initial_loaded_at=first,
                                            refresh_loaded_at=second, marts_dir=marts_dir).collect()
    stored = spark.read.parquet(out)
    full_panel = Panel(spark, small)
    for name in ["monthly_sales", *build.STORE_MARTS]:
        kept = build.read_store_mart(spark, marts_dir, name)
        assert not diff_rows(rows(kept), rows(getattr(full_panel, build.TABLES[name]))), name
    full = Panel(spark, small).fact
    assert not diff_rows(rows(stored.drop(sinks.MONTH_COL), ["loaded_at"]), rows(full, ["loaded_at"]))
    affected = {r.month_start for r in months}
    by_month = {r[0]: r[1] for r in stored.groupBy(sinks.MONTH_COL).agg(
        F.collect_set("loaded_at")).collect()}
    for month, stamps in by_month.items():
        want = second if month in affected else first
        assert stamps == [want], month
    assert sum(r.fact_rows for r in months) == stored.filter(
        F.col(sinks.MONTH_COL).isin([m for m in affected if m is not None])
        | (F.col(sinks.MONTH_COL).isNull() if None in affected else F.lit(False))).count()


def test_incremental_refresh_parses_each_line_once(spark, small, monkeypatch):
    parse, parsed = staging.parse_lines, []
    monkeypatch.setattr(staging, "parse_lines", lambda feed: parsed.append(feed.count()) or parse(feed))
    out = work_dir(spark, "test-parsed-once")
    build.incremental_fact_refresh(spark, small, out, marts_dir=out + "-marts")
    assert len(parsed) == 2 and sum(parsed) == Panel(spark, small).feed.count()


def test_marts_are_made_from_sorted_buckets_without_sorting(spark, small):
    p = Panel(spark, small)
    folder = work_dir(spark, "test-sorted")
    build.read_from_staged(p, p.staged, lambda keyed: sinks.write_bucketed(keyed, f"{folder}/weeks", "test_sorted_weeks"))
    plans = sorted_buckets(lambda _spark: [_plan(df) for df in (p.anomalies, p.comebacks, p.resilience)])(spark)
    assert all("Window" in plan and "Sort [" not in plan and "Exchange" not in plan for plan in plans)


def test_export_reports_each_extract_and_survives_a_failure(spark, small):
    p = Panel(spark, small)
    frames = jobs.extract_frames(p)
    frames["broken"] = p.staged.select(F.raise_error(F.lit("made-up failure for the test")))
    status = {r.extract_name: (r.row_count, r.status)
              for r in export_extracts(spark, frames, work_dir(spark, "test-export")).collect()}
    assert status["broken"] == (None, "failed")
    assert status["anomaly_tails"] == (frames["anomaly_tails"].count(), "ok")
    assert sum(1 for v in status.values() if v[1] == "ok") == 10


def test_refresh_updates_what_new_weeks_change_in_other_stores(spark):
    """A store without news still gets new bucket sizes and whole months; lines without a store count too."""
    weeks = [100.0 + 3 * i for i in range(13)]
    fuel = ["2.0", "2.2"] * 7
    quiet = series("1", "2019-01-04", weeks[:8], fuel=fuel[:8])
    busy = series("2", "2019-01-04", weeks, fuel=fuel[:13])
    nameless = series("no store", "2019-01-04", weeks)
    p = panel(spark, quiet + busy + nameless)
    later = p.feed.filter("batch_id > 7")
    marts_dir = work_dir(spark, "test-refresh")
    # the regions aren't read by these marts, so no tables folder is needed
    build.write_store_marts(spark, "unused", p.feed.filter("batch_id <= 7"), marts_dir)
    want = panel(spark, [r for r in quiet if r[2] <= 7] + busy + nameless)
    build.refresh_store_marts(spark, "unused", want.feed, later.filter("Store <> '1'"), marts_dir)
    for name in ["monthly_sales", *build.STORE_MARTS]:
        assert not diff_rows(rows(build.read_store_mart(spark, marts_dir, name)),
                             rows(getattr(want, build.TABLES[name]))), name
    assert build.read_store_mart(spark, marts_dir, "monthly_growth").filter("store_id is null").count() > 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["sales_anomalies", "comeback_events", "fuel_response",
                                  "unemployment_resilience", "dual_frame_scores"])
def test_store_series_share_one_exchange_and_stay_in_the_jvm(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    store_exchanges = [line for line in plan.splitlines()
                       if ("Exchange hashpartitioning(store_id" in line
                           or "Exchange hashpartitioning(_store_part" in line)
                       and "ReusedExchange" not in line]
    # one shuffle of the feed; a second use of it (fuel buckets) reads the same shuffle
    assert len(store_exchanges) == 1, plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_every_table_job_plans_without_python(spark, small):
    skip = {"build_warehouse", "incremental_fact_refresh", "export_extracts", "extract_roundtrip",
            "refresh_current_feed", "quality_report", "store_size_ranks", "weekly_close", "refresh_store_versions"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == "tillroll.jobs"
             and n not in skip and n not in {"extract_frames", "check_star_schema", "store_year_on_year"}]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "EvalPython" not in plan and "InPandas" not in plan, name


def test_fact_keys_follow_versions(spark, small):
    p = Panel(spark, small)
    fact = p.fact
    assert fact.count() == p.staged.count()
    keyed = fact.filter(F.col("store_id").isNotNull() & F.col("partition_date").isNotNull())
    assert keyed.filter(F.col("store_sk").isNull() | (F.col("store_sk") != F.col("sales_sk"))).count() == 0
    v = p.versions
    overlaps = (v.alias("a").join(v.alias("b"), "store_id")
                .filter((F.col("a.valid_from") < F.col("b.valid_from"))
                        & (F.col("b.valid_from") < F.col("a.valid_to"))))
    assert overlaps.count() == 0
    assert v.filter("is_current").groupBy("store_id").count().filter("count != 1").count() == 0
    assert v.filter(F.col("valid_to") <= F.col("valid_from")).count() == 0
    assert warehouse.versions_as_of(v, "2023-06-30").groupBy("store_id").count().filter("count > 1").count() == 0


def test_totals_agree_across_grains(spark, small):
    p = Panel(spark, small)
    valid = p.fact.filter(~F.col("is_invalid_sales") & F.col("partition_date").isNotNull())
    total = valid.agg(F.sum("weekly_sales_amount_vnd")).first()[0]
    monthly = p.monthly.agg(F.sum("total_monthly_sales")).first()[0]
    weekly = jobs.weekly_trend(spark, small).agg(F.sum("total_weekly_sales")).first()[0]
    in_calendar = valid.filter(F.col("partition_date").between("2019-01-01", "2026-12-31")).agg(
        F.sum("weekly_sales_amount_vnd")).first()[0]
    assert monthly == pytest.approx(total)
    assert weekly == pytest.approx(in_calendar)
    regional = jobs.region_weekly_sales(spark, small).agg(F.sum("total_sales")).first()[0]
    assert regional == pytest.approx(p.scored.agg(F.sum("weekly_sales_amount_vnd")).first()[0])
