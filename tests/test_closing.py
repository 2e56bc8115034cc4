"""Closing a delivery week: stopped and restarted runs, repeated closes, and the incremental store dimension."""

from __future__ import annotations

import pytest
from compare import diff_rows
from feed import line, panel, series
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.journal import Journal
from tillroll.plans import build, closing, dimension, staging
from tillroll.session import work_dir


def rows(df, drop=()):
    return [tuple(r) for r in df.drop(*drop).collect()]


@pytest.fixture(scope="module")
def year(spark):
    """Two stores over 15 weeks; the last delivery restates a week, repeats one, brings a late one and a new one."""
    lines = series("1", "2019-01-04", [100.0 + i % 5 for i in range(15)]) + series(
        "2", "2019-01-04", [200.0 + i % 3 for i in range(10)], unemployment=["5.0"] * 9 + ["8.0"])
    last = [line(store="1", date="11/01/2019", sales="999", source_file="last.csv", line_no=1, batch_id=20),
            line(store="1", date="18/01/2019", sales="102.0", source_file="last.csv", line_no=2, batch_id=20),
            line(store="2", date="29/03/2019", sales="5", source_file="last.csv", line_no=3, batch_id=20),
            line(store="3", date="29/03/2019", sales="-1", source_file="last.csv", line_no=4, batch_id=20),
            line(store="2", date=None, sales="7", source_file="last.csv", line_no=5, batch_id=20),
            line(store="note", date="29/03/2019", sales="7", source_file="last.csv", line_no=6, batch_id=20)]
    p = panel(spark, lines + last, regions=[(1, 1, "Harbourside"), (2, 2, "Eastvale")])
    manifest = p.feed.groupBy("source_file", "batch_id", "received_at").agg(F.count("*").alias("declared_lines"))
    return p, manifest


def close(spark, year, root, batch=20):
    p, manifest = year
    return closing.close_week(spark, p.feed, manifest, p.regions, root, batch, jobs.extract_frames)


def compare_tables(year, stored):
    p, _ = year
    for name, attr in build.TABLES.items():
        assert not diff_rows(rows(getattr(stored, attr), ["loaded_at"]), rows(getattr(p, attr), ["loaded_at"])), name


CHANGES = [("last.csv", 1, 1, "2019-01-11", 999.0, 101.0, "restated"), ("last.csv", 2, 1, "2019-01-18", 102.0, 102.0, "repeated"),
           ("last.csv", 3, 2, "2019-03-29", 5.0, None, "new"), ("last.csv", 4, 3, "2019-03-29", -1.0, None, "new")]


def test_a_close_reports_changes_and_is_done_once(spark, year):
    root = work_dir(spark, "test-close")
    assert not rows(closing.close_week(spark, year[0].feed, year[1], year[0].regions, root, 15))
    found = close(spark, year, root)
    assert sorted((*r[:3], str(r[3]), *r[4:]) for r in rows(found)) == CHANGES
    stamps = rows(closing.closed_panel(spark, root, year[0].regions).fact.select("loaded_at").distinct())
    assert rows(close(spark, year, root)) == rows(found)  # a closed week isn't closed again
    assert sorted(rows(closing.closed_panel(spark, root, year[0].regions).fact.select("loaded_at").distinct())) == sorted(stamps)
    assert closing.read_report(spark, root, "quality_report", 20).count() > 100
    folder = closing.read_report(spark, root, "extracts_written", 20).first().folder
    tails = spark.read.option("header", True).csv(f"{folder}/top_stores")
    assert tails.count() == 2


def test_a_close_stopped_at_any_step_publishes_nothing_and_ends_equal_to_a_full_build(spark, year, monkeypatch):
    """Made-up failures: each step stops once when it is done but not yet in the journal."""
    root = work_dir(spark, "test-stopped")
    p, manifest = year
    closing.close_week(spark, p.feed, manifest, p.regions, root, 15)
    before, record, stopped = Journal(spark, f"{root}/journal").view(), Journal.record, []

    def failing(self, run, step):
        if step not in stopped:
            stopped.append(step)
            raise RuntimeError("stopped")
        record(self, run, step)

    monkeypatch.setattr(Journal, "record", failing)
    for _ in range(20):
        try:
            found = close(spark, year, root)
            break
        except RuntimeError:
            assert Journal(spark, f"{root}/journal").view() == before
    assert stopped == ["started", "land", "reconcile", "stage", "dimension", "fact", "marts", "checks", "extracts", "changes",
                       "finished"]
    assert sorted((*r[:3], str(r[3]), *r[4:]) for r in rows(found)) == CHANGES
    compare_tables(year, closing.closed_panel(spark, root, p.regions))


def test_dimension_refresh_equals_a_rebuild_in_any_order(spark, year):
    p, _ = year
    root = work_dir(spark, "test-dimension")
    early, late = (staging.stage_keyed(p.feed.where(c)) for c in ("batch_id < 20", "batch_id = 20"))
    dimension.refresh_store_versions(spark, early, p.regions, f"{root}/a")
    changed = {(r.store_id, str(r.valid_from)): r.change
               for r in dimension.refresh_store_versions(spark, late, p.regions, f"{root}/a").collect()}
    assert changed == {(2, "2019-03-08"): "shortened", (2, "2019-03-29"): "opened", (3, "2019-03-29"): "opened"}
    assert not rows(dimension.refresh_store_versions(spark, late, p.regions, f"{root}/a"))
    assert not rows(dimension.refresh_store_versions(spark, early, p.regions, f"{root}/a"))
    for part in (late, early):
        dimension.refresh_store_versions(spark, part, p.regions, f"{root}/b")
    for path in ("a", "b"):
        assert not diff_rows(rows(dimension.read_versions(spark, f"{root}/{path}")), rows(p.versions))


def test_a_late_week_splits_the_version_it_falls_into(spark):
    lines = [line(date="04/01/2019", batch_id=1), line(date="25/01/2019", source_file="b.csv", batch_id=2),
             line(date="11/01/2019", source_file="c.csv", cpi="140", batch_id=3),
             line(date="25/01/2019", source_file="c.csv", line_no=2, cpi="150", batch_id=3)]
    p = panel(spark, lines)
    root = work_dir(spark, "test-split")
    for batches in ("batch_id < 3", "batch_id = 3"):
        found = dimension.refresh_store_versions(spark, staging.stage_keyed(p.feed.where(batches)), p.regions, root)
    assert sorted((str(r.valid_from), r.change, str(r.previous_valid_to), str(r.valid_to)) for r in found.collect()) == [
        ("2019-01-04", "shortened", "2019-01-25", "2019-01-11"), ("2019-01-11", "opened", "None", "2019-01-25"),
        ("2019-01-25", "corrected", "9999-12-31", "9999-12-31")]


def test_stores_are_scored_without_a_shuffle_for_each_mart(spark, year, monkeypatch):
    plans, replace = [], build.replace_store_rows

    def replaced(spark, panel, *args):
        plans.append(panel.staged_keyed._jdf.queryExecution().executedPlan().toString())
        replace(spark, panel, *args)

    monkeypatch.setattr(build, "replace_store_rows", replaced)
    closing.close_week(spark, year[0].feed, year[1], year[0].regions, work_dir(spark, "test-close"), 15)
    assert len(plans) == 1 and "Exchange" not in plans[0]
