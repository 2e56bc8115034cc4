"""Jobs that join the fact with the store dimension read both from stored tables."""

from __future__ import annotations

from conftest import data_dir

from tillroll import jobs


def reads_the_feed(df) -> bool:
    return any("weekly_feed" in path for path in df.inputFiles())


def test_reference_check_reads_stored_staging(spark):
    orphans = jobs.check_fact_references(spark, data_dir("sf0.001"))
    assert not reads_the_feed(orphans) and orphans.isEmpty()


def test_fact_is_made_from_stored_staging(spark, monkeypatch):
    write, written = jobs.sinks.write_partitioned, []
    monkeypatch.setattr(jobs.sinks, "write_partitioned", lambda df, path: written.append(df) or write(df, path))
    assert jobs.sales_fact(spark, data_dir("sf0.001")).count() == jobs.stage_sales(spark, data_dir("sf0.001")).count()
    assert len(written) == 1 and not reads_the_feed(written[0])
