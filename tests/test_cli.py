"""The command-line runner."""

from __future__ import annotations

import os

from tillroll.__main__ import job_names, main
from tillroll.session import work_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "sales_anomalies" in listed and "build_warehouse" in listed and listed == job_names()


def test_runs_a_job_to_csv(spark):
    out = work_dir(spark, "test-cli")
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["spike_weeks", small, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["partition_date", "stores_flagged", "avg_z_score", "max_z_score",
                            "source_flagged_holiday"]
    assert back.count() > 0
