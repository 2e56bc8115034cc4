"""Small hand-made feeds for the model tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillroll.panel import Panel
from tillroll.sources.tables import FEED_SCHEMA, STORE_REGIONS_SCHEMA

RECEIVED = dt.datetime(2019, 2, 4, 9, 0)


def fridays(start: str, n: int) -> list[str]:
    d = dt.date.fromisoformat(start)
    return [(d + dt.timedelta(days=7 * i)).strftime("%d/%m/%Y") for i in range(n)]


def line(store="1", date="01/02/2019", sales="100", holiday="0", fuel="2.5", cpi="130.0",
         unemployment="5.0", source_file="f1.csv", line_no=1, batch_id=1):
    return (source_file, line_no, batch_id, RECEIVED, store, date, sales, holiday, fuel, cpi,
            unemployment)


def series(store: str, start: str, sales: list, **cols) -> list[tuple]:
    """One store on consecutive Fridays; None sales become empty fields.

    Extra keyword lists (fuel, unemployment, holiday) give a value per week.
    """
    out = []
    for i, (d, s) in enumerate(zip(fridays(start, len(sales)), sales)):
        extra = {k: v[i] for k, v in cols.items()}
        out.append(line(store=store, date=d, sales=None if s is None else str(s),
                        source_file=f"s{store}_{i:03d}.csv", line_no=1, batch_id=i + 1, **extra))
    return out


def feed(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def panel(spark: SparkSession, rows: list[tuple], regions: list[tuple] | None = None) -> Panel:
    p = Panel(spark, "unused")
    p.feed = feed(spark, rows)
    p.regions = spark.createDataFrame(regions or [(1, 1, "Harbourside")], STORE_REGIONS_SCHEMA)
    return p
