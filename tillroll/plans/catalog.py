"""Built tables in the catalog: by name, with descriptions, and all from the same build.

Every name is a view. Behind it, a table in the ``builds`` database has one
partition per build, which points at the files of that build; the view shows
the build that ``builds.published`` names. Replacing that one small view
switches all names together. The build's name is a constant to the optimizer,
so a query lists and reads only the files of the published build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.descriptions import TABLES, column_description
from tillroll.sources.sinks import MONTH_COL

DESCRIPTION_SCHEMA = ("table_name string, position long, column_name string, data_type string, "
                      "table_description string, column_description string")
NO_BUILD = ""


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _register(spark: SparkSession, builds: str, name: str, build: str, path: str) -> None:
    """Add a stored table as the partition of its build."""
    stored = spark.read.parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name != MONTH_COL)
    by_month = MONTH_COL in stored.columns
    keys = f"build string, {MONTH_COL} date" if by_month else "build string"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {builds}.{name} ({columns}, {keys}) USING parquet "
              f"PARTITIONED BY (build{', ' + MONTH_COL if by_month else ''}) LOCATION {_text(path)}")
    parts = [(f"build={_text(build)}", path)]
    if by_month:  # one row per calendar month
        months = [r[0] for r in stored.select(MONTH_COL).distinct().collect()]
        parts = [(f"build={_text(build)}, {MONTH_COL}=" + (f"DATE'{m}'" if m else "NULL"),
                  f"{path}/{MONTH_COL}={m or '__HIVE_DEFAULT_PARTITION__'}") for m in months]
    if parts:
        spark.sql(f"ALTER TABLE {builds}.{name} ADD IF NOT EXISTS "
                  + " ".join(f"PARTITION ({key}) LOCATION {_text(at)}" for key, at in parts))


def _show(spark: SparkSession, builds: str, build: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {builds}.published COMMENT 'The build that all tables show.' "
              f"AS SELECT {_text(build)} AS build")


def publish(spark: SparkSession, root: str, builds: str = "builds") -> None:
    """Let every table name of the current database show the build stored below ``root``.

    If this fails, all names go on showing the build before. Earlier builds stay
    registered, so publishing one of them again takes all names back to it. A
    temporary view of the session would hide a published name, so such views are
    dropped once the names have switched.
    """
    build = root.rstrip("/").rsplit("/", 1)[-1].removeprefix("build=")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {builds}")
    for name in TABLES:
        _register(spark, builds, name, build, f"{root}/{name}")
    if not spark.catalog.tableExists(f"{builds}.published"):
        _show(spark, builds, NO_BUILD)
    database = spark.catalog.currentDatabase()
    for name, meaning in TABLES.items():
        shown = [c for c in spark.table(f"{builds}.{name}").columns if c not in ("build", MONTH_COL)]
        described = ", ".join(f"`{c}` COMMENT {_text(column_description(name, c))}" for c in shown)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} ({described}) COMMENT {_text(meaning)} AS "
                  f"SELECT {', '.join(f'`{c}`' for c in shown)} FROM {builds}.{name} "
                  f"WHERE build = (SELECT build FROM {builds}.published)")
    _show(spark, builds, build)
    for name in TABLES:
        spark.catalog.dropTempView(name)


def described_columns(spark: SparkSession) -> DataFrame:
    """One row per column of the published tables, as the catalog describes them."""
    database = spark.catalog.currentDatabase()
    rows = [(name, at, column.name, column.dataType, spark.catalog.getTable(f"{database}.{name}").description,
             column.description)
            for name in TABLES for at, column in enumerate(spark.catalog.listColumns(f"{database}.{name}"), 1)]
    return spark.createDataFrame(rows, DESCRIPTION_SCHEMA).orderBy(F.col("table_name"), F.col("position"))
