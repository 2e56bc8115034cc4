"""A lazily built view of the retail model over one tables folder.

``Panel`` names each intermediate table of the model (staging, dimension,
calendar, fact, marts) once, so a job is a short composition and every
DataFrame is built from the same plan pieces. Nothing here runs a Spark
action; each property only builds a logical plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import marts, staging, warehouse
from tillroll.sources import tables


class Panel:
    def __init__(self, spark: SparkSession, tables_dir: str, loaded_at=None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.loaded_at = loaded_at

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.tables_dir, name)

    @cached_property
    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.tables_dir)

    @cached_property
    def regions(self) -> DataFrame:
        return tables.read_regions(self.spark, self.tables_dir)

    # staging -----------------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_sales(self.feed)

    @cached_property
    def staged_keyed(self) -> DataFrame:
        return staging.stage_keyed(self.feed)

    @cached_property
    def staged_valid_keyed(self) -> DataFrame:
        return self.staged_keyed.filter(~F.col("is_invalid_sales"))

    # warehouse ---------------------------------------------------------
    @cached_property
    def versions(self) -> DataFrame:
        return warehouse.store_versions(self.staged_keyed, self.regions)

    @cached_property
    def calendar(self) -> DataFrame:
        return warehouse.trading_calendar(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact as the analyses read it: version keys resolved by definition."""
        return warehouse.sales_fact_by_key(self.staged, self.loaded_at)

    @cached_property
    def fact_joined(self) -> DataFrame:
        """The fact keyed through the as-of join against the store dimension."""
        return warehouse.sales_fact(self.staged, self.versions, self.loaded_at)

    @cached_property
    def scored(self) -> DataFrame:
        """Valid keyed fact rows with their version's attributes, the marts' input.

        Built from keyed staged rows only, so the store partitioning of
        staging carries into the marts' windows without another exchange.
        """
        return warehouse.with_own_version(self.staged_keyed).filter(~F.col("is_invalid_sales"))

    # marts -------------------------------------------------------------
    @cached_property
    def monthly(self) -> DataFrame:
        return marts.monthly_sales(self.fact)

    @cached_property
    def growth(self) -> DataFrame:
        return marts.monthly_growth(self.fact, self.monthly)

    @cached_property
    def growth_rows(self) -> DataFrame:
        return marts.growth_rows(self.fact)

    @cached_property
    def fuel_rows(self) -> DataFrame:
        return marts.fuel_rows(self.scored)

    @cached_property
    def anomalies(self) -> DataFrame:
        return marts.sales_anomalies(self.scored)

    @cached_property
    def comebacks(self) -> DataFrame:
        return marts.comeback_events(self.scored)

    @cached_property
    def fuel(self) -> DataFrame:
        return marts.fuel_response(self.scored)

    @cached_property
    def resilience(self) -> DataFrame:
        return marts.unemployment_resilience(self.scored)
