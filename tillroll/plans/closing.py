"""Close a delivery week: from its lines to published tables, checks and extracts in one run.

The stored warehouse consists of tables that are merged into by partition. A close adds
the lines delivered since the last one to each of them:

1. land the lines, 2. reconcile their files with the manifest, 3. stage them, replacing the
store-weeks they restate, 4. update the store dimension, 5. rewrite the fact months they
touch, 6. score their stores again in all marts, 7. run the declared checks, 8. write the
extracts, 9. report every figure that is new or restated.

The steps are recorded in a journal, and readers see their merges only when the last one
is done: all tables move to the new week together. A stopped run can be started again; it
skips what is recorded and ends with the same tables. A week that is already closed isn't
closed again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.journal import Journal
from tillroll.operators.upsert import RunView, read_upserted, upsert_partitions
from tillroll.panel import Panel
from tillroll.plans import build, deliveries, dimension, quality, staging, warehouse
from tillroll.sources.extracts import export_extracts

BATCH_COL, MONTH_COL = "batch", deliveries.CURRENT_PART
REPORT_COLUMNS = ["source_file", "line_no", "store_id", "partition_date", "sales", "previous_sales", "change"]


def run_name(batch: int) -> str:
    return f"batch-{batch:012d}"


def store_week_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Each newly staged store-week beside the figure it had: new, restated or repeated."""
    now = after.where("store_id is not null and partition_date is not null").select(
        "source_file", "line_no", "store_id", "partition_date", F.col("raw_weekly_sales_amount").alias("sales"))
    if before is None:
        return now.withColumns({"previous_sales": F.lit(None).cast("double"), "change": F.lit("new")})
    previous = before.groupBy("store_id", "partition_date").agg(
        F.max(F.struct("source_file", "raw_weekly_sales_amount")).alias("last"))
    sales = F.col("last.raw_weekly_sales_amount")
    return (now.join(previous, ["store_id", "partition_date"], "left").withColumns({
        "previous_sales": sales,
        "change": F.when(F.col("last").isNull(), "new").when(F.col("sales").eqNullSafe(sales), "repeated")
        .otherwise("restated")}).select(*REPORT_COLUMNS))


class WeeklyClose:
    """One run over a stored warehouse; ``lines`` are the delivered lines it adds."""

    def __init__(self, spark: SparkSession, root: str, batch: int, lines: DataFrame, manifest: DataFrame,
                 regions: DataFrame):
        self.spark, self.root, self.batch = spark, root, batch
        self.lines, self.manifest, self.regions = lines, manifest, regions
        self.journal = Journal(spark, f"{root}/journal")
        self.run = run_name(batch)
        self.before, self.view = self.journal.view(), self.journal.view(self.run)

    def _merge(self, table: str, part_col: str, new: DataFrame, merge: Callable) -> None:
        upsert_partitions(self.spark, f"{self.root}/{table}", part_col, new, merge, self.view)

    def _added(self) -> DataFrame:
        """The lines of this run, as landed."""
        return (read_upserted(self.spark, f"{self.root}/landed", BATCH_COL, self.view)
                .join(F.broadcast(self.lines.select(_batch_part().alias(BATCH_COL)).distinct()), BATCH_COL, "left_semi")
                .select(*deliveries.LANDED_COLUMNS))

    def _months(self, view: RunView) -> DataFrame:
        """Staged rows of the months that this run's lines fall in."""
        months = deliveries.with_week_month(staging.parse_keys(self._added())).select(MONTH_COL).distinct()
        return read_upserted(self.spark, f"{self.root}/stage_sales", MONTH_COL, view).join(
            F.broadcast(months), MONTH_COL, "left_semi")

    def land(self) -> None:
        self._merge("landed", BATCH_COL, self.lines.select(*deliveries.LANDED_COLUMNS, _batch_part().alias(BATCH_COL)),
                    lambda old, new: (new if old is None else old.unionByName(new))
                    .dropDuplicates(["source_file", "line_no"]))

    def reconcile(self) -> None:
        batches = self.lines.select("batch_id").distinct()
        listed = self.manifest.join(F.broadcast(batches), "batch_id", "left_semi")
        found = deliveries.validate_deliveries(self.lines, listed)
        self._merge("reconciliation", BATCH_COL, found.withColumn(BATCH_COL, _batch_part()), lambda _old, new: new)

    def stage(self) -> None:
        new = deliveries.with_week_month(staging.parse_lines(self._added()))
        self._merge("stage_sales", MONTH_COL, new.select(*staging.STAGE_COLUMNS, MONTH_COL), deliveries.merge_current)

    def update_dimension(self) -> None:
        keyed = staging.stage_keyed(self._added())
        dimension.apply_to_versions(self.spark, keyed, self.regions, f"{self.root}/store_versions", self.view)

    def rewrite_fact(self) -> None:
        fact = warehouse.sales_fact_by_key(self._months(self.view), self.journal.start(self.run))
        self._merge("sales_fact", MONTH_COL, deliveries.with_week_month(fact), lambda _old, new: new)

    def score_stores(self) -> None:
        staged = _read_staged(self.spark, self.root, self.view)
        build.refresh_from_staged(self.spark, staged, self._added(), f"{self.root}/marts", self.view)
        whole = Panel(self.spark, "")
        whole.staged = staged
        self._merge("trading_calendar", build.WHOLE, whole.calendar.withColumn(build.WHOLE, F.lit("all")),
                    lambda _old, new: new)

    def check(self) -> None:
        tables = build.named_tables(closed_panel(self.spark, self.root, self.regions, self.view))
        self._store_report("quality_report", quality.quality_report(tables))

    def report(self) -> None:
        added = self._months(self.view).where(F.col("batch_id") == self.batch)
        before = self._months(self.before) if self.before.finished else None
        self._store_report("changes", store_week_changes(before, added))

    def export(self, extracts: Callable[[Panel], dict[str, DataFrame]]) -> None:
        """Write the extracts to a new folder; a failed one stops the run before anything is published."""
        folder = f"{self.root}/extracts/{self.run}-{uuid.uuid4().hex[:12]}"
        frames = extracts(closed_panel(self.spark, self.root, self.regions, self.view))
        written = export_extracts(self.spark, frames, folder)
        failed = [r.extract_name for r in written.where("status != 'ok'").collect()]
        if failed:
            raise RuntimeError(f"extracts failed: {', '.join(failed)}")
        self._store_report("extracts_written", written.withColumn("folder", F.lit(folder)))

    def _store_report(self, table: str, rows: DataFrame) -> None:
        """Keep what a step reports about this batch; a repeated step replaces its rows."""
        part = F.lit(_part_of(self.batch))
        self._merge(table, BATCH_COL, rows.withColumn(BATCH_COL, part), lambda _old, new: new)


def _part_of(batch: int) -> str:
    """Partition value of a delivery batch; the leading letter keeps it text."""
    return f"b{batch}"


def _batch_part():
    return F.concat(F.lit("b"), F.col("batch_id").cast("string"))


def read_report(spark: SparkSession, root: str, table: str, batch: int) -> DataFrame:
    """What the close of a batch reported: its quality_report, extracts_written or changes."""
    rows = read_upserted(spark, f"{root}/{table}", BATCH_COL, Journal(spark, f"{root}/journal").view())
    return rows.where(F.col(BATCH_COL) == _part_of(batch)).drop(BATCH_COL)


def _read_staged(spark: SparkSession, root: str, view: RunView) -> DataFrame:
    return read_upserted(spark, f"{root}/stage_sales", MONTH_COL, view).select(*staging.STAGE_COLUMNS)


def closed_panel(spark: SparkSession, root: str, regions: DataFrame, view: RunView | None = None) -> Panel:
    """The stored tables as of the last finished close (or as ``view`` sees them)."""
    view = view or Journal(spark, f"{root}/journal").view()
    panel = Panel(spark, root)
    panel.regions = regions
    build.read_from_staged(panel, _read_staged(spark, root, view))
    panel.versions = dimension.read_versions(spark, f"{root}/store_versions", view)
    panel.calendar = read_upserted(spark, f"{root}/trading_calendar", build.WHOLE, view).drop(build.WHOLE)
    panel.fact = read_upserted(spark, f"{root}/sales_fact", MONTH_COL, view).select(*warehouse.FACT_COLUMNS)
    for name in ["monthly_sales", *build.STORE_MARTS]:
        setattr(panel, build.TABLES[name], build.read_store_mart(spark, f"{root}/marts", name, view))
    return panel


def close_week(spark: SparkSession, feed: DataFrame, manifest: DataFrame, regions: DataFrame, root: str, batch: int,
               extracts: Callable[[Panel], dict[str, DataFrame]] | None = None) -> DataFrame:
    """Add the lines up to ``batch`` that no earlier close has added, and report the batch's store-weeks.

    ``extracts`` names the results that are written as CSV. Without it only the tables are
    brought up to date, as when a warehouse is first filled. Returns one row per staged row of the
    batch that has a store and a date, with the figure it replaces.
    """
    journal = Journal(spark, f"{root}/journal")
    closed = [run for run in journal.finished_runs() if run >= run_name(batch)]
    if not closed:
        journal.start(run_name(batch))
        last = max((int(run.removeprefix("batch-")) for run in journal.finished_runs()), default=None)
        lines = feed.where(F.col("batch_id") <= batch)
        if last is not None:
            lines = lines.where(F.col("batch_id") > last)
        run = WeeklyClose(spark, root, batch, lines, manifest, regions)
        steps = {"land": run.land, "reconcile": run.reconcile, "stage": run.stage, "dimension": run.update_dimension,
                 "fact": run.rewrite_fact, "marts": run.score_stores}
        if extracts:
            steps |= {"checks": run.check, "extracts": lambda: run.export(extracts), "changes": run.report}
        journal.carry_out(run.run, steps)
    if not extracts:
        return no_changes(spark)
    return read_report(spark, root, "changes", batch).select(*REPORT_COLUMNS)


def no_changes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "source_file string, line_no long, store_id long, partition_date date, "
                                     "sales double, previous_sales double, change string")
