"""A journal of runs that change several tables together.

A run consists of named steps. Each finished step is one entry, written as one file, and
the last entry finishes the run. Readers count only the merges of finished runs, so all
tables of a run change at the same moment. A run that was stopped is started again under
the same name: recorded steps are skipped, and the one that was under way is repeated.
Steps must therefore give the same result if they run twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillroll.operators.upsert import RunView, path_exists

ENTRY_SCHEMA = "run string, step string, recorded_at timestamp"
STARTED, FINISHED = "started", "finished"


class Journal:
    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def _entries(self, wanted: str, **values: str) -> list:
        if not path_exists(self._spark, self._path):
            return []
        entries = self._spark.read.schema(ENTRY_SCHEMA).parquet(self._path)
        for column, value in values.items():
            entries = entries.where(F.col(column) == value)
        return [r[0] for r in entries.groupBy(wanted).agg(F.min("recorded_at")).orderBy(wanted).collect()]

    def finished_runs(self) -> tuple[str, ...]:
        """Names of the finished runs, in order of their names; one entry for each run there ever was."""
        return tuple(self._entries("run", step=FINISHED))

    def record(self, run: str, step: str) -> None:
        (self._spark.createDataFrame([(run, step, dt.datetime.now())], ENTRY_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self._path))

    def start(self, run: str) -> dt.datetime:
        """When the run first started; a run that is started again keeps its time."""
        times = self._entries("recorded_at", run=run, step=STARTED)
        if not times:
            self.record(run, STARTED)
            times = self._entries("recorded_at", run=run, step=STARTED)
        return times[0]

    def view(self, run: str | None = None) -> RunView:
        """The tables as finished runs left them, with what ``run`` has added so far."""
        return RunView(self.finished_runs(), run)

    def carry_out(self, run: str, steps: dict[str, Callable[[], None]]) -> None:
        """Do the steps that the journal doesn't hold yet, in order, then finish the run."""
        done = set(self._entries("step", run=run))
        for name, action in steps.items():
            if name not in done:
                action()
                self.record(run, name)
        if FINISHED not in done:
            self.record(run, FINISHED)
