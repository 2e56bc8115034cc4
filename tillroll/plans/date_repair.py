"""Find the true week of lines that arrived without a readable date.

A store's undated line belongs to one of the weeks its store is missing.
CPI and unemployment move slowly, so the line's values tell which: they are
compared with a straight line between the store's weeks around each gap.
Several lines and gaps of a store are matched together, at the least total
cost, and a line whose place is a toss-up is reported as ambiguous.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.assignment import assign

LINE = ["store_id", "source_file", "line_no"]
PLACES_SCHEMA = ("store_id long, missing_date date, source_file string, line_no long, cost double, "
                 "change double, entry double")


def expected_indicators(gaps: DataFrame, versions: DataFrame) -> DataFrame:
    """CPI and unemployment that each gap week should have, by days between the store's weeks around it.

    Gaps without a week on both sides that has both values are left out.
    """
    known = F.when(F.col("cpi").isNotNull() & F.col("unemployment_rate").isNotNull(),
                   F.struct(F.col("valid_from").alias("day"), "cpi", "unemployment_rate"))
    weeks = versions.select("store_id", F.col("valid_from").alias("day"), known.alias("known"), F.lit(False).alias("gap"))
    both = weeks.unionByName(gaps.select("store_id", F.col("missing_date").alias("day"), F.lit(True).alias("gap")),
                             allowMissingColumns=True)
    order = Window.partitionBy("store_id").orderBy("day")
    around = both.withColumns({
        "a": F.last("known", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "b": F.first("known", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))})
    part = F.datediff("day", "a.day") / F.datediff("b.day", "a.day")
    return (around.filter("gap and a is not null and b is not null")
            .select("store_id", F.col("day").alias("missing_date"),
                    *[(F.col(f"a.{c}") + part * (F.col(f"b.{c}") - F.col(f"a.{c}"))).alias(f"expected_{c}")
                      for c in ("cpi", "unemployment_rate")]))


def _fill_gaps(pairs: pd.DataFrame) -> pd.DataFrame:
    """The line that each gap week of one store gets, with the prices of other outcomes."""
    pairs = pairs.sort_values(["missing_date", "cost", "source_file", "line_no"], ignore_index=True)
    line = pairs.groupby(["source_file", "line_no"], sort=True).ngroup().to_numpy()
    gap, weeks = pd.factorize(pairs["missing_date"])
    found = assign(line, gap, pairs["cost"].to_numpy())
    first = pd.Series(np.arange(len(line))).groupby(line).first()
    taken = found.owner >= 0
    rows = pairs.loc[first.reindex(np.where(taken, found.owner, 0)).to_numpy()]
    return pd.DataFrame({
        "store_id": pairs["store_id"].iloc[0], "missing_date": weeks,
        "source_file": np.where(taken, rows["source_file"], None),
        "line_no": pd.Series(rows["line_no"].to_numpy(), dtype="Int64").where(taken),
        "cost": found.price, "change": found.change, "entry": found.entry})


def undated_lines(staged: DataFrame) -> DataFrame:
    return staged.filter("store_id is not null and partition_date is null")


def possible_weeks(staged: DataFrame, gaps: DataFrame, versions: DataFrame, most: float = 0.5) -> DataFrame:
    """The gap weeks that each undated line may take: store_id, source_file, line_no, missing_date, cost.

    The cost is the line's distance from the expected CPI plus that from the
    expected unemployment, at most ``most``.
    """
    cost = (F.abs(F.col("cpi") - F.col("expected_cpi"))
            + F.abs(F.col("unemployment_rate") - F.col("expected_unemployment_rate")))
    return (undated_lines(staged).join(expected_indicators(gaps, versions), "store_id").withColumn("cost", cost)
            .filter(F.col("cost") <= most).select(*LINE, "missing_date", "cost"))


def repair_missing_dates(staged: DataFrame, pairs: DataFrame, margin: float = 0.01) -> DataFrame:
    """One row per staged line with a store but no date: source_file, line_no, store_id, status, proposed_date, cost.

    ``pairs`` are the :func:`possible_weeks`, best stored, as they are read three
    times. A line is ``ambiguous`` if an equally large assignment, at most
    ``margin`` dearer in total, treats it differently; else ``proposed`` or
    ``unassigned``. Lines without both values are unassigned.

    A store's assignment only needs, for each gap, its cheapest lines: one more
    than the store has gaps. So a task never holds more than the square of a
    store's missing weeks, however many undated lines the store has; the other
    lines are judged by joining what entering each gap would cost.
    """
    # few rows that take long: with a number given, they aren't merged into one task for their small size
    spread = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "store_id")
    gaps_of_store = spread.groupBy("store_id").agg(F.count_distinct("missing_date").alias("gaps"))
    cheapest = Window.partitionBy("store_id", "missing_date").orderBy("cost", "source_file", "line_no")
    ranked = spread.withColumn("rank", F.row_number().over(cheapest)).join(gaps_of_store, "store_id")
    places = (ranked.filter("rank <= gaps + 1").select(*LINE, "missing_date", "cost")
              .groupBy("store_id").applyInPandas(_fill_gaps, PLACES_SCHEMA)
              .withColumnsRenamed({"source_file": "owner_file", "line_no": "owner_line", "cost": "price"}))

    owns = (F.col("owner_file") == F.col("source_file")) & (F.col("owner_line") == F.col("line_no"))
    judged = (pairs.join(places, ["store_id", "missing_date"]).groupBy(*LINE)
              .agg(F.max(F.when(owns, F.struct("missing_date", "price", "change"))).alias("own"),
                   F.min(F.col("cost") + F.col("entry")).alias("entry")))
    at_most = margin + 1e-9  # a tie at the margin counts, whatever the rounding
    extra = F.when(F.col("own").isNotNull(), F.col("own.change")).otherwise(F.col("entry"))
    status = (F.when(extra <= at_most, "ambiguous").when(F.col("own").isNotNull(), "proposed")
              .otherwise("unassigned"))
    proposed = F.col("status") == "proposed"
    return (undated_lines(staged).select(*LINE).join(judged, LINE, "left").withColumn("status", status)
            .select("source_file", "line_no", "store_id", "status",
                    F.when(proposed, F.col("own.missing_date")).alias("proposed_date"),
                    F.when(proposed, F.col("own.price")).alias("cost")))


def with_repaired_dates(staged: DataFrame, repairs: DataFrame) -> DataFrame:
    """All staged lines, undated ones with their proposed week; ``is_date_recovered`` still marks them."""
    found = repairs.filter("proposed_date is not null").select("source_file", "line_no", "proposed_date")
    return (staged.join(found, ["source_file", "line_no"], "left")
            .withColumn("partition_date", F.coalesce("partition_date", "proposed_date")).select(*staged.columns))
