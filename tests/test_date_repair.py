"""Assigning undated lines to missing weeks, against trying every assignment."""

import datetime as dt
import itertools
import random
import tempfile

import numpy as np
import pytest
from feed import fridays, line, panel

from tillroll.operators.assignment import assign
from tillroll.plans import analyses
from tillroll.plans.build import read_from_staged
from tillroll.plans.date_repair import possible_weeks, repair_missing_dates, with_repaired_dates
from tillroll.sources.sinks import stash


def every_assignment(costs: dict, lines: int, gaps: int) -> list[tuple[float, tuple]]:
    """(total cost, gap of each line or None) of all assignments with the most lines."""
    found = []
    for fate in itertools.product([None, *range(gaps)], repeat=lines):
        used = [(i, g) for i, g in enumerate(fate) if g is not None]
        if len({g for _, g in used}) == len(used) and all(p in costs for p in used):
            found.append((len(used), sum(costs[p] for p in used), fate))
    most = max(n for n, _, _ in found)
    return sorted(((c, f) for n, c, f in found if n == most), key=lambda x: x[0])


@pytest.mark.parametrize("seed", range(60))
def test_assignment_and_runner_up_equal_brute_force(seed):
    rng = random.Random(seed)
    lines, gaps = rng.randint(1, 5), rng.randint(1, 4)
    # coarse costs make ties
    costs = {(i, g): rng.randint(0, 6) / 8 for i in range(lines) for g in range(gaps) if rng.random() < 0.7}
    costs[0, gaps - 1] = costs[lines - 1, 0] = 0.25
    pairs = sorted(costs)
    found = assign(np.array([i for i, _ in pairs]), np.array([g for _, g in pairs]), np.array([costs[p] for p in pairs]))
    fate = [None] * lines
    for g, i in enumerate(found.owner):
        if i >= 0:
            fate[i] = g
    choices = every_assignment(costs, lines, gaps)
    assert (pytest.approx(choices[0][0]), tuple(fate)) in choices
    for i in range(lines):
        other = min((c for c, f in choices if f[i] != fate[i]), default=np.inf) - choices[0][0]
        mine = (found.change[fate[i]] if fate[i] is not None
                else min((costs[i, g] + found.entry[g] for g in range(gaps) if (i, g) in costs), default=np.inf))
        assert mine == pytest.approx(other)


def repaired(spark, folder, missing, undated):
    """Statuses by line of a store whose CPI rises by one a week, without the ``missing`` weeks."""
    weeks = fridays("2019-02-01", 9)
    rows = [line(date=d, cpi=str(100 + i), source_file="dated.csv", line_no=i)
            for i, d in enumerate(weeks) if i not in missing]
    rows += [line(date=None, cpi=cpi, source_file="undated.csv", line_no=i) for i, cpi in enumerate(undated)]
    p = panel(spark, rows)
    folder = tempfile.mkdtemp(dir=folder)
    read_from_staged(p, stash(p.staged, f"{folder}/staged"))
    pairs = possible_weeks(p.staged, analyses.cadence_gaps(p.staged_keyed), p.versions)
    found = stash(repair_missing_dates(p.staged, stash(pairs, f"{folder}/pairs")), f"{folder}/found")
    return p, found, {r.line_no: (r.status, r.proposed_date, r.cost and round(r.cost, 6)) for r in found.collect()}


def test_several_lines_find_their_gaps(spark, tmp_path):
    week = lambda i: dt.date(2019, 2, 1) + dt.timedelta(days=7 * i)
    p, found, got = repaired(spark, tmp_path, {2, 3, 6}, ["103.1", "102.2", "106", None, "150", "not a number"])
    none = ("unassigned", None, None)
    assert got == {0: ("proposed", week(3), 0.1), 1: ("proposed", week(2), 0.2), 2: ("proposed", week(6), 0.0),
                   3: none, 4: none, 5: none}
    filled = with_repaired_dates(p.staged, found)
    assert filled.columns == p.staged.columns and filled.count() == p.staged.count() == 12
    assert {(r.line_no, r.partition_date, r.is_date_recovered)
            for r in filled.filter("source_file = 'undated.csv' and partition_date is not null").collect()} == {
        (0, week(3), True), (1, week(2), True), (2, week(6), True)}


def test_toss_ups_are_ambiguous(spark, tmp_path):
    *_, got = repaired(spark, tmp_path, {2, 6}, ["102.1", "101.9", "102.4", "106.2"])
    assert [got[i][0] for i in range(4)] == ["ambiguous", "ambiguous", "unassigned", "proposed"]


def test_many_lines_for_one_gap_and_no_gap(spark, tmp_path):
    *_, got = repaired(spark, tmp_path, {4}, [str(104.01 + i / 50) for i in range(20)])
    assert got.pop(0)[0] == "proposed" and {s for s, *_ in got.values()} == {"unassigned"}
    *_, got = repaired(spark, tmp_path, set(), ["104"])
    assert got == {0: ("unassigned", None, None)}
    *_, got = repaired(spark, tmp_path, {4}, [])
    assert got == {}


def test_stores_are_assigned_in_many_tasks(spark):
    """The pairs of all stores are a small table, which must not end in one task."""
    pairs = spark.createDataFrame([(s, "a.csv", s, dt.date(2024, 1, 5), 0.1) for s in range(200)],
                                  "store_id long, source_file string, line_no long, missing_date date, cost double")
    staged = pairs.selectExpr("store_id", "source_file", "line_no", "cast(null as date) as partition_date")
    found = repair_missing_dates(staged, pairs)
    assert found.filter("status = 'proposed'").count() == 200
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan[plan.index("FlatMapGroupsInPandas"):]
