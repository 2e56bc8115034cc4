"""Publishing built tables by name, and the store buckets that marts are made from."""

import pytest
from compare import diff_rows
from feed import panel, series

from tillroll.panel import Panel
from tillroll.plans import build, catalog, descriptions

KEPT = {name: attr for name, attr in build.TABLES.items() if name != "sales_fact"}


@pytest.fixture(scope="module")
def builds(spark, tmp_path_factory):
    """Two builds, the second with a store more, and what each was built from."""
    found = []
    for stores in (1, 2):
        folder = str(tmp_path_factory.mktemp("tables"))
        rows = [r for s in range(stores) for r in
                series(str(s + 1), "2019-02-01", [100 + 7 * (i % 5) + s for i in range(20)])]
        rows.append(rows[0][:4] + (None, "no date") + rows[0][6:])
        rows[-1] = ("undated.csv", *rows[-1][1:])
        made = panel(spark, rows)
        made.feed.write.parquet(f"{folder}/weekly_feed.parquet")
        made.regions.write.parquet(f"{folder}/store_regions.parquet")
        build.build_warehouse(spark, folder, f"{folder}/out", view=False)
        found.append((build.built_root(spark, f"{folder}/out"), folder))
    return found


def names_show(spark, folder):
    p = Panel(spark, folder)
    for name, attr in KEPT.items():
        want = getattr(p, attr)
        got = spark.table(name)
        assert got.columns == want.columns, name
        assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]), name
    assert spark.table("sales_fact").drop("loaded_at").exceptAll(p.fact.drop("loaded_at")).count() == 0
    assert spark.table("sales_fact").count() == p.staged.count()
    assert spark.table("store_regions").count() == p.regions.count()


def test_names_switch_together_and_stay_if_publishing_fails(spark, builds, monkeypatch):
    (first, first_tables), (second, second_tables) = builds
    catalog.publish(spark, first)
    names_show(spark, first_tables)

    with monkeypatch.context() as m:
        register = catalog._register

        def fail_late(spark, builds, name, *rest):
            if name == "unemployment_resilience":
                raise OSError("made-up failure")
            register(spark, builds, name, *rest)

        m.setattr(catalog, "_register", fail_late)
        with pytest.raises(OSError):
            catalog.publish(spark, second)
    names_show(spark, first_tables)

    catalog.publish(spark, second)
    names_show(spark, second_tables)
    before = catalog.described_columns(spark).collect()
    catalog.publish(spark, second)
    assert catalog.described_columns(spark).collect() == before
    plan = spark.table("sales_fact")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(build" in plan and "Subquery" not in plan


def test_every_column_is_described(spark, builds):
    catalog.publish(spark, builds[0][0])
    rows = catalog.described_columns(spark).collect()
    assert {r.table_name for r in rows} == {"store_regions", *build.TABLES}
    assert all(r.table_description.strip() and r.column_description.strip() for r in rows)
    assert {c for r in rows for c in [r.column_name]} == set(descriptions.COLUMNS)
    fact = [(r.position, r.column_name, r.data_type) for r in rows if r.table_name == "sales_fact"]
    assert fact[0] == (1, "sales_sk", "bigint") and fact[-1] == (10, "loaded_at", "timestamp")


@pytest.mark.parametrize("attr", ["versions", "anomalies", "comebacks", "fuel", "resilience"])
def test_tables_per_store_need_no_shuffle_over_a_stored_build(spark, builds, attr):
    root, folder = builds[1]
    stored = build.built_panel(spark, folder, root)
    fresh = Panel(spark, folder)
    fresh.staged_keyed = stored.staged_keyed
    frame = getattr(fresh, attr)
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(store_id" not in plan and "Bucketed: true" in plan
    want = getattr(Panel(spark, folder), attr)
    assert not diff_rows([tuple(r) for r in frame.collect()], [tuple(r) for r in want.collect()])
