"""One function per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Every job
builds its plan from those tables through ``Panel``; nothing is collected.
Jobs that store tables (warehouse build, extracts, landing, streaming) write
below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.panel import Panel
from tillroll.plans import (analyses, audits, build, catalog, closing, dashboard, date_repair, deliveries, dimension,
                            explanations, extracts, quality, side_feeds, staging, store_trends)
from tillroll.plans.warehouse import FACT_COLUMNS, versions_as_of
from tillroll.session import ensure_checkpoint_dir, work_dir
from tillroll.sources import sinks
from tillroll.sources.extracts import TAILS_SCHEMA, read_extract, write_extract
from tillroll.sources.extracts import export_extracts as export
from tillroll.sources.tables import table_path


def _p(spark: SparkSession, tables_dir: str) -> Panel:
    return Panel(spark, tables_dir)


def _once(df: DataFrame, name: str) -> DataFrame:
    """A table that a report reads several times, computed once."""
    return sinks.stash(df, work_dir(df.sparkSession, name))


def _stored_dimension(spark, tables_dir, purpose: str) -> Panel:
    """A panel whose staging and store dimension are stored, each before the next table is made from it.

    In one plan with the as-of join, a task would hold the sorts of all three at once.
    """
    p, root = _p(spark, tables_dir), work_dir(spark, purpose)
    build.read_from_staged(p, sinks.stash(p.staged, f"{root}/staged"))
    p.versions = sinks.stash(p.versions, f"{root}/versions")
    return p


def _warehouse_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where this session keeps the warehouse built from ``tables_dir``; changed input files have one of their own."""
    paths = [table_path(tables_dir, name) for name in ("weekly_feed", "store_regions")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    digest = hashlib.sha256(f"{tables_dir} {state[0]} {state[1]}".encode()).hexdigest()
    return f"{ensure_checkpoint_dir(spark)}/tillroll/warehouse-{digest[:12]}"


def _built(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the stored warehouse; builds it first if there is none."""
    out_dir = _warehouse_dir(spark, tables_dir)
    if build.built_root(spark, out_dir) is None:
        build.build_warehouse(spark, tables_dir, out_dir)
    return build.built_root(spark, out_dir)


# --- staging and warehouse ---------------------------------------------------
def stage_sales(spark, tables_dir) -> DataFrame:
    return staging.publish_view(_p(spark, tables_dir).staged, "stage_sales")


def store_versions(spark, tables_dir) -> DataFrame:
    """The store dimension, stored clustered by store."""
    path = work_dir(spark, "store_versions")
    sinks.write_clustered(_p(spark, tables_dir).versions, path)
    return spark.read.parquet(path)


def trading_calendar(spark, tables_dir) -> DataFrame:
    return _p(spark, tables_dir).calendar


def sales_fact(spark, tables_dir) -> DataFrame:
    """The fact keyed to the store dimension as of each week, stored by month and clustered by store."""
    path = work_dir(spark, "sales_fact")
    sinks.write_partitioned(_stored_dimension(spark, tables_dir, "fact_input").fact_joined, path)
    return sinks.read_partitioned(spark, path).select(*FACT_COLUMNS)


# --- marts -------------------------------------------------------------------
def monthly_sales(spark, tables_dir) -> DataFrame:
    return _p(spark, tables_dir).monthly


def monthly_growth(spark, tables_dir) -> DataFrame:
    return _p(spark, tables_dir).growth


def sales_anomalies(spark, tables_dir) -> DataFrame:
    return _p(spark, tables_dir).anomalies


def comeback_events(spark, tables_dir) -> DataFrame:
    return _p(spark, tables_dir).comebacks


def fuel_response(spark, tables_dir) -> DataFrame:
    return _p(spark, tables_dir).fuel


def unemployment_resilience(spark, tables_dir) -> DataFrame:
    return _p(spark, tables_dir).resilience


# --- reporting extracts ------------------------------------------------------
def high_unemployment_weeks(spark, tables_dir) -> DataFrame:
    return extracts.high_unemployment_weeks(_p(spark, tables_dir).resilience)


def comeback_extremes(spark, tables_dir) -> DataFrame:
    return extracts.comeback_extremes(_once(_p(spark, tables_dir).comebacks, "comebacks"))


def anomaly_tails(spark, tables_dir) -> DataFrame:
    return extracts.anomaly_tails(_p(spark, tables_dir).anomalies)


def spike_weeks(spark, tables_dir) -> DataFrame:
    return extracts.spike_weeks(_p(spark, tables_dir).anomalies)


def fuel_spike_weeks(spark, tables_dir) -> DataFrame:
    return extracts.fuel_spike_weeks(_p(spark, tables_dir).fuel)


def network_kpis(spark, tables_dir) -> DataFrame:
    return extracts.network_kpis(_p(spark, tables_dir).fact)


def like_for_like(spark, tables_dir) -> DataFrame:
    return extracts.like_for_like(_p(spark, tables_dir).fact)


def weekly_trend(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return extracts.weekly_trend(p.fact, p.calendar)


def top_stores(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return extracts.top_stores(p.fact, p.regions)


def quality_log(spark, tables_dir) -> DataFrame:
    return extracts.quality_log(_p(spark, tables_dir).fact)


def extract_frames(p: Panel) -> dict[str, DataFrame]:
    """The ten reporting extracts, by name."""
    return {
        "high_unemployment_weeks": extracts.high_unemployment_weeks(p.resilience),
        "comeback_extremes": extracts.comeback_extremes(p.comebacks),
        "anomaly_tails": extracts.anomaly_tails(p.anomalies),
        "spike_weeks": extracts.spike_weeks(p.anomalies),
        "fuel_spike_weeks": extracts.fuel_spike_weeks(p.fuel),
        "network_kpis": extracts.network_kpis(p.fact),
        "like_for_like": extracts.like_for_like(p.fact),
        "weekly_trend": extracts.weekly_trend(p.fact, p.calendar),
        "top_stores": extracts.top_stores(p.fact, p.regions),
        "quality_log": extracts.quality_log(p.fact),
    }


# --- audits ------------------------------------------------------------------
def source_audit(spark, tables_dir) -> DataFrame:
    return audits.source_audit(_p(spark, tables_dir).staged)


def weekday_cadence(spark, tables_dir) -> DataFrame:
    return audits.weekday_cadence(_p(spark, tables_dir).staged)


def _dual(p: Panel) -> DataFrame:
    return audits.dual_frame_scores(p.staged_valid_keyed)


def dual_frame_scores(spark, tables_dir) -> DataFrame:
    return _dual(_p(spark, tables_dir))


def frame_sensitivity(spark, tables_dir) -> DataFrame:
    return audits.frame_sensitivity(_dual(_p(spark, tables_dir)))


def dominant_weeks(spark, tables_dir) -> DataFrame:
    return audits.dominant_weeks(_dual(_p(spark, tables_dir)))


def top_spikes(spark, tables_dir) -> DataFrame:
    return audits.top_spikes(_dual(_p(spark, tables_dir)))


def negative_anomalies(spark, tables_dir) -> DataFrame:
    return audits.negative_anomalies(_dual(_p(spark, tables_dir)))


def baseline_maturity(spark, tables_dir) -> DataFrame:
    return audits.baseline_maturity(_dual(_p(spark, tables_dir)))


def top_comebacks_absolute(spark, tables_dir) -> DataFrame:
    return audits.top_comebacks_absolute(_p(spark, tables_dir).comebacks)


def top_comebacks_relative(spark, tables_dir) -> DataFrame:
    return audits.top_comebacks_relative(_p(spark, tables_dir).comebacks)


def worst_comebacks(spark, tables_dir) -> DataFrame:
    return audits.worst_comebacks(_p(spark, tables_dir).comebacks)


def ranking_size_bias(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return audits.ranking_size_bias(_once(audits.store_totals(p.staged), "store_totals"), _once(p.comebacks, "comebacks"))


def fuel_evidence(spark, tables_dir) -> DataFrame:
    return audits.fuel_evidence(_p(spark, tables_dir).fuel)


def fuel_scorecard(spark, tables_dir) -> DataFrame:
    return audits.fuel_scorecard(_p(spark, tables_dir).fuel)


def severe_fuel_weeks(spark, tables_dir) -> DataFrame:
    return audits.severe_fuel_weeks(_p(spark, tables_dir).fuel)


def fuel_resilient_stores(spark, tables_dir) -> DataFrame:
    return audits.fuel_resilient_stores(_p(spark, tables_dir).fuel)


def resilience_leaders(spark, tables_dir) -> DataFrame:
    return audits.resilience_leaders(_p(spark, tables_dir).resilience)


def store_resilience(spark, tables_dir) -> DataFrame:
    return audits.store_resilience(_p(spark, tables_dir).scored)


def headline_kpis(spark, tables_dir) -> DataFrame:
    return audits.headline_kpis(_p(spark, tables_dir).staged)


def yearly_sales(spark, tables_dir) -> DataFrame:
    return audits.yearly_sales(_p(spark, tables_dir).staged)


def season_totals(spark, tables_dir) -> DataFrame:
    return audits.season_totals(_p(spark, tables_dir).staged)


def holiday_uplift(spark, tables_dir) -> DataFrame:
    return audits.holiday_uplift(_p(spark, tables_dir).staged)


def excluded_weeks(spark, tables_dir) -> DataFrame:
    return audits.excluded_weeks(_p(spark, tables_dir).staged)


# --- checks ------------------------------------------------------------------
def check_staging_not_null(spark, tables_dir) -> DataFrame:
    return quality.check_staging_not_null(_p(spark, tables_dir).staged)


def check_store_week_grain(spark, tables_dir) -> DataFrame:
    return quality.check_store_week_grain(_p(spark, tables_dir).staged)


def check_friday_dates(spark, tables_dir) -> DataFrame:
    return quality.check_friday_dates(_p(spark, tables_dir).staged)


def check_seed_references(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return quality.check_seed_references(p.staged, p.regions)


def check_fact_references(spark, tables_dir) -> DataFrame:
    p = _stored_dimension(spark, tables_dir, "fact_references")
    return quality.check_fact_references(p.fact_joined, p.versions)


def check_version_keys(spark, tables_dir) -> DataFrame:
    return quality.check_version_keys(_p(spark, tables_dir).versions)


def check_accepted_values(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return quality.check_accepted_values(p.staged, p.regions, p.anomalies, _once(p.fuel_rows, "fuel_rows"))


def check_ranges(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return quality.check_ranges(p.calendar, p.monthly)


def check_star_schema(spark, tables_dir) -> DataFrame:
    """Grain, key, dates, codes and regions of the stored fact and dimension."""
    p = build.built_panel(spark, tables_dir, _built(spark, tables_dir))
    return quality.check_star_schema(p.fact, p.versions, p.calendar)


def _materialised(spark, tables_dir, purpose) -> Panel:
    root = work_dir(spark, purpose)
    return build.materialise(spark, tables_dir, lambda name, df: sinks.stash(df, f"{root}/{name}"))


def quality_report(spark, tables_dir) -> DataFrame:
    """The check suite over freshly built tables, each materialised once."""
    return quality.quality_report(build.named_tables(_materialised(spark, tables_dir, "checked")))


# --- dashboard figures -------------------------------------------------------
def like_for_like_growth(spark, tables_dir) -> DataFrame:
    return dashboard.like_for_like_growth(like_for_like(spark, tables_dir))


def fuel_headline(spark, tables_dir) -> DataFrame:
    return dashboard.fuel_headline(fuel_spike_weeks(spark, tables_dir))


def comeback_leaderboard(spark, tables_dir) -> DataFrame:
    return dashboard.comeback_leaderboard(comeback_extremes(spark, tables_dir))


def broad_spike_weeks(spark, tables_dir) -> DataFrame:
    return dashboard.broad_spike_weeks(spike_weeks(spark, tables_dir))


def resilience_bands(spark, tables_dir) -> DataFrame:
    return dashboard.resilience_bands(high_unemployment_weeks(spark, tables_dir))


def fuel_points(spark, tables_dir) -> DataFrame:
    return dashboard.fuel_points(fuel_spike_weeks(spark, tables_dir))


def anomaly_points(spark, tables_dir) -> DataFrame:
    return dashboard.anomaly_points(anomaly_tails(spark, tables_dir))


def quality_issues(spark, tables_dir) -> DataFrame:
    return dashboard.quality_issues(quality_log(spark, tables_dir))


# --- further analyses --------------------------------------------------------
def cadence_gaps(spark, tables_dir) -> DataFrame:
    return analyses.cadence_gaps(_p(spark, tables_dir).staged_keyed)


def date_repair_candidates(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return analyses.date_repair_candidates(p.staged, analyses.cadence_gaps(p.staged_keyed))


def repair_missing_dates(spark, tables_dir) -> DataFrame:
    """The week of each undated line; staging is stored with the weeks found."""
    p, root = _p(spark, tables_dir), work_dir(spark, "repaired_dates")
    build.read_from_staged(p, sinks.stash(p.staged, f"{root}/staged"))
    pairs = date_repair.possible_weeks(p.staged, analyses.cadence_gaps(p.staged_keyed), p.versions)
    found = date_repair.repair_missing_dates(p.staged, sinks.stash(pairs, f"{root}/possible_weeks"))
    found = sinks.stash(found, f"{root}/report")
    sinks.write_table(date_repair.with_repaired_dates(p.staged, found), f"{root}/stage_sales")
    return found


def holiday_flag_audit(spark, tables_dir) -> DataFrame:
    return analyses.holiday_flag_audit(weekly_trend(spark, tables_dir))


def sales_concentration(spark, tables_dir) -> DataFrame:
    return analyses.sales_concentration(top_stores(spark, tables_dir), network_kpis(spark, tables_dir))


def period_to_date(spark, tables_dir) -> DataFrame:
    return analyses.period_to_date(_p(spark, tables_dir).fact)


def store_size_ranks(spark, tables_dir) -> DataFrame:
    totals = _once(audits.store_totals(_p(spark, tables_dir).staged), "store_totals")
    return analyses.store_size_ranks(totals)


def region_weekly_sales(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return analyses.region_weekly_sales(p.scored, p.regions)


def store_attributes_as_of(spark, tables_dir, as_of: str = "2023-06-30") -> DataFrame:
    return versions_as_of(_p(spark, tables_dir).versions, as_of)


# --- stores and regions over time ----------------------------------------------
def store_cadence_summary(spark, tables_dir) -> DataFrame:
    return store_trends.store_cadence_summary(_p(spark, tables_dir).staged)


def weekly_trend_by_region(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return store_trends.weekly_trend_by_region(p.fact, p.regions, p.calendar)


def seasonally_adjusted_sales(spark, tables_dir) -> DataFrame:
    return store_trends.seasonally_adjusted_sales(_p(spark, tables_dir).scored)


def fuel_elasticity(spark, tables_dir) -> DataFrame:
    return store_trends.fuel_elasticity(_p(spark, tables_dir).fuel_rows)


def store_year_on_year(spark, tables_dir, first: str = "2025-07-01", last: str = "2025-09-30") -> DataFrame:
    """A period against the year before, from the months of the stored fact that hold them."""
    root = _built(spark, tables_dir)
    fact = sinks.read_periods(spark, f"{root}/sales_fact", [(first, last), store_trends.year_before(first, last)])
    return store_trends.store_year_on_year(fact, spark.read.parquet(f"{root}/store_versions"), first, last)


def store_sales_forecast(spark, tables_dir, cutoff: str = "2025-09-19") -> DataFrame:
    return store_trends.store_sales_forecast(_p(spark, tables_dir).scored, cutoff)


# --- what explains abnormal weeks ------------------------------------------------
def promo_pressure_anomalies(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return explanations.promo_pressure_anomalies(p.anomalies, p.regions, price_checks_clean(spark, tables_dir))


def weather_adjusted_anomalies(spark, tables_dir) -> DataFrame:
    return explanations.weather_adjusted_anomalies(_p(spark, tables_dir).scored, latest_weather(spark, tables_dir))


def investigation_queue(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return explanations.investigation_queue(p.scored, p.regions, p.calendar, latest_weather(spark, tables_dir),
                                            price_checks_clean(spark, tables_dir),
                                            regional_marketing_weekly(spark, tables_dir))


def campaign_uplift(spark, tables_dir) -> DataFrame:
    return explanations.campaign_uplift(marketing_spend_clean(spark, tables_dir), region_weekly_sales(spark, tables_dir))


# --- side feeds --------------------------------------------------------------
def latest_weather(spark, tables_dir) -> DataFrame:
    return side_feeds.latest_weather(_p(spark, tables_dir).table("weather_weekly"))


def drops_with_weather(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return side_feeds.drops_with_weather(p.anomalies, side_feeds.latest_weather(p.table("weather_weekly")))


def marketing_spend_clean(spark, tables_dir) -> DataFrame:
    return side_feeds.marketing_spend_clean(_p(spark, tables_dir).table("marketing_spend"))


def regional_marketing_weekly(spark, tables_dir) -> DataFrame:
    return side_feeds.regional_marketing_weekly(marketing_spend_clean(spark, tables_dir))


def marketing_roas(spark, tables_dir) -> DataFrame:
    return side_feeds.marketing_roas(regional_marketing_weekly(spark, tables_dir),
                                     region_weekly_sales(spark, tables_dir))


def price_checks_clean(spark, tables_dir) -> DataFrame:
    return side_feeds.price_checks_clean(_p(spark, tables_dir).table("price_checks"))


def competitor_price_index(spark, tables_dir) -> DataFrame:
    return side_feeds.competitor_price_index(price_checks_clean(spark, tables_dir))


def sales_vs_competitor_prices(spark, tables_dir) -> DataFrame:
    return side_feeds.sales_vs_competitor_prices(competitor_price_index(spark, tables_dir),
                                                 region_weekly_sales(spark, tables_dir))


def competitor_markdown_rate(spark, tables_dir) -> DataFrame:
    return side_feeds.competitor_markdown_rate(price_checks_clean(spark, tables_dir))


def price_unit_errors(spark, tables_dir) -> DataFrame:
    """Prices typed in cents; all prices are stored with these repaired."""
    repaired = _once(side_feeds.repair_price_units(price_checks_clean(spark, tables_dir)), "repaired_prices")
    return side_feeds.price_unit_errors(repaired)


# --- jobs that store tables --------------------------------------------------
def build_warehouse(spark, tables_dir) -> DataFrame:
    """Full refresh of every table, replacing the session's build before."""
    return build.build_warehouse(spark, tables_dir, _warehouse_dir(spark, tables_dir))


def publish_catalog(spark, tables_dir) -> DataFrame:
    """Build every table anew and publish them all by name; the columns as the catalog describes them."""
    out_dir = _warehouse_dir(spark, tables_dir)
    build.build_warehouse(spark, tables_dir, out_dir, view=False)
    catalog.publish(spark, build.built_root(spark, out_dir))
    return catalog.described_columns(spark)


def incremental_fact_refresh(spark, tables_dir, cut: int = 300) -> DataFrame:
    root = work_dir(spark, "incremental")
    return build.incremental_fact_refresh(spark, tables_dir, f"{root}/sales_fact", cut,
                                          marts_dir=f"{root}/marts")


def refresh_store_versions(spark, tables_dir, cut: int = 300) -> DataFrame:
    """Apply the deliveries after ``cut`` to a stored store dimension; the versions they changed."""
    p, path = _p(spark, tables_dir), f"{work_dir(spark, 'versions')}/store_versions"
    for batches in (F.col("batch_id") <= cut, F.col("batch_id") > cut):
        changed = dimension.refresh_store_versions(spark, staging.stage_keyed(p.feed.filter(batches)), p.regions, path)
    return changed


def weekly_close(spark, tables_dir) -> DataFrame:
    """Close the newest delivery week of a warehouse that holds all weeks before it."""
    p, root = _p(spark, tables_dir), work_dir(spark, "close")
    manifest = p.table("feed_files")
    newest = p.feed.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return closing.no_changes(spark)
    before = p.feed.filter(F.col("batch_id") < newest).agg(F.max("batch_id")).first()[0]
    if before is not None:
        closing.close_week(spark, p.feed, manifest, p.regions, root, before)
    return closing.close_week(spark, p.feed, manifest, p.regions, root, newest, extract_frames)


def export_extracts(spark, tables_dir) -> DataFrame:
    """The ten reporting extracts as CSV, from marts that are built once."""
    return export(spark, extract_frames(_materialised(spark, tables_dir, "exported")), work_dir(spark, "extracts"))


def extract_roundtrip(spark, tables_dir) -> DataFrame:
    """Write the anomaly tails as CSV and read them back typed, as a dashboard would."""
    path = work_dir(spark, "anomaly_tails")
    write_extract(anomaly_tails(spark, tables_dir), path)
    return read_extract(spark, path, TAILS_SCHEMA, key="store_id")


def refresh_current_feed(spark, tables_dir, first_stop: int = 180) -> DataFrame:
    """Merge all delivered batches into the current feed, stopping once and resuming."""
    state = work_dir(spark, "current_feed")
    feed = _p(spark, tables_dir).feed
    deliveries.refresh_current_feed(spark, feed, state, stop_after=first_stop)
    return deliveries.refresh_current_feed(spark, feed, state)


def validate_deliveries(spark, tables_dir) -> DataFrame:
    p = _p(spark, tables_dir)
    return deliveries.write_reconciliation(deliveries.validate_deliveries(p.feed, p.table("feed_files")),
                                           work_dir(spark, "reconciliation"))
