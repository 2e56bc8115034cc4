"""Keep the stored store dimension current without rebuilding it.

A newer line opens a version at its week, or corrects the one that starts there. A late
week falls inside an existing version: it opens its own and shortens that one. Only stores
with newer lines are merged; the dimension is stored by store bucket, and buckets without
such stores keep their files.

Beside its public columns each stored version keeps the delivery it came from, so a line
only replaces what an earlier delivery said, in whatever order deliveries are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates as D
from tillroll.operators import series as S
from tillroll.operators.upsert import RunView, path_exists, read_upserted, store_bucket, upsert_partitions
from tillroll.plans.warehouse import VERSION_COLUMNS, store_key

BUCKET_COL = "store_bucket"
ATTRIBUTES = ["fuel_price_amount_vnd", "cpi", "unemployment_rate"]
DELIVERY = ["batch_id", "line_no", "source_file"]


def _opened(staged_keyed: DataFrame) -> DataFrame:
    """What each line says about the version that starts at its week."""
    return staged_keyed.select("store_id", F.col("partition_date").alias("valid_from"), *ATTRIBUTES, *DELIVERY)


def merged_versions(old: DataFrame | None, opened: DataFrame, regions: DataFrame) -> DataFrame:
    """All versions of the stores in ``old`` and ``opened``; of two that start alike, the latest delivery's."""
    rows = opened if old is None else old.select(*opened.columns).unionByName(opened)
    latest = F.max(F.struct(*DELIVERY, *ATTRIBUTES)).alias("latest")
    following = F.lead("valid_from").over(S.series_window("store_id", "valid_from"))
    return (rows.groupBy("store_id", "valid_from").agg(latest).select("store_id", "valid_from", "latest.*")
            .withColumns({"store_sk": store_key("store_id", "valid_from"), "is_current": following.isNull(),
                          "valid_to": F.coalesce(following, F.lit(D.OPEN_END).cast("date"))})
            .join(regions.select("store_id", "region_id", "region_name"), "store_id", "left")
            .select(*VERSION_COLUMNS, "batch_id", "line_no", "source_file"))


def read_versions(spark: SparkSession, versions_dir: str, view: RunView | None = None) -> DataFrame:
    """The stored dimension."""
    return read_upserted(spark, versions_dir, BUCKET_COL, view).select(*VERSION_COLUMNS)


def apply_to_versions(spark: SparkSession, staged_keyed: DataFrame, regions: DataFrame, versions_dir: str,
                      view: RunView | None = None) -> None:
    """Merge staged rows with a store and a date into the stored dimension; doing it twice changes nothing."""
    opened = _opened(staged_keyed).withColumn(BUCKET_COL, store_bucket())

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.drop(BUCKET_COL)
        if old is None:
            return merged_versions(None, new, regions).withColumn(BUCKET_COL, store_bucket())
        touched = new.select("store_id").distinct()
        merged = merged_versions(old.join(touched, "store_id", "left_semi"), new, regions)
        return merged.withColumn(BUCKET_COL, store_bucket()).unionByName(old.join(touched, "store_id", "left_anti"))

    upsert_partitions(spark, versions_dir, BUCKET_COL, opened, merge, view)


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that were added or changed: opened, corrected (in their attributes) or only shortened."""
    old = before.select("store_id", "valid_from", F.struct(*ATTRIBUTES).alias("was"),
                        F.col("valid_to").alias("previous_valid_to"))
    same = F.struct(*ATTRIBUTES).eqNullSafe(F.col("was"))
    change = (F.when(F.col("previous_valid_to").isNull(), "opened").when(~same, "corrected")
              .when(F.col("valid_to") != F.col("previous_valid_to"), "shortened"))
    return (after.join(old, ["store_id", "valid_from"], "left").withColumn("change", change)
            .where("change is not null").select("store_id", "valid_from", "change", "previous_valid_to", "valid_to"))


def refresh_store_versions(spark: SparkSession, staged_keyed: DataFrame, regions: DataFrame,
                           versions_dir: str) -> DataFrame:
    """Apply newer staged rows to the stored dimension and return the versions they changed."""
    before = read_versions(spark, versions_dir) if path_exists(spark, versions_dir) else None
    apply_to_versions(spark, staged_keyed, regions, versions_dir)
    after = read_versions(spark, versions_dir)
    # the merge wrote new files beside the old ones, so the table as it was can still be read
    return version_changes(after.limit(0) if before is None else before, after)
