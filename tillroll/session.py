"""Session settings and the shared work folder.

Jobs that store tables (the warehouse build, extracts, landing, streaming
state) write below the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by all executors, so a lost executor never takes
written state with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast
# conversion from measured sizes) and dynamic partition overwrite so that
# incremental writes replace only the partitions they touch.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
}

# By default Spark lists each of many single files in a task of its own, and reads at most
# 32 files in one, however small they are.
SMALL_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.sql.files.openCostInBytes": str(64 * 1024),
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "tillroll", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master=None`` keeps the master chosen by spark-submit or the defaults, and
    ``shuffle_partitions=None`` the number of partitions chosen there.
    """
    if master is None and not SparkConf().contains("spark.master"):
        master = "local[*]"  # neither a caller nor spark-submit chose one
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


# Spark sorts the rows of a bucket again, though its only file is sorted, unless it may look at the files.
SORTED_BUCKETS_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@contextmanager
def _settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Use ``conf`` for a while; the session has its own settings again afterwards."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def many_small_files(spark: SparkSession):
    """Read any number of small files in few tasks."""
    return _settings(spark, SMALL_FILES_CONF)


def sorted_buckets(build: Callable) -> Callable:
    """Let a function that stores tables (its first argument is the session) use the order of bucketed files."""
    @wraps(build)
    def with_order(spark: SparkSession, *args, **kwargs):
        with _settings(spark, SORTED_BUCKETS_CONF):
            return build(spark, *args, **kwargs)
    return with_order


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only if unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that is
    always used. Only a bare local session (tests) gets a fresh folder of
    its own under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of one job, below the shared folder.

    The path keeps the scheme of the shared folder, so every executor resolves
    it to the same file system.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"
