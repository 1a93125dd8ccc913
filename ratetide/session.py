"""Spark session setup and the shared directory for intermediate job results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of keys to broadcast (a few megabytes).
BROADCAST_KEYS = 200_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of shuffled rates is 100,000 rows, enough to be worth parallelizing across idle cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Rate history has one directory per month, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Streaming jobs checkpoint every batch to truncate lineage; clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and batches run many short stages, so per-stage overhead adds up: capturing Python
    # call sites, formatting query plans, and recompiling the same code for each class loader.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("ratetide")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratetide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory for the output of one run."""
    return f"{get_shared_dir(spark)}/ratetide/{purpose}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for small but expensive data that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss.

    Use for results that are reused across plan branches or iterations.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(
    df: DataFrame, upper_bound_df: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its row count is at most ``BROADCAST_KEYS``.

    This triggers a count, so ``df`` should be cheap to read. If given, ``upper_bound_df`` is
    counted instead and must have at least as many rows as ``df``.
    """
    df_to_count = df if upper_bound_df is None else upper_bound_df
    return broadcast(df) if df_to_count.count() <= BROADCAST_KEYS else df
