"""Spark session configuration and checkpointing to a shared directory."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_PLANNING_LOCK = threading.Lock()

# Static configs that must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster config or the caller can override.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("fairsky").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return allow_duplicate_json_keys(spark)


def allow_duplicate_json_keys(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, keeping the last value, unless the session is explicitly configured to reject them."""
    spark.conf.set(
        _DUPLICATE_KEYS_SETTING, spark.conf.get(_DUPLICATE_KEYS_SETTING, "true")
    )
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fairsky-"))
    return spark.sparkContext.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so the result survives executor loss."""
    sc = frame.sparkSession.sparkContext
    shared_dir = get_shared_dir(frame.sparkSession)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return frame.checkpoint()


def checkpoint_preserving_partitioning(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` with its output partitioning, so a join on the partition keys shuffles only the other side.

    Spark preserves partitioning only for non-adaptive plans, so AQE is disabled during planning and `frame` should
    set its own partition count.
    """
    conf = frame.sparkSession.conf
    non_adaptive_df = frame.select("*")
    with _PLANNING_LOCK:
        original_aqe_setting = conf.get(_ADAPTIVE_SETTING)
        conf.set(_ADAPTIVE_SETTING, "false")
        try:
            non_adaptive_df._jdf.queryExecution().executedPlan()
        finally:
            conf.set(_ADAPTIVE_SETTING, original_aqe_setting)
    return checkpointed(non_adaptive_df)
