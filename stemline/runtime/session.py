"""Spark session setup with tuned defaults for the jobs. These settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set before the session starts.
_AT_START = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A job's distinct stages exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults apply unless overridden by the cluster or the caller.
TUNING_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Key-only rows are small but fan out, so even small partitions justify a separate task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Prefer shuffled hash join over sort-merge join when every partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The ids of delivered updates are retained indefinitely, so keep that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def set_conf_if_unset(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a Spark config value unless it is already set explicitly in the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a tuned session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("stemline").config(
        map={**_AT_START, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in TUNING_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
