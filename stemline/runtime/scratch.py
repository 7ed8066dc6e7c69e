"""Intermediate tables in the cluster's shared checkpoint directory.

Tables are written as Parquet so that they survive executor loss, downstream steps benefit from
column pruning, and Spark chooses join strategies based on their actual size.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stemline.runtime.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Sets the scratch root for local sessions with no checkpoint directory. Defaults to the warehouse.
LOCAL_FOLDER_VARIABLE = "STEMLINE_LOCAL_SCRATCH"

COMPACT_PARQUET = {
    "compression": "zstd",
    # Enables delta encoding for sequence numbers and sorted keys.
    "parquet.writer.version": "v2",
}
_TABLE_OPTIONS = {
    **COMPACT_PARQUET,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_app_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def _get_app_folder(spark: SparkSession) -> str:
    with _lock:
        scratch_root = _get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, scratch_root)
        if key not in _app_folders:
            _app_folders[key] = Folder(spark, scratch_root).subfolder_until_exit(
                "stemline"
            )
        return _app_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared-storage path, deleted when the active scope or application exits."""
    return f"{_scope.get() or _get_app_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context when it exits.

    Intended for steps that publish all their results, especially those that repeat indefinitely.
    """
    with Folder(spark, _get_app_folder(spark)).temporary_subfolder("step") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_measure(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, also evaluating SQL aggregates over the rows being written."""
    observation = Observation()
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    materialized = materialize(df.observe(observation, *aggregates))
    return materialized, observation.get
