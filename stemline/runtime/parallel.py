"""Concurrent job submission and repartitioning helpers to improve executor utilization."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in submission order.

    They inherit the caller's scratch scope and job group, so cancelling the caller cancels them.
    """
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_thread_target(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work if it has too few splits.

    Large inputs have enough splits and are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition evenly across all cores, for rows that cost far more to process than to shuffle.

    The split count can hide skew, because each Parquet row group is read by a single split.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        parallelism * max(math.ceil(df.rdd.getNumPartitions() / parallelism), 1)
    )
