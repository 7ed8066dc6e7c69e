"""Equi-joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.runtime.scratch import materialize_and_measure
from stemline.runtime.session import set_conf_if_unset

MAX_BROADCAST_KEYS = 1_000_000


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed, to a ``dimension`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle, which is not true of a side just grouped by the join key. Also joining on a flag derived
    from the key forces a shuffle on that side. The flag is nearly always false, so its compressed
    size is negligible. Spark still broadcasts that side if it is small enough at runtime.
    """
    # By default Spark does not split a skewed partition if doing so requires an extra shuffle.
    set_conf_if_unset(
        facts.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    shuffle_flag = f"xxhash64({', '.join(on)}) = 0 AS _key_hash"
    return (
        facts.selectExpr("*", shuffle_flag)
        .join(dimension.selectExpr("*", shuffle_flag), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize ``keys`` and broadcast it if small, to avoid shuffling the large side of a join."""
    materialized, metrics = materialize_and_measure(keys, n="count(*)")
    return (
        F.broadcast(materialized)
        if metrics["n"] <= MAX_BROADCAST_KEYS
        else materialized
    )


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys``, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys``, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_anti")


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = keys.distinct().toDF(*[f"_wanted_{name}" for name in keys.columns])
    join_condition = " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    return df.join(distinct_keys, F.expr(join_condition), how)
