"""Incrementally maintain a stored registry and the metrics for its update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stemline.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    seconds_between,
    utc_day,
)
from stemline.lineage.registry import DEFAULT_TARGET_PATTERN, is_selected
from stemline.runtime.scratch import materialize
from stemline.sinks.store import Store


def daily_activity(
    updates_df: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """Aggregate deduplicated updates by UTC export day and source.

    Returns the total, selected and late (by more than a day) update counts and the maximum delay.
    No watermark is set, because late or redelivered updates can arrive after an unbounded delay.
    """
    timestamp_columns = ("exported_at", "received_at")
    return (
        updates_df.select("update_id", "source", "target", *timestamp_columns)
        .dropDuplicates(["update_id"])
        .groupBy(utc_day("exported_at").alias("export_day"), "source")
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if(is_selected(pattern)).alias("n_selected"),
            F.count_if(micros_between(*timestamp_columns) > MICROS_PER_DAY).alias(
                "n_late"
            ),
            F.max(seconds_between(*timestamp_columns)).alias("max_delay_s"),
        )
    )
