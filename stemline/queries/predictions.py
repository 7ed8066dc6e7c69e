"""Queries that train a model, save it, evaluate it on held-out lines and score all lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stemline.learning import creation_day, predecessor, target
from stemline.queries.inputs import create_scratch_store
from stemline.sources.exports import read_lines


def predict_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's probability of having the selected target, even if its target is blank."""
    return target.predict_target(
        read_lines(spark, data_dir), create_scratch_store(spark, "model")
    )


def predict_creation_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the creation day of each line, including lines without a plausible date."""
    lines = read_lines(spark, data_dir)
    return creation_day.predict_creation_day(
        lines, create_scratch_store(spark, "model")
    )


def predict_predecessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's predecessor among earlier versions of the same product."""
    lines = read_lines(spark, data_dir)
    return predecessor.predict_predecessor(lines, create_scratch_store(spark, "model"))
