"""Queries on the raw workbooks and export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.functions import dates, keys
from stemline.lineage import audit, estimates
from stemline.lineage.registry import is_selected
from stemline.plans import prepare
from stemline.plans.deliveries import build_line_report, migrate_deliveries
from stemline.queries.inputs import create_scratch_store
from stemline.sources.exports import read_lines, read_parquet_exports
from stemline.sources.sheets import validate_headers, extract_data_lines
from stemline.sources.tables import LINE_KEY, read_table
from stemline.sources.workbooks import decode_deliveries


def convert_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivered workbook as CSV, then read it back and return its data lines."""
    store = create_scratch_store(spark, "workbooks")
    prepare.convert_workbooks(read_table(spark, data_dir, "sheet_rows"), store)
    return extract_data_lines(prepare.load_converted_workbooks(store))


def decode_binary_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each binary workbook's first sheet into rows of cell strings, or report the error."""
    lines = decode_deliveries(read_table(spark, data_dir, "workbook_files"))
    return lines.select("delivery_id", "source", "line_no", "cells", "path", "error")


def migrate_binary_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate every delivery of binary workbooks and report the outcome of each line."""
    store = create_scratch_store(spark, "deliveries")
    lines = migrate_deliveries(read_table(spark, data_dir, "workbook_files"), store)
    return build_line_report(lines, store)


def workbook_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any schema errors that prevent a union of each delivery's three workbooks."""
    return validate_headers(read_table(spark, data_dir, "sheet_rows")).drop("header")


def version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's reference, any validation error, and whether its target is selected."""
    return read_lines(spark, data_dir).select(
        *LINE_KEY,
        "reference",
        keys.key_problem().alias("problem"),
        F.coalesce(is_selected(), F.lit(False)).alias("selected"),
    )


def version_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's serial day number, commit timestamp and, if plausible, calendar date."""
    return read_lines(spark, data_dir).select(
        *LINE_KEY,
        dates.serial_day().alias("serial_day"),
        dates.commit_unix().alias("commit_unix"),
        dates.created_on().alias("created_on"),
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and data quality of each column in each export."""
    return audit.profile_columns(read_parquet_exports(spark, data_dir))


def approx_target_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct versions, predecessors and authors per target."""
    return estimates.estimate_target_cardinality(read_lines(spark, data_dir))


def approx_frequent_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency predecessor values, such as baselines and placeholders."""
    return estimates.find_frequent_predecessors(read_lines(spark, data_dir))
