"""The input tables of a migration and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Key columns of the three exports, listed in union order.
KEY_COLUMNS = {
    "code": ("software_pn", "version"),
    "ct_code": ("software_pn", "version"),
    "study": ("pref", "number"),
}
SOURCES = tuple(KEY_COLUMNS)
KEY_PARTS = ("software_pn", "version", "pref", "number")

# Maps each export column to its workbook header.
HEADERS = {
    "software_pn": "Software P/N",
    "version": "Version",
    "pref": "Préf",
    "number": "Number",
    "target": "Target",
    "based_on": "Based On",
    "creation_date": "Creation Date",
    "author": "Author",
    "comments": "Comments",
    "archive_date": "Archive Date",
    "study_number": "Study Number",
    "expedition_date": "Expedition Date",
    "designation": "Designation",
    "status": "Status",
    "ordered_by": "Ordered By",
    "hardware": "Hardware",
    "toolchain": "Toolchain",
    "site": "Site",
    "checksum": "Checksum",
    "size_kb": "Size KB",
}
VALUE_COLUMNS = tuple(name for name in HEADERS if name not in KEY_PARTS)
REQUIRED_VALUE_COLUMNS = ("target", "based_on", "creation_date", "author", "comments")

# Composite key that uniquely identifies a line across all exports.
LINE_KEY = ["source", "row_no"]


def string_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}` string" for name in columns)


SCHEMAS = {
    "export_updates": (
        "update_id bigint, exported_at timestamp, received_at timestamp, "
        f"source string, row_no bigint, {string_columns_ddl(HEADERS)}"
    ),
    "sheet_rows": (
        "delivery_id bigint, source string, sheet_no int, line_no int, cells array<string>"
    ),
    "archive_files": "path string, modified_at timestamp, content binary",
    "workbook_files": "path string, delivery_id bigint, source string, content binary",
    "replay_requests": "request_id bigint, selector string, start_archive string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
