"""Decode binary workbooks into rows of string cells, a few files per task."""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.operators.decoding import decode_rows
from stemline.operators.joins import join_dimension
from stemline.runtime.parallel import repartition_evenly
from stemline.runtime.scratch import materialize
from stemline.sources import sheets
from stemline.sources.exports import ExportSchemaError
from stemline.sources.sheets import STANDARD_LAYOUT, SheetLayout
from stemline.sources.tables import SOURCES
from stemline.sources.xls import iter_first_sheet_cells

_LINES_SCHEMA = "path string, line_no int, cells array<string>, error string"


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode the first sheet of each workbook in ``files`` (path, content) into rows.

    Row and cell indexes are relative to the sheet's used range. Empty cells are '' and trailing
    ones are omitted. A file that cannot be decoded produces a single row with the ``error``. The
    format's limit of 65,536 rows per sheet bounds memory use per task.
    """
    return decode_rows(
        repartition_evenly(files.select("path", "content")),
        _decode_files,
        _LINES_SCHEMA,
    )


def decode_deliveries(files: DataFrame) -> DataFrame:
    """Run :func:`decode_workbooks` and add each file's ``delivery_id`` and ``source``."""
    return join_dimension(
        decode_workbooks(files), files.select("path", *sheets.WORKBOOK_KEY), ["path"]
    )


def _decode_files(files: Iterator[tuple]) -> Iterator[dict]:
    for path, content in files:
        rows: dict[int, dict[int, str]] = defaultdict(dict)
        try:
            for row, column, text in iter_first_sheet_cells(content):
                rows[row][column] = text
        except (ValueError, LookupError, struct.error) as error:
            yield {"path": path, "error": str(error)}
            continue
        if not rows:
            continue
        first_row, first_column = min(rows), min(min(cells) for cells in rows.values())
        for row in range(first_row, max(rows) + 1):
            values = rows.get(row, {})
            cells = [
                values.get(column, "")
                for column in range(first_column, max(values, default=-1) + 1)
            ]
            yield {"path": path, "line_no": row - first_row, "cells": cells}


def _read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.[xX][lL][sS]"
    ).load(path)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Decode the workbook at ``path``, or every ``*.xls`` file under it."""
    return decode_workbooks(_read_workbook_files(spark, path))


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<delivery_id>/<source>.xls`` under ``folder``, with ``path`` and ``content``."""
    path_pattern = r"/([0-9]+)/([^/]+)\.[^./]+\z"
    return (
        _read_workbook_files(spark, folder)
        .select(
            "path",
            F.regexp_extract("path", path_pattern, 1)
            .try_cast("bigint")
            .alias("delivery_id"),
            F.regexp_extract("path", path_pattern, 2).alias("source"),
            "content",
        )
        .filter("delivery_id IS NOT NULL")
    )


def read_workbook_lines(
    spark: SparkSession,
    code_path: str,
    ct_code_path: str,
    study_path: str,
    layout: SheetLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Read and union a registry's three workbooks. Invalid headers raise ExportSchemaError."""
    code_rows, ct_code_rows, study_rows = (
        read_workbooks(spark, path).select(
            F.expr("0L AS delivery_id"),
            F.lit(source).alias("source"),
            *_sheet_columns(),
        )
        for source, path in zip(SOURCES, (code_path, ct_code_path, study_path))
    )
    sheet_rows = materialize(code_rows.union(ct_code_rows).union(study_rows))
    checks = materialize(sheets.validate_headers(sheet_rows, layout))
    failures = checks.filter("status != 'ok'").take(len(SOURCES))
    if failures:
        raise ExportSchemaError(
            "; ".join(f"{f.source}: {f.status} in {f.header}" for f in failures)
        )
    return sheets.extract_export_lines(sheet_rows, checks, layout).drop("delivery_id")


def _sheet_columns() -> list[Column]:
    return [
        F.expr("0 AS sheet_no"),
        F.expr("coalesce(line_no, 0) AS line_no"),
        F.expr("coalesce(cells, array(error)) AS cells"),
    ]
