"""CSV outputs: converted workbooks and the list of base references."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemline.operators.joins import join_dimension
from stemline.sources.csv_dialect import WRITE_OPTIONS
from stemline.sources.sheets import (
    CSV_FILE_KEY,
    WORKBOOK_KEY,
    SheetLayout,
    extract_data_lines,
    extract_header_lines,
)

LINES_PER_FILE = 100_000


def build_workbook_records(
    sheet_rows: DataFrame, layout: SheetLayout, lines_per_file: int
) -> DataFrame:
    """Return the header and data lines of workbooks that have a header, with their file ``part``.

    Multiline CSV files are not splittable on read, so large workbooks are split into part files
    that each repeat the header.
    """
    headers = extract_header_lines(sheet_rows, layout)
    lines = join_dimension(
        extract_data_lines(sheet_rows, layout), headers, WORKBOOK_KEY, "semi"
    )
    part = F.expr(f"line_no div {lines_per_file}")
    parts = (
        lines.unionByName(headers).select(*WORKBOOK_KEY, part.alias("part")).distinct()
    )
    records = lines.withColumn("part", part).unionByName(
        parts.join(headers, WORKBOOK_KEY)
    )
    return records.withColumn("is_repeat", F.col("part") != part)


def line_numbers(records: DataFrame) -> DataFrame:
    """Map each file's 1-based ``record`` number to its ``line_no``, excluding repeated headers."""
    record_number = F.row_number().over(
        Window.partitionBy(*CSV_FILE_KEY).orderBy("line_no")
    )
    numbered = records.withColumn("record", record_number).filter("NOT is_repeat")
    return numbered.select(*CSV_FILE_KEY, "record", "line_no")


def write_workbooks(records: DataFrame, output_dir: str, layout: SheetLayout) -> None:
    """Write the records' cells as CSV in line order, partitioned by delivery_id, source and part.

    A delivery's workbooks share a task, so its directory is created once and moved as a unit.
    """
    (
        records.repartition("delivery_id", "part")
        .sortWithinPartitions(*CSV_FILE_KEY, "line_no")
        .selectExpr(
            *CSV_FILE_KEY, *[f"cells[{i}] AS cell_{i}" for i in range(layout.width)]
        )
        .write.options(**WRITE_OPTIONS, maxRecordsPerFile=0)
        .partitionBy(*CSV_FILE_KEY)
        .csv(output_dir)
    )


def write_base_references(
    families: DataFrame,
    output_dir: str,
    order_by: Sequence[Column | str] = ("first_chain_id",),
    scope: Sequence[str] = (),
) -> None:
    """Write one base reference per line, without a header, sorted across files by ``order_by``.

    With multiple registries, each line is prefixed with its ``scope`` columns.
    """
    ordered = families.orderBy(*scope, *order_by).select(*scope, "base_reference")
    ordered.write.options(**WRITE_OPTIONS).csv(output_dir, quoteAll=False)
