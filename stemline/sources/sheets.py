"""Extract and validate headers, and read data rows, from workbook sheets of string cells."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemline.operators.joins import join_dimension
from stemline.sources.csv_dialect import READ_OPTIONS
from stemline.sources.exports import with_reference
from stemline.sources.tables import (
    HEADERS,
    KEY_COLUMNS,
    REQUIRED_VALUE_COLUMNS,
    SOURCES,
    string_columns_ddl,
)

WORKBOOK_KEY = ["delivery_id", "source"]
CSV_FILE_KEY = [*WORKBOOK_KEY, "part"]


@dataclass(frozen=True)
class SheetLayout:
    """The table's bounds on a workbook's first sheet, excluding the preamble and side notes."""

    header_line: int = 5
    width: int = 18


STANDARD_LAYOUT = SheetLayout()


def _sql_string_array(values: Iterable[str]) -> str:
    return "array({})".format(", ".join(f"'{value}'" for value in values))


def _extract_table_lines(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    cells_sql = ", ".join(f"nullif(get(cells, {i}), '')" for i in range(layout.width))
    first_sheet = sheet_rows.filter("sheet_no = 0")
    return first_sheet.selectExpr(
        *WORKBOOK_KEY, "line_no", f"array({cells_sql}) AS cells"
    )


def extract_header_lines(
    sheet_rows: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each workbook's header row, truncated or padded to the layout width.

    Empty cells become null.
    """
    return _extract_table_lines(sheet_rows, layout).filter(
        f"line_no = {layout.header_line}"
    )


def extract_data_lines(
    sheet_rows: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the rows below the header, in the same format as :func:`extract_header_lines`."""
    return _extract_table_lines(sheet_rows, layout).filter(
        f"line_no > {layout.header_line}"
    )


def validate_headers(
    sheet_rows: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the validation ``status`` of the three workbooks expected in each delivery.

    The status is the first applicable of 'missing', 'no_header', 'missing_column',
    'duplicate_column' and 'mismatch' (non-key columns differ from those of a valid code workbook),
    otherwise 'ok'.
    """
    line_counts = (
        sheet_rows.filter("sheet_no = 0")
        .groupBy(*WORKBOOK_KEY)
        .agg(F.expr(f"count_if(line_no > {layout.header_line}) AS n_lines"))
    )
    headers = extract_header_lines(sheet_rows, layout).selectExpr(
        *WORKBOOK_KEY, "cells AS header"
    )
    deliveries = sheet_rows.select("delivery_id").distinct()
    key_header_cases = " ".join(
        f"WHEN '{source}' THEN {_sql_string_array(HEADERS[name] for name in key_columns)}"
        for source, key_columns in KEY_COLUMNS.items()
    )
    required_sql = f"concat(key_names, {_sql_string_array(HEADERS[name] for name in REQUIRED_VALUE_COLUMNS)})"
    workbooks = (
        deliveries.selectExpr(
            "delivery_id", f"explode({_sql_string_array(SOURCES)}) AS source"
        )
        .join(line_counts, WORKBOOK_KEY, "left")
        .join(headers, WORKBOOK_KEY, "left")
        .selectExpr(
            "*",
            "array_compact(coalesce(header, array())) AS names",
            f"CASE source {key_header_cases} END AS key_names",
        )
        .selectExpr(
            "*",
            f"size(array_except({required_sql}, names)) AS n_missing",
            "array_except(names, key_names) AS value_names",
        )
        .selectExpr(
            "*",
            """CASE
                WHEN n_lines IS NULL THEN 'missing'
                WHEN header IS NULL THEN 'no_header'
                WHEN n_missing > 0 THEN 'missing_column'
                WHEN names != array_distinct(names) THEN 'duplicate_column'
            END AS fault""",
        )
    )
    code_headers = F.expr(
        "max(if(source = 'code' AND fault IS NULL, value_names, NULL))"
    )
    with_expected = workbooks.withColumn(
        "model", code_headers.over(Window.partitionBy("delivery_id"))
    )
    return with_expected.selectExpr(
        *WORKBOOK_KEY,
        "coalesce(fault, if(value_names != model, 'mismatch', 'ok')) AS status",
        "n_missing",
        "coalesce(n_lines, 0) AS n_lines",
        "header",
    )


def extract_export_lines(
    sheet_rows: DataFrame, checks: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the rows of deliveries that passed all ``checks``, in the unioned export format.

    Columns are resolved by header name. Cells under unknown headers are kept as JSON in
    ``other_cells``.
    """
    valid_workbooks = checks.join(
        checks.filter("status != 'ok'"), "delivery_id", "left_anti"
    )
    known_headers = _sql_string_array(HEADERS.values())
    column_indexes = valid_workbooks.selectExpr(
        *WORKBOOK_KEY,
        f"transform({known_headers}, name -> int(array_position(header, name)) - 1) AS places",
        f"""filter(transform(header, (name, place) -> struct(name, place)),
                   column -> NOT array_contains({known_headers}, column.name)) AS others""",
    )
    other_cells_sql = (
        "map_from_arrays(others.name, transform(others, column -> cells[column.place]))"
    )
    lines = join_dimension(
        extract_data_lines(sheet_rows, layout), column_indexes, WORKBOOK_KEY, "inner"
    ).selectExpr(
        *WORKBOOK_KEY,
        "bigint(line_no) AS row_no",
        *[f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(HEADERS)],
        f"if(size(others) > 0, to_json({other_cells_sql}), NULL) AS other_cells",
    )
    return with_reference(lines)


def read_converted_workbooks(
    folder: str, line_numbers: DataFrame, layout: SheetLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Read workbooks converted to CSV as sheet rows of string cells, including the headers."""
    cell_columns = [f"cell_{i}" for i in range(layout.width)]
    schema = f"{string_columns_ddl(cell_columns)}, delivery_id bigint, source string, part bigint"
    # Each file is read sequentially by a single task, so this ID preserves its record order.
    file_window = Window.partitionBy(*CSV_FILE_KEY).orderBy("read_as")
    return (
        line_numbers.sparkSession.read.schema(schema)
        .options(**READ_OPTIONS)
        .csv(folder)
        .withColumn("read_as", F.monotonically_increasing_id())
        # Partition directory names do not distinguish an empty source from a null one.
        .fillna({"source": ""})
        .withColumn("record", F.row_number().over(file_window))
        .join(line_numbers, [*CSV_FILE_KEY, "record"])
        .selectExpr(
            *WORKBOOK_KEY,
            "0 AS sheet_no",
            "line_no",
            f"array({', '.join(cell_columns)}) AS cells",
        )
    )
