"""Read, validate and union the three registry exports."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stemline.functions import keys
from stemline.operators.ordering import add_row_numbers
from stemline.runtime.parallel import run_concurrently
from stemline.sources.csv_dialect import read_text_csv
from stemline.sources.tables import (
    HEADERS,
    KEY_COLUMNS,
    REQUIRED_VALUE_COLUMNS,
    SOURCES,
    string_columns_ddl,
)

Exports = Mapping[str, DataFrame]


class ExportSchemaError(ValueError):
    """Raised when the exports are missing a column or have incompatible schemas."""


def read_parquet_exports(spark: SparkSession, folder: str) -> Exports:
    """Read each ``<source>_export.parquet``, declaring all columns but ``row_no`` as strings."""

    def read_source(source: str) -> DataFrame:
        path = f"{folder}/{source}_export.parquet"
        column_ddls = [
            "row_no bigint" if name == "row_no" else string_columns_ddl([name])
            for name in spark.read.parquet(path).columns
        ]
        return spark.read.schema(", ".join(column_ddls)).parquet(path)

    return _read_all_sources(spark, read_source)


def read_csv_exports(spark: SparkSession, folder: str) -> Exports:
    """Read ``<source>_export.csv``, a file or a folder of files, for each source.

    Headers may be column names or workbook headers. Values are strings and may be multiline. If
    there is no ``row_no`` column, rows are numbered by file path, then by position in the file.
    """
    header_to_column = {header: name for name, header in HEADERS.items()}

    def read_source(source: str) -> DataFrame:
        lines = read_text_csv(spark, f"{folder}/{source}_export.csv")
        columns = [
            header_to_column.get(name, re.sub(r"\W+", "_", name.lower()))
            for name in lines.columns
        ]
        if "row_no" in columns:
            return lines.toDF(*columns).withColumn("row_no", F.expr("bigint(row_no)"))
        with_position = lines.select(
            "*", F.input_file_name(), F.monotonically_increasing_id()
        )
        numbered = add_row_numbers(
            with_position.toDF(*columns, "_file", "_line"), ["_file", "_line"], "row_no"
        )
        return numbered.drop("_file", "_line")

    return _read_all_sources(spark, read_source)


def _read_all_sources(
    spark: SparkSession, read_fn: Callable[[str], DataFrame]
) -> Exports:
    return dict(
        zip(
            SOURCES,
            run_concurrently(spark, *[partial(read_fn, source) for source in SOURCES]),
        )
    )


def validate_exports(exports: Exports) -> None:
    """Raise ExportSchemaError listing any missing, non-string or mismatched non-key columns."""
    errors, optional_by_source = [], {}
    for source, key_columns in KEY_COLUMNS.items():
        dtypes = dict(exports[source].dtypes) if source in exports else {}
        required = ("row_no", *key_columns, *REQUIRED_VALUE_COLUMNS)
        if missing := [name for name in required if name not in dtypes]:
            errors.append(f"{source} lacks the required columns {missing}")
        if non_string := [
            name for name in dtypes if name != "row_no" and dtypes[name] != "string"
        ]:
            errors.append(f"{source} has the columns {non_string}, which are not text")
        optional_by_source[source] = dtypes.keys() - required
    for source, optional_columns in optional_by_source.items():
        missing_optional = sorted(
            set().union(*optional_by_source.values()) - optional_columns
        )
        if missing_optional:
            errors.append(
                f"{source} lacks the columns {missing_optional} that another export has"
            )
    if errors:
        raise ExportSchemaError("; ".join(errors))


def with_reference(lines: DataFrame) -> DataFrame:
    """Convert empty strings to null and add the ``reference`` column. Values are not trimmed."""
    select_exprs = [
        (
            f"if(`{field.name}` = '', NULL, `{field.name}`) AS `{field.name}`"
            if field.dataType == StringType() and field.name != "source"
            else f"`{field.name}`"
        )
        for field in lines.schema
    ]
    return lines.selectExpr(*select_exprs).withColumn("reference", keys.reference())


def union_exports(exports: Exports) -> DataFrame:
    """Validate and union the exports, adding source and reference. Does not filter by target."""
    validate_exports(exports)
    source_dfs = [
        exports[source].selectExpr(f"'{source}' AS source", "*") for source in SOURCES
    ]
    return with_reference(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the Parquet exports in ``folder``."""
    return union_exports(read_parquet_exports(spark, folder))
