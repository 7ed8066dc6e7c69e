"""Helpers for comparing results as multisets of rows and inspecting physical plans."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_csv_records(folder: Path | str) -> list[list[str]]:
    """Read the records of a folder's CSV files in file name order, without Spark."""
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.reader(file)
    return records


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written. AQE must be disabled."""

    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def shuffles_of(df: DataFrame, column: str) -> int:
    """Count the shuffles in the plan of ``df`` that include ``column``. AQE must be disabled."""

    def count_shuffles(node) -> int:
        children = node.children()
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        return shuffles_column + sum(
            count_shuffles(children.apply(n)) for n in range(children.size())
        )

    return count_shuffles(df._jdf.queryExecution().executedPlan())


class WriteLog:
    """The physical plans, output paths and DataFrames of recorded table writes."""

    def __init__(self):
        self.plans: list[str] = []
        self.paths: list[str] = []
        self.frames: list[DataFrame] = []

    def shuffles_of(self, column: str) -> int:
        return sum(shuffles_of(df, column) for df in self.frames)

    def scans_of(self, store, table: str) -> int:
        return sum(plan.count(f"{store.folder}/{table}/") for plan in self.plans)

    def take_row_count(self) -> int:
        """Return the number of rows written since the last call and clear the recorded paths."""
        paths, self.paths = self.paths, []
        files = (
            file
            for path in paths
            for file in Path(path.removeprefix("file:")).rglob("*.parquet")
        )
        return sum(pq.read_metadata(file).num_rows for file in files)


def _to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = collect_rows(rows)
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )
