"""Tests for partition-wise joins and the tables built with them, using many partitions.

All test data is synthetic.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stemline.lineage.registry import (
    build_numbered_keys,
    select_versions,
    join_numbered_keys,
)
from stemline.operators import parcels
from stemline.plans.prepare import store_registry
from stemline.queries.catalog import QUERIES
from stemline.sources.exports import read_lines
from tests.support.compare import assert_same_rows


@pytest.fixture
def small_parts(monkeypatch) -> None:
    monkeypatch.setattr(parcels, "PART_BYTES", 30_000)
    monkeypatch.setattr(parcels, "SHARE_ROWS", 200)
    monkeypatch.setattr(parcels, "PARCEL_ROWS", 25)
    monkeypatch.setattr(parcels, "BUFFER_BYTES", 2_000)
    monkeypatch.setattr(parcels, "BATCH_BYTES", 5_000)


def test_join_preserves_nulls_duplicates_and_special_column_names(spark):
    left_rows = [
        (0, "a", ""),
        (0, "a", ""),
        (0, "b", "x"),
        (1, None, "é\0"),
        (2, "c", None),
    ]
    right_rows = [
        (0, "a", 1),
        (0, "a", None),
        (1, None, -(2**63)),
        (2, "d", 2),
        (3, "e", 3),
    ]
    left = spark.createDataFrame(left_rows, "_part int, key string, `p.n` string")
    right = spark.createDataFrame(right_rows, "_part int, key string, c0 long")
    joined = parcels.join_by_partition(left, right, ["key"], 4)
    assert joined.columns == ["key", "p.n", "c0"]
    assert_same_rows(
        joined, [("a", "", 1), ("a", "", None)] * 2 + [(None, "é\0", -(2**63))]
    )
    assert parcels.join_by_partition(left.limit(0), right, ["key"], 4).isEmpty()


def test_skewed_join_key_is_spread_across_tasks(spark, small_parts):
    dimension = spark.range(2_000).selectExpr("id AS pos", "md5(string(id)) AS text")
    facts = spark.range(4_000).selectExpr(
        "if(id < 700, 3 * id, 7) AS pos", "id AS fact"
    )
    joined = parcels.join_on_row_number(facts, dimension, "pos", 4_000)
    assert_same_rows(joined, facts.join(dimension, "pos"))
    rows_per_task = (
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in rows_per_task.collect()) < 2 * parcels.SHARE_ROWS


@pytest.mark.parametrize("date_order", ["text", "numeric"])
def test_registry_is_sorted_across_partitions(
    spark, awkward, store, small_parts, date_order
):
    lines = read_lines(spark, awkward.data_dir)
    store_registry(lines, store, date_order=date_order)
    versions = select_versions(lines)
    expected = join_numbered_keys(
        versions, build_numbered_keys(versions, date_order=date_order)
    )
    assert_same_rows(store.read("registry"), expected)
    files = sorted(Path(*store.locations("registry")).glob("*.parquet"))
    assert len(files) > 2
    assert pq.read_table(files)["pos"].to_pylist() == list(range(versions.count()))


@pytest.mark.parametrize("name", ["build_version_chains", "chains_per_target"])
def test_chains_are_independent_of_partitioning(spark, awkward, small_parts, name):
    assert_same_rows(QUERIES[name](spark, awkward.data_dir), getattr(awkward, name)())
