from __future__ import annotations

import pytest

from stemline import cli
from stemline.lineage.links import collect_successor_lists, build_successor_rows
from stemline.plans.migrate import migration_report
from stemline.plans.prepare import prepare
from stemline.plans.replay import replay_all_families
from stemline.sources.exports import read_lines
from stemline.sources.tables import SCHEMAS, read_table
from tests.support.awkward_data import START
from tests.support.compare import assert_same_rows
from tests.support.example import make_code_line, write_example


def make_updates_df(spark, source: str, *lines: dict):
    rows = [
        {
            **line,
            "source": source,
            "update_id": n,
            "exported_at": START,
            "received_at": START,
        }
        for n, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, SCHEMAS["export_updates"])


def test_successor_lists_are_complete_across_positions_and_patches(spark, store):
    def make_successors_df(*rows: tuple):
        schema = "based_on string, pos long, reference string"
        return build_successor_rows(spark.createDataFrame(rows, schema))

    for successors_df in (
        make_successors_df(("A", 1_000_000, "C"), ("A", 999_999, "B"), ("X", 5, "Y")),
        make_successors_df(("X", 3_000_000, "Y"), ("X", 0, None)),
    ):
        with store.release() as release:
            release.patch("relation", successors_df.select("based_on"), successors_df)
    successor_lists = collect_successor_lists(store.read("relation"))
    assert_same_rows(successor_lists, [("A", ["B", "C"], 2), ("X", [None, "Y"], 2)])


def test_unchanged_families_are_not_rewritten(spark, tmp_path, store):
    prepare(read_lines(spark, write_example(tmp_path)), store)
    updates = make_updates_df(
        spark, "code", make_code_line(7, "Q2", "B", "SD CT", "Q2", "40060")
    )
    updates.write.parquet(f"{tmp_path}/updates")
    cli.main(["update", f"{tmp_path}/updates", f"--output={store.folder}"], spark)
    rewritten = spark.read.parquet(
        f"{store.folder}/chains/release-{store.release_number}-*"
    )
    assert_same_rows(rewritten.select("base_reference").distinct(), [("Q2",)])
    assert_same_rows(
        store.read("chains").groupBy("base_reference").count(),
        [("P1-A", 11), ("Q2", 2)],
    )
