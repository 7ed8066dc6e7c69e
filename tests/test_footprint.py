"""Tests for the shuffle and storage footprint of shared steps with auto-broadcast disabled.

All test data is synthetic.
"""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from stemline.archives.unpack import unpack_archives
from stemline.history import line_history, runs, snapshots
from stemline.lineage.graph import Lineage
from stemline.operators.ancestry import Ancestry
from stemline.operators.joins import join_dimension
from stemline.plans.migrate import migrate_in_waves
from stemline.plans.prepare import prepare, store_registry
from stemline.plans.replay import replay_requests
from stemline.queries.catalog import QUERIES
from stemline.runtime.scratch import materialize
from stemline.sources.exports import read_lines
from stemline.sources.tables import SCHEMAS, read_table
from stemline.sources.workbooks import decode_workbooks
from tests.support.awkward_data import write_tables
from tests.support.compare import assert_same_rows, measure_shuffle_bytes, shuffles_of
from tests.support.example import make_archive_rows, make_code_line
from tests.support.expected import Expected


@pytest.fixture(autouse=True)
def fixed_plans(configure) -> None:
    configure({"autoBroadcastJoinThreshold": -1, "adaptive.enabled": False})


def list_parquet_files(directory: str) -> list[Path]:
    return sorted(Path(directory.removeprefix("file:")).glob("*.parquet"))


def test_dimension_join_shuffle_size_is_close_to_plain_join(spark):
    facts = spark.range(40_000).selectExpr("id AS key", "id * 3 AS fact")
    dimension = spark.range(30_000).selectExpr("id AS key", "id * 7 AS detail")
    baseline_bytes = measure_shuffle_bytes(facts.join(dimension, "key", "left"))
    assert (
        measure_shuffle_bytes(join_dimension(facts, dimension, ["key"]))
        < 1.2 * baseline_bytes
    )


def test_each_skip_pointer_level_uses_three_joins(spark, writes):
    edges = materialize(spark.range(1, 30).selectExpr("id AS node", "id - 1 AS parent"))
    roots = Ancestry.of(edges).roots(edges.select("node"))
    assert_same_rows(roots, [(n, 0, n) for n in range(1, 30)])
    assert [plan.count("- Exchange ") for plan in writes.plans[1:]] == [6, 6]


def test_tables_are_stored_compactly(spark, store, writes):
    numbers = materialize(spark.range(200_000))
    assert (
        sum(file.stat().st_size for file in list_parquet_files(writes.paths[0]))
        < 20_000
    )
    with store.release() as release:
        release.replace(
            "digests", numbers.selectExpr("sha2(string(id), 256) AS digest")
        )
    assert (
        sum(file.stat().st_size for file in list_parquet_files(writes.paths[1]))
        < 200_000 * 40
    )


def test_few_null_key_chains_are_excluded_by_broadcast_anti_join(
    spark, configure, writes
):
    configure({"autoBroadcastJoinThreshold": "10k"})
    text_columns = (
        "base_reference",
        "source",
        "based_on",
        "author",
        "comments",
        "creation_date",
    )
    chains = spark.range(20_000).selectExpr(
        "id",
        "id AS row_no",
        "id div 2 AS chain_id",
        "id % 2 + 1 AS seq",
        "nullif(string(id), '0') AS reference",
        *[f"md5(string(id)) AS {name}" for name in text_columns],
    )
    members, null_key_chains = runs.first_members(chains)
    assert (members.count(), null_key_chains.count()) == (19_998, 1)
    (anti_join,) = [
        line for line in writes.plans[-1].splitlines() if "LeftAnti" in line
    ]
    assert "BroadcastHashJoin" in anti_join


def make_binary_tree_families(spark, directory):
    """Build export lines for five families, each a binary tree of twenty versions."""
    lines = [
        make_code_line(
            n,
            f"P{n % 5}",
            str(n // 5),
            "SD CT",
            f"P{n % 5}-{n // 10}",
            str(40_000 + n // 3),
        )
        for n in range(5, 105)
    ]
    return read_lines(spark, write_tables(directory, code_export=lines))


@pytest.mark.parametrize("date_order", ["text", "numeric"])
def test_full_rows_are_numbered_in_one_shuffle(
    spark, tmp_path, store, writes, date_order
):
    store_registry(
        make_binary_tree_families(spark, tmp_path), store, date_order=date_order
    )
    rows = pq.read_table(list_parquet_files(*store.locations("registry"))).to_pylist()
    newest_first = sorted(range(5, 105), key=lambda n: (-(n // 3), n))
    expected = [(pos, n - 5, n) for pos, n in enumerate(newest_first)]
    assert [(row["pos"], row["id"], row["row_no"]) for row in rows] == expected
    assert writes.plans[-1].count("Exchange ") == 1


def test_base_reference_lookup_reads_only_roots(spark, writes):
    registry = spark.range(9).selectExpr(
        "id AS pos", "string(id) AS reference", "string(id + 1) AS based_on"
    )
    assert_same_rows(
        Lineage(registry).chains.select("base_reference", "chain_len"), [("8", 9)]
    )
    assert "IsNull(parent)" in writes.plans[-1]


def test_chain_members_are_not_shuffled_after_joining_text_columns(
    spark, tmp_path, store, writes
):
    prepare(make_binary_tree_families(spark, tmp_path), store)
    (plan,) = [plan for plan in writes.plans if f"{store.folder}/registry/" in plan]
    assert "Exchange" not in plan.partition("Join")[0]
    files = list_parquet_files(*store.locations("chains"))
    families = [pq.read_table(file)["base_reference"].to_pylist() for file in files]
    assert sum(map(len, families)) == 5 * (5 * 4 + 5 * 5)
    assert families == list(map(sorted, families))


def test_full_row_shuffle_size_is_close_to_stored_size(spark, tmp_path, store, writes):
    rng = random.Random(1)
    words = [rng.randbytes(4).hex() for _ in range(300)]
    lines = [
        make_code_line(
            n, f"P{n // 3}", str(n % 3), "SD CT", f"P{n // 3}-0", str(40_000 + n % 3)
        )
        | {"comments": " ".join(rng.choices(words, k=150))}
        for n in range(6_000)
    ]
    prepare(read_lines(spark, write_tables(tmp_path, code_export=lines)), store)
    stored_bytes = sum(
        file.stat().st_size for file in list_parquet_files(*store.locations("registry"))
    )
    registry, chains = [df for df in writes.frames if "comments" in df.columns]
    assert (
        measure_shuffle_bytes(registry) < 1.4 * stored_bytes
        and measure_shuffle_bytes(chains) < 1.4 * stored_bytes
    )
    assert (store.read("registry").count(), store.read("chains").count()) == (
        6_000,
        8_000,
    )


def test_short_walks_are_not_shuffled_for_higher_skip_pointer_levels(spark):
    edges = materialize(
        spark.range(1, 100).selectExpr("id AS node", "id - 1 AS parent")
    )
    start_nodes = materialize(
        spark.range(5_000).selectExpr("50L AS node", "md5(string(id)) AS name")
    )
    walks = (
        Ancestry.of(edges)
        .walks(start_nodes, "if(name < '01', 50, 1)")
        .filter("distance = 1")
    )
    assert measure_shuffle_bytes(walks) < 1.5 * measure_shuffle_bytes(
        start_nodes.repartition("node")
    )
    assert_same_rows(
        walks.select("name", "ancestor"), start_nodes.selectExpr("name", "49")
    )


def make_linear_history(spark, n_commits: int, *columns: str):
    return spark.range(n_commits).selectExpr(
        "'P' AS run",
        "id AS commit_seq",
        "id AS node",
        "nullif(id, 0) - 1 AS parent",
        *columns,
    )


def test_line_histories_store_digests_as_binary(spark, tmp_path, writes):
    trees = {"1": {"file": b"a\nb\n"}, "2": {"file": b"a\nc\nd\n"}}
    data_dir = write_tables(tmp_path, archive_files=make_archive_rows(trees))
    unpacked = unpack_archives(
        spark.read.parquet(f"{data_dir}/archive_files.parquet"), contents_of=""
    ).stored()
    commits = make_linear_history(
        spark, 3, "concat('Sources ', nullif(id, 0), '.zip') AS archive"
    )
    changes = snapshots.compute_file_changes(commits, unpacked.trees)
    stats = line_history.compute_line_stats(commits, changes, unpacked.contents)
    assert_same_rows(stats, [("P", 1, 1, 0, 2, 0), ("P", 2, 1, 0, 2, 1)])
    blame_df = line_history.blame(changes, unpacked.contents)
    assert_same_rows(blame_df.select("line", "node"), [("a", 1), ("c", 2), ("d", 2)])
    columns = [
        column
        for path in writes.paths[1:]
        for column in spark.read.parquet(path).dtypes
    ]
    assert {dtype for name, dtype in columns if name.endswith("sha256")} == {"binary"}


def test_assign_archives_shuffles_commit_messages_once(spark):
    commits = make_linear_history(
        spark, 20_000, "string(id) AS reference", "sha2(string(id), 512) AS message"
    )
    matches = spark.createDataFrame(
        [("3", "a.zip"), ("9000", "b.zip")], ["reference", "archive"]
    )
    assigned = snapshots.assign_archives(commits, matches, "start.zip")
    assert measure_shuffle_bytes(assigned) < 1.5 * measure_shuffle_bytes(
        commits.repartition("node")
    )
    archives = [None] + ["start.zip"] * 2 + ["a.zip"] * 8_997 + ["b.zip"] * 11_000
    assert_same_rows(
        assigned.select("commit_seq", "archive", "is_own"),
        [(n, archive, n in (3, 9_000)) for n, archive in enumerate(archives)],
    )


def test_tree_diff_compares_binary_digests(spark):
    commits = make_linear_history(spark, 101, "string(nullif(id, 0)) AS archive")
    file_expr = "struct(string(n) AS rel_path, sha2(concat(id, '/', n), 256) AS sha256)"
    trees = spark.range(1, 101).selectExpr(
        "string(id) AS archive",
        f"transform(sequence(1, 100), n -> {file_expr}) AS files",
    )
    changes = snapshots.compute_file_changes(commits, trees)
    assert measure_shuffle_bytes(changes) < 10_000 * 2 * 64
    assert_same_rows(
        changes.select("new_sha256"), trees.selectExpr("explode(files.sha256)")
    )


def test_wave_shuffles_text_columns_only_to_merge_number_and_partition(
    spark, tmp_path, store, writes
):
    lines = make_binary_tree_families(spark, tmp_path)
    prepare(lines, store)
    writes.frames.clear()
    migrate_in_waves(store, lines, n_waves=1)
    # The extra shuffle contains only the root rows, to build the initial commits.
    assert writes.shuffles_of("comments") == 3 + 1
    columns = (
        "run",
        "commit_seq",
        "parent_seq",
        "branch",
        "chain_id",
        "id",
        "reference",
    )
    assert_same_rows(
        store.read("commits").select(*columns), Expected(str(tmp_path)).commit_log()
    )


def test_last_change_distances_do_not_materialize_all_commits(spark, writes):
    branch_start = "id div 1000 * 1000"
    fork_point = "CASE id div 1000 WHEN 1 THEN 10L WHEN 2 THEN 1500L END"
    commits = spark.range(3_000).selectExpr(
        "'P' AS run",
        "string(id div 1000) AS branch",
        "id AS commit_seq",
        "id AS node",
        f"if(id = {branch_start}, {fork_point}, id - 1) AS parent",
        f"{branch_start} AS opener",
        f"{fork_point} AS fork",
        "id % 1000 = 999 AS is_head",
        "if(id > 0, 'a.zip', NULL) AS archive",
    )
    trees = spark.sql(
        "SELECT 'a.zip' archive, array(struct('f' rel_path, 'ab' sha256)) files"
    )
    assert_same_rows(
        snapshots.find_last_changes(commits, trees).select(
            "branch", "node", "distance"
        ),
        [("0", 1, 998), ("1", 1, 1_009), ("2", 1, 1_510)],
    )
    assert writes.take_row_count() < 100


def replay_single_request(spark, directory, store, writes) -> None:
    prepare(make_binary_tree_families(spark, directory), store)
    writes.frames.clear()
    writes.paths.clear()
    requests = spark.createDataFrame(
        [(7, "P2", "start.zip")], SCHEMAS["replay_requests"]
    )
    replay_requests(
        store.folder,
        read_table(spark, str(directory), "archive_files"),
        requests,
        store,
    )


def test_unrequested_families_are_not_materialized(spark, tmp_path, store, writes):
    replay_single_request(spark, tmp_path, store, writes)
    tables = [pq.read_table(list_parquet_files(path)) for path in writes.paths]
    wide_tables = [table for table in tables if "comments" in table.column_names]
    assert {
        reference[:2]
        for table in wide_tables
        for reference in table["reference"].to_pylist()
    } == {"P2"}
    assert_same_rows(
        store.read("outcomes").select("status", "n_chains"), [("done", 10)]
    )


def test_start_archive_lookup_does_not_shuffle_members(spark, tmp_path, store, writes):
    replay_single_request(spark, tmp_path, store, writes)
    members = next(df for df in writes.frames if "comments" in df.columns)
    assert "start_archive" in members.columns and shuffles_of(members, "comments") == 2
    assert_same_rows(store.read("outcomes").select("last_archive"), [("start.zip",)])


def write_two_versions(directory) -> str:
    lines = [
        make_code_line(n, "P", str(n), "SD CT", f"P-{n - 1}", str(40_000 + n))
        for n in (1, 2)
    ]
    trees = {
        "P-1": {"file": b"a\nb\n"},
        "P-2": {"file": b"a\nc\n"},
        "Q-1": {"file": b"unused\n"},
    }
    return write_tables(
        directory, code_export=lines, archive_files=make_archive_rows(trees)
    )


def test_import_commands_are_shuffled_only_for_content_join_and_write(spark, tmp_path):
    with patch.object(DataFrameWriter, "text", autospec=True) as write_text:
        streams = QUERIES["export_import_streams"](spark, write_two_versions(tmp_path))
    assert shuffles_of(write_text.call_args.args[0]._df, "command") == 2
    assert_same_rows(streams.select("n_commits", "n_blobs", "n_edits"), [(3, 2, 2)])


def test_workbooks_in_one_row_group_are_decoded_on_all_cores(spark, configure):
    configure({"files.maxPartitionBytes": "1k"})
    files = spark.range(800, numPartitions=1).selectExpr(
        "string(id) AS path", "unhex(sha2(string(id), 256)) AS content"
    )
    decoded = decode_workbooks(materialize(files)).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [count for _, count in decoded.groupBy("task").count().collect()]
    assert (
        sum(partition_sizes) == 800
        and max(partition_sizes) <= 800 / spark.sparkContext.defaultParallelism + 1
    )


def test_refresh_plan_prunes_text_columns_before_replaying_histories(
    spark, tmp_path, writes
):
    plan = QUERIES["history_refresh_plan"](spark, write_two_versions(tmp_path))
    assert sum("comments" in df.columns for df in writes.frames) == 2
    assert_same_rows(plan, [("P-1", "keep", 3, 3, 3)])


def test_blame_materializes_only_contents_referenced_by_changes(
    spark, tmp_path, writes
):
    files = read_table(spark, write_two_versions(tmp_path), "archive_files")
    unpacked = unpack_archives(files, contents_of="").stored()
    commits = make_linear_history(
        spark, 3, "concat('Sources P-', nullif(id, 0), '.zip') AS archive"
    )
    blame_df = line_history.blame(
        snapshots.compute_file_changes(commits, unpacked.trees), unpacked.contents
    )
    assert_same_rows(blame_df.select("line", "node"), [("a", 1), ("c", 2)])
    (contents_df,) = [df for df in writes.frames if "n_lines" in df.columns]
    assert contents_df.count() == 2
