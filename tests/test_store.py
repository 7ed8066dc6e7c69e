from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from stemline.runtime import scratch
from stemline.runtime.files import Folder
from stemline.runtime.parallel import run_concurrently
from stemline.sinks import store as store_module
from stemline.sinks.store import Store
from tests.support.compare import assert_same_rows, get_executed_plan


def test_failed_release_leaves_all_tables_unchanged(spark, store):
    with store.release() as release:
        release.replace("a", spark.range(1))
        release.note("step", 1)
    with pytest.raises(Exception, match="disk full"), store.release() as release:
        release.replace("a", spark.range(5))
        release.replace(
            "b", spark.range(1).selectExpr("int(raise_error('disk full')) AS id")
        )
        release.note("step", 2)
    assert_same_rows(store.read("a"), [(0,)])
    assert not store.has("b") and store.notes == {"step": 1}


def test_replace_keeps_existing_files_and_lists_superseded_folders(spark, store):
    with store.release() as release:
        release.replace("a", spark.range(1))
    previous_df, (previous_folder,) = store.read("a"), store.locations("a")
    unmanaged_file = Path(store.folder, "a", "notes.txt")
    unmanaged_file.write_text("mine")
    with store.release() as release:
        release.replace("a", spark.range(5, 6))
    assert_same_rows(store.read("a"), [(5,)])
    assert_same_rows(previous_df, [(0,)])
    assert store.superseded() == [previous_folder] and unmanaged_file.exists()


def test_patches_replace_rows_by_key_and_survive_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    expected = []
    for keys, rows in [
        ([], [("a", 1), ("a", 2), ("b", 1), (None, 1), ("z", 1)]),
        (["a"], [("a", 3)]),
        ([None, "c"], [("c", 1)]),
        (["c", "b"], [("b", 2)]),
        ([None], [(None, 2)]),
        (["z"], []),
        (["a"], [("a", 4)]),
        (["z", None], [("z", 2)]),
        (["b"], []),
        (["a"], [("a", 5)]),
    ]:
        with store.release() as release:
            release.patch(
                "table",
                spark.createDataFrame([(key,) for key in keys], "key string"),
                spark.createDataFrame(rows, "key string, value int"),
            )
        expected = [row for row in expected if row[0] not in keys] + rows
        assert_same_rows(store.read("table"), expected)
    store.compact("table")
    assert_same_rows(spark.read.parquet(*store.locations("table")), expected)


def test_repeated_patches_keep_rows_written_and_join_count_constant(
    spark, store, writes
):
    rows_written, join_counts = [], []
    for n in range(21):
        df = spark.range(10 * n, 10 * n + 10, numPartitions=1)
        with store.release() as release:
            release.patch("table", df, df)
        rows_written.append(writes.take_row_count())
        join_counts.append(get_executed_plan(store.read("table")).count("Join"))
    assert set(rows_written[1:]) == {20} and set(join_counts[2:]) == {2}
    assert_same_rows(store.read("table"), spark.range(210))


def test_releases_are_listed_only_once(spark, store, monkeypatch):
    other_store = Store(spark, store.folder)
    assert store.release_number == other_store.release_number == 0
    monkeypatch.delattr(Folder, "last_name")
    for n in range(2):
        with other_store.release() as release:
            release.note("step", n)
    assert store.in_session(spark).notes == {"step": 1}


def test_small_appends_are_compacted_only_once(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SMALL_PARTS", 2)
    folders = []
    for n in range(6):
        with store.release() as release:
            release.append_batch("table", spark.range(n, n + 1))
        folders.append(store.locations("table"))
    assert (
        list(map(len, folders)) == [1, 2, 1, 2, 3, 2] and folders[5][0] == folders[2][0]
    )
    assert_same_rows(store.read("table"), spark.range(6))


def test_concurrent_write_conflict_fails_the_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.release() as slow_release:
        slow_release.note("writer", "slower")
        with Store(spark, store.folder).release() as fast_release:
            fast_release.note("writer", "faster")
    assert store.notes == {"writer": "faster"}


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table 'chains'"):
        store.read("chains")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    configured_dir = spark.conf.get(scratch.CHECKPOINT_SETTING, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_table() -> Path:
        (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path.from_uri(file)

    unscoped_file = create_scratch_table()
    with scratch.scratch_scope(spark):
        scoped_files = [
            create_scratch_table(),
            *run_concurrently(spark, create_scratch_table),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        unscoped_file.exists()
        and create_scratch_table().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse(monkeypatch):
    monkeypatch.delenv(scratch.LOCAL_FOLDER_VARIABLE, raising=False)
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "tables"}, sparkContext=context
    )
    assert scratch._get_scratch_root(session) == "tables"


def test_cluster_session_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
