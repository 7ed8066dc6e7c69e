"""End-to-end job tests, run through the CLI where a command exists."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from stemline import cli
from stemline.lineage.graph import Lineage
from stemline.lineage.registry import build_numbered_keys, select_versions
from stemline.plans import replay
from stemline.plans.migrate import migrate, migrate_in_waves, migration_report
from stemline.plans.prepare import prepare, prepare_deliveries
from stemline.sinks.store import Store
from stemline.sources.exports import read_lines
from stemline.sources.tables import SOURCES, read_table
from tests.support.awkward_data import COLUMNS, write_table
from tests.support.compare import (
    assert_same_rows,
    read_csv_records,
    get_executed_plan,
    collect_rows,
)
from tests.support.example import make_archive_rows, write_example
from tests.support.lineage_model import build_commit_history, truncate_at_first_orphan


@pytest.fixture
def example(tmp_path) -> str:
    return write_example(tmp_path / "example")


@pytest.fixture(scope="module")
def migrated(spark, awkward, tmp_path_factory) -> Store:
    """Migrate the edge-case dataset from CSV files and an archive folder, and return the store."""
    folder = tmp_path_factory.mktemp("migration")
    for table in (f"{source}_export" for source in SOURCES):
        with open(folder / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, COLUMNS[table])
            writer.writeheader()
            writer.writerows(awkward.table(table))
    for row in awkward.table("archive_files"):
        path = folder / "archives" / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    input_args = [f"--csv={folder}", f"--archive-folder={folder}/archives"]
    cli.main(["migrate", *input_args, f"--output={folder}/output"], spark)
    return Store(spark, f"{folder}/output")


def test_replay_requests_use_only_the_selected_target(spark, example, store):
    requests = [
        {"request_id": 1, "selector": "M9"},
        {"request_id": 2, "selector": "P1"},
    ]
    write_table(Path(example, "requests.parquet"), "replay_requests", requests)
    output_arg = f"--output={store.folder}"
    cli.main(["prepare", f"--parquet={example}", "--per-target", output_arg], spark)
    args = [f"--chains={store.folder}", "--registry=SD MX", output_arg]
    args += [f"--requests={example}/requests.parquet"]
    cli.main(
        ["replay", *args, f"--archive-table={example}/archive_files.parquet"], spark
    )
    assert_same_rows(
        store.read("outcomes"),
        [
            (1, "done", 1, None, 2, 1, "M9-B", None),
            (2, "empty", 0, None, 0, 0, None, None),
        ],
    )
    assert_same_rows(
        store.read("tags").select("run", "tag"), [(1, "M9-A"), (1, "M9-B")]
    )


def test_min_chain_length_is_configurable(spark, example):
    keys = build_numbered_keys(select_versions(read_lines(spark, example)))
    chains = Lineage(keys, min_length=1).chains.select(
        "chain_id", "tip_reference", "chain_len"
    )
    assert_same_rows(
        chains, [(1, "12000345", 4), (2, "P1-C", 3), (3, "Q2", 1), (4, "12000346", 4)]
    )


def test_file_based_migration_matches_expected_output(migrated, awkward):
    assert_same_rows(migration_report(migrated), awkward.migration_report())
    metadata_columns = ["author_name", "author_email", "message", "commit_unix"]
    commits = migrated.read("commits").select("run", "commit_seq", *metadata_columns)
    assert_same_rows(commits, awkward.commit_metadata())
    assert_same_rows(migrated.read("branches"), awkward.history_branches())
    assert_same_rows(migrated.read("tags"), awkward.history_tags())
    assert_same_rows(migrated.read("snapshots"), awkward.commit_snapshots())
    base_references = read_csv_records(*migrated.locations("base_references"))
    assert base_references == [[row[0]] for row in awkward.base_references()]


def test_data_errors_are_stored_as_rejects(migrated, awkward):
    archive_rejects = [
        ("unusable_archive", commit.id, commit.reference, commit.run)
        for commit in awkward.commits
        if commit.archive and awkward.archives[commit.archive].status != "ok"
    ]
    assert archive_rejects
    assert_same_rows(
        migrated.read("rejects").drop("detail"),
        [*awkward.history_rejects(), *archive_rejects],
    )


@pytest.mark.parametrize("attach_orphans", [False, True])
def test_orphan_chain_stops_replay_unless_attached(
    spark, migrated, awkward, store, attach_orphans
):
    args = [f"--chains={migrated.folder}", "--selector=T", f"--output={store.folder}"]
    args += [f"--archive-table={awkward.data_dir}/archive_files.parquet"]
    cli.main(["replay", *args, *["--attach-orphans"] * attach_orphans], spark)

    all_commits = build_commit_history("T", awkward.registry.selected_by("T"))
    truncated_commits, orphan_chain = truncate_at_first_orphan(all_commits)
    assert_same_rows(
        store.read("commits").select("commit_seq", "parent_seq", "reference"),
        [
            (c.seq, c.parent_seq, c.reference)
            for c in (all_commits if attach_orphans else truncated_commits)
        ],
    )
    orphan_rejects = (
        store.read("rejects").filter("rule = 'no_fork_point'").select("detail")
    )
    assert_same_rows(orphan_rejects, [] if attach_orphans else [(str(orphan_chain),)])


def test_interrupted_migration_resumes_without_reprocessing(
    spark, awkward, store, writes
):
    class SecondWaveFailingStore(Store):
        def publish(self, state):
            if state["number"] == 4:
                raise ConnectionError
            super().publish(state)

    def read_commits() -> list[tuple]:
        return collect_rows(
            store.read("commits").select("run", "commit_seq", "parent_seq", "message")
        )

    lines = read_lines(spark, awkward.data_dir)
    expected = [
        (*commit.key, commit.parent_seq, commit.texts[2]) for commit in awkward.commits
    ]
    with pytest.raises(ConnectionError):
        migrate_in_waves(SecondWaveFailingStore(spark, store.folder), lines, n_waves=2)
    completed_runs = {run for run, _ in collect_rows(store.read("completed_families"))}
    assert set() < completed_runs < set(awkward.registry.runs) and store.superseded()
    assert_same_rows(
        read_commits(), [row for row in expected if row[0] in completed_runs]
    )
    chain_paths = store.locations("chains")
    first_wave_paths = store.locations("commits")

    for overrides in (
        {"target_pattern": "LD"},
        {"date_order": "numeric"},
        {"email_domain": "x"},
    ):
        with pytest.raises(ValueError, match="was begun with"):
            migrate_in_waves(store, lines, **overrides)
    migrate_in_waves(store, lines, n_waves=5)
    assert writes.scans_of(store, "chains") == 2
    assert "PartitionFilters: [isnotnull(wave" in get_executed_plan(
        store.read("wave_members").filter("wave = 1")
    )
    assert_same_rows(read_commits(), expected)
    assert (store.locations("chains"), store.locations("commits")[:1]) == (
        chain_paths,
        first_wave_paths,
    )

    cli.main(
        ["resume", f"--parquet={awkward.data_dir}", f"--output={store.folder}"], spark
    )
    assert store.release_number == 4


@pytest.mark.parametrize(
    "which", [[], ["--selector=T"], ["--requests={}/replay_requests.parquet"]]
)
def test_replay_scans_stored_chains_twice(
    spark, migrated, awkward, store, writes, which
):
    args = [
        f"--chains={migrated.folder}",
        "--archive-table={}/archive_files.parquet",
        *which,
    ]
    args = [arg.format(awkward.data_dir) for arg in args]
    cli.main(["replay", *args, f"--output={store.folder}"], spark)
    assert writes.scans_of(migrated, "chains") == 2


def test_prunes_part_files_without_referenced_archives(spark, tmp_path):
    for name in "abc":
        write_table(
            tmp_path / f"{name}.parquet", "archive_files", make_archive_rows({name: {}})
        )
    commits = spark.sql("SELECT 'Sources b.zip' AS archive")
    pruned_df = replay._prune_part_files(
        spark.read.parquet(str(tmp_path)), commits.toDF("path")
    )
    # Deliberately corrupt an unreferenced part file so the scan fails if it is opened.
    (tmp_path / "a.parquet").write_bytes(b"?" * (tmp_path / "a.parquet").stat().st_size)
    assert_same_rows(pruned_df.select("path"), commits)


def test_query_command_prints_results(spark, example, capsys):
    cli.main(["query", "version_keys", f"--data={example}"], spark)
    assert "12000345" in capsys.readouterr().out
