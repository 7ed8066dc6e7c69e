"""Test each streaming job on out-of-order batches, with a restart after a lost commit log entry."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from stemline import cli
from tests.support.awkward_data import write_table
from tests.support.compare import assert_same_rows


@pytest.fixture
def run_stream(spark, awkward, store, tmp_path):
    def run(job: str) -> None:
        options = [f"--parquet={awkward.data_dir}", "--files-per-batch=1"]
        for batch_ids in ((0, 1), (2,)):
            for table in ("export_updates", "archive_files"):
                rows = awkward.table(table)
                random.Random(4).shuffle(rows)
                for n in batch_ids:
                    write_table(tmp_path / table / f"{n}.parquet", table, rows[n::3])
            # Simulate a crash between publishing a batch and checkpointing it, so Spark reruns it.
            for commit_file in Path(store.folder).glob("_checkpoints/*/commits/*1*"):
                commit_file.unlink()
            cli.main(
                ["stream", job, str(tmp_path), *options, f"--output={store.folder}"],
                spark,
            )

    return run


def test_daily_activity(awkward, store, run_stream):
    run_stream("activity")
    assert_same_rows(store.read("activity"), awkward.stream_update_activity())


def test_predecessor_arrivals(awkward, store, run_stream):
    run_stream("predecessors")
    statuses = store.read("predecessors").drop("received_at")
    assert_same_rows(statuses, awkward.stream_predecessor_arrival())


def test_archive_ingestion(awkward, store, run_stream):
    run_stream("archives")
    assert_same_rows(store.read("chosen_archives"), awkward.stream_archive_ingest())
    assert_same_rows(store.read("trees"), awkward.archive_trees())
    invalid_archives = [
        row[:2]
        for row in awkward.archive_health()
        if row[1] in ("unreadable", "unsafe")
    ]
    assert_same_rows(store.read("quarantine"), invalid_archives)


def test_version_archive_join(awkward, store, run_stream, writes):
    run_stream("pairs")
    assert_same_rows(store.read("pairs"), awkward.stream_version_archive_join())
    scans = [
        line
        for plan in writes.plans
        for line in plan.splitlines()
        if "/arrivals/" in line
    ]
    assert scans and all(
        "In(period" in scan.partition("PushedFilters")[2] for scan in scans
    )
