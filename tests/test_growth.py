"""Scalability tests: results must stay accurate and cost must scale linearly with family size."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow as pa
import pytest

from stemline.archives.similarity import find_most_similar_archives
from stemline.history import line_history, snapshots
from stemline.learning import creation_day
from stemline.operators.ancestry import Ancestry
from stemline.queries import files, history
from stemline.queries.inputs import load_commits_and_sources
from stemline.sources.exports import read_lines
from tests.support import tolerances
from tests.support.awkward_data import write_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.example import make_archive_rows, make_code_line
from tests.support.expected import Expected


@pytest.mark.parametrize("n_archives", [300, 1_500, 5_000])
def test_similarity_search_stays_accurate_in_large_family(spark, n_archives):
    rng = random.Random(n_archives)
    trees = {
        str(n): rng.sample([f"c{k}" for k in range(40)], 28) for n in range(n_archives)
    }
    file_lists = [
        [{"size_bytes": 1, "sha256": digest} for digest in tree]
        for tree in trees.values()
    ]
    matches = find_most_similar_archives(
        spark.createDataFrame(pa.table({"archive": [*trees], "files": file_lists}))
    )
    archives = [
        SimpleNamespace(path=path, tree=dict(zip(tree, tree)))
        for path, tree in trees.items()
    ]
    assert (
        tolerances.closest_archive(
            SimpleNamespace(sound_archives=archives), collect_rows(matches)
        )
        >= 0.95
    )


def write_branched_trunk(directory, length: int) -> Expected:
    """Write a synthetic trunk with a branch at each version.

    Each branch's first version is skipped because its reference is a substring of a trunk reference.
    """
    lines, trees = [], {}
    for n in range(length):
        for version, parent, day in (
            (f"{n:04}t", f"{n - 1:04}t", 50_000 if n == length - 1 else 30_000),
            (f"{n:04}", f"{n - 1:04}t", 40_000),
            (f"{n:04}b", f"{n:04}", 45_000),
        ):
            lines.append(
                make_code_line(
                    len(lines), "P", version, "SD CT", f"P-{parent}", str(day + n)
                )
            )
        trees[f"P-{n:04}t"] = {
            "fixed": b"",
            "slow": b"%d" % (n // 7),
            "fast": b"%d" % n,
        }
    return Expected(
        write_tables(
            directory, code_export=lines, archive_files=make_archive_rows(trees)
        )
    )


@pytest.mark.parametrize(
    "query", [files.file_last_change, history.substring_skips, files.commit_ids]
)
def test_query_scales_linearly_with_a_branch_at_every_commit(
    spark, tmp_path, monkeypatch, writes, query
):
    # Disable the only quadratic step: expanding each node to all of its ancestors.
    monkeypatch.delattr(Ancestry, "walks")
    rows_written = []
    for length in (70, 280):
        expected = write_branched_trunk(tmp_path / str(length), length)
        expected_rows = list(getattr(expected, query.__name__)())
        assert len(expected_rows) >= length - 1
        assert_same_rows(query(spark, expected.data_dir), expected_rows)
        rows_written.append(writes.take_row_count())
    assert rows_written[1] < 5 * rows_written[0]


def test_blame_materializes_line_ranges_instead_of_individual_lines(
    spark, tmp_path, writes
):
    file_lines = [b"%d\n" % n for n in range(5_000)]
    trees = {}
    for n in range(12):
        file_lines.insert(400 * n, b"added by P-%02d\n" % n)
        trees[f"P-{n:02}"] = {"file": b"".join(file_lines)}
    export_lines = [
        make_code_line(n, "P", f"{n:02}", "SD CT", f"P-{n - 1:02}", f"{n + 10}")
        for n in range(12)
    ]
    data_dir = write_tables(
        tmp_path, code_export=export_lines, archive_files=make_archive_rows(trees)
    )
    commits, unpacked = load_commits_and_sources(spark, data_dir, contents_of="")
    writes.take_row_count()
    changes = snapshots.compute_file_changes(commits, unpacked.trees)
    blame_df = line_history.blame(changes, unpacked.contents, fan_in=3).join(
        commits, "node"
    )
    stripped_lines = [line.decode().strip() for line in file_lines]
    assert_same_rows(
        blame_df.select("line_no", "line", "reference"),
        [
            (n, line, line[-4:] if "added" in line else "P-00")
            for n, line in enumerate(stripped_lines, 1)
        ],
    )
    assert writes.take_row_count() < 100


def test_global_medians_use_preaggregated_daily_counts(spark, awkward, store, writes):
    creation_day.train(
        creation_day.label_lines(read_lines(spark, awkward.data_dir)), store
    )
    (plan,) = [plan for plan in writes.plans if "SinglePartition" in plan]
    assert "hashpartitioning(kind" in plan.partition("SinglePartition")[2]
