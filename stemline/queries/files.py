"""Queries on the files of every commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stemline.functions.commit_text import author_name
from stemline.history import hashing, line_history, snapshots, staging
from stemline.history.commits import COMMIT_KEY, TEXT_COLUMNS, with_commit_metadata
from stemline.lineage.estimates import estimate_repository_sizes
from stemline.operators.joins import join_dimension
from stemline.plans.contents import replace_import_streams
from stemline.queries.inputs import (
    load_commits_and_sources,
    publish_and_read,
    create_scratch_store,
    load_commits_with_archives,
)


def commit_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's effective archive: its own, or the most recent preceding one."""
    commits = load_commits_with_archives(spark, data_dir).filter("commit_seq > 0")
    return commits.select(*COMMIT_KEY, "reference", "archive", "is_own", "from_seq")


def nearest_archived_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each commit's nearest archived ancestor and flag sources from another branch."""
    return snapshots.find_nearest_archived_ancestors(
        load_commits_with_archives(spark, data_dir)
    )


def commit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complete file tree of every commit, clustered by run."""
    commits, unpacked = load_commits_and_sources(spark, data_dir)
    return publish_and_read(
        "snapshots", snapshots.build_snapshots(commits, unpacked.trees, clustered=True)
    )


def snapshot_ignore_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's file tree, excluding new files that match its ignore rules."""
    commits, unpacked = load_commits_and_sources(
        spark, data_dir, contents_of=staging.IGNORE_FILE
    )
    return snapshots.build_snapshots(
        staging.with_ignore_rules(commits, unpacked), unpacked.trees
    )


def unstaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ignored files of each commit, with the pattern that excluded them."""
    commits, unpacked = load_commits_and_sources(
        spark, data_dir, contents_of=staging.IGNORE_FILE
    )
    return staging.unstaged_files(commits, unpacked)


def approx_repository_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct file contents and paths in each family's repository."""
    commits, unpacked = load_commits_and_sources(spark, data_dir)
    return estimate_repository_sizes(commits, unpacked.trees)


def commit_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, modified or deleted by each commit."""
    commits, unpacked = load_commits_and_sources(spark, data_dir)
    return snapshots.compute_file_changes(commits, unpacked.trees).drop("node")


def file_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that a commit renamed without changing their content."""
    return snapshots.detect_renames(commit_file_changes(spark, data_dir))


def commit_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and lines changed by each commit; empty commits report zeros."""
    commits, unpacked = load_commits_and_sources(spark, data_dir, contents_of="")
    changes = snapshots.compute_file_changes(commits, unpacked.trees)
    return line_history.compute_line_stats(commits, changes, unpacked.contents)


def _add_commit_attribution(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Join to ``commits`` on ``node`` to add commit_seq, reference and author_name."""
    authors = commits.select(
        "node", "commit_seq", "reference", author_name().alias("author_name")
    )
    return join_dimension(rows, authors, ["node"])


def file_last_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version and author that last changed each file at each branch head."""
    commits, unpacked = load_commits_and_sources(spark, data_dir, "author")
    last_changes = snapshots.find_last_changes(commits, unpacked.trees)
    attributed = _add_commit_attribution(last_changes, commits).withColumnRenamed(
        "commit_seq", "changed_seq"
    )
    return attributed.select(
        "run",
        "branch",
        "rel_path",
        "changed_seq",
        "reference",
        "author_name",
        "distance",
    )


def line_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version and author that introduced each line at each trunk head."""
    commits, unpacked = load_commits_and_sources(
        spark, data_dir, "author", contents_of=""
    )
    trunk_commits = commits.filter("is_trunk")
    changes = snapshots.compute_file_changes(trunk_commits, unpacked.trees)
    return _add_commit_attribution(
        line_history.blame(changes, unpacked.contents), trunk_commits
    ).select(
        "run", "rel_path", "line_no", "line", "commit_seq", "reference", "author_name"
    )


def commit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commit's Git id, which depends on its tree, metadata and all its ancestors."""
    commits, unpacked = load_commits_and_sources(
        spark, data_dir, *TEXT_COLUMNS, git_ids=True
    )
    return hashing.commit_ids(
        hashing.with_tree_ids(with_commit_metadata(commits), unpacked)
    )


def export_import_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each family's history for ``git fast-import`` and return the stream index."""
    commits, unpacked = load_commits_and_sources(
        spark, data_dir, *TEXT_COLUMNS, contents_of=""
    )
    store = create_scratch_store(spark, "streams")
    with store.release() as release:
        replace_import_streams(release, with_commit_metadata(commits), unpacked)
    return store.read("stream_index")
