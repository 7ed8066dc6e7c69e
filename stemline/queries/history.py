"""Queries on the commit graph of every family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stemline.history import reconcile, refs
from stemline.history.commits import COMMIT_KEY, COMMIT_TEXTS
from stemline.history.runs import replay_families
from stemline.lineage.updates import updated_lines
from stemline.queries.inputs import (
    build_family_commits,
    build_described_commits,
    build_lineage,
    publish_and_read,
)
from stemline.runtime.parallel import run_concurrently
from stemline.sources.exports import read_lines
from stemline.sources.tables import LINE_KEY, read_table


def commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the committed versions with their sequence number, branch and parent."""
    commits = build_family_commits(read_lines(spark, data_dir), "id")
    return commits.select(
        *COMMIT_KEY, "parent_seq", "branch", "chain_id", "id", "reference"
    )


def commit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author, email, message and timestamp of each commit."""
    return build_described_commits(read_lines(spark, data_dir)).select(
        *COMMIT_KEY, *COMMIT_TEXTS
    )


def history_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch with its fork point and head."""
    return refs.branches(build_family_commits(read_lines(spark, data_dir)))


def history_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tag per committed reference that is a valid Git ref name."""
    return refs.tags(build_described_commits(read_lines(spark, data_dir)))


def branch_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's merge base with the trunk and its ahead/behind commit counts."""
    return refs.branch_divergence(build_family_commits(read_lines(spark, data_dir)))


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rows rejected by a migration: cycles, missing keys and names Git rejects."""
    lineage = build_lineage(read_lines(spark, data_dir), "id")
    return publish_and_read(
        "rejects", reconcile.rejects(lineage, replay_families(lineage))
    ).drop("detail")


def substring_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions skipped because their reference is a substring of an earlier, longer one."""
    lineage = build_lineage(read_lines(spark, data_dir))
    return reconcile.substring_skips(lineage, replay_families(lineage))


def version_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export line's commit, or the stage at which the line was dropped."""
    lines = read_lines(spark, data_dir)
    lineage = build_lineage(lines, *LINE_KEY)
    return reconcile.version_fates(lines, lineage, replay_families(lineage).commits)


def history_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published histories stay valid after export updates and which need a rewrite."""
    lines = read_lines(spark, data_dir)
    updated = updated_lines(lines, read_table(spark, data_dir, "export_updates"))
    old_commits, new_commits = run_concurrently(
        spark,
        lambda: build_described_commits(lines),
        lambda: build_described_commits(updated),
    )
    return reconcile.refresh_plan(old_commits, new_commits)
