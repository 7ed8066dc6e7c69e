"""Queries on the folder of source archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.archives import matching
from stemline.archives.similarity import find_most_similar_archives
from stemline.archives.unpack import unpack_archives
from stemline.lineage.registry import is_selected, select_versions
from stemline.operators.joins import join_dimension
from stemline.plans.contents import blob_usage, store_blobs
from stemline.queries.inputs import (
    build_family_commits,
    publish_and_read,
    read_files,
    create_scratch_store,
)
from stemline.runtime.scratch import materialize
from stemline.sources.exports import read_lines


def archive_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every file, and quarantine unreadable or unsafe archives."""
    unpacked = unpack_archives(read_files(spark, data_dir)).stored()
    publish_and_read("quarantine", unpacked.quarantine)
    return unpacked.manifests.selectExpr(
        "archive AS path", "status", "size_bytes", "n_members", "unpacked_bytes"
    )


def archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the file entries of all valid archives as a table and return it."""
    entries = unpack_archives(read_files(spark, data_dir)).entries
    return publish_and_read(
        "entries", entries.select("archive", "entry", "size_bytes", "sha256")
    )


def archive_project_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's project root with counts of included and excluded files."""

    def count_entries_expr(condition: str, alias: str) -> str:
        return f"bigint(size(filter(entries, e -> {condition}))) AS {alias}"

    return unpack_archives(read_files(spark, data_dir)).usable.selectExpr(
        "archive",
        "root",
        "regexp_count(root, '/') AS root_depth",
        count_entries_expr("e.rel_path IS NOT NULL", "n_kept"),
        count_entries_expr("NOT startswith(e.entry, root)", "n_outside"),
        count_entries_expr("startswith(e.entry, root) AND e.rel_path IS NULL", "n_git"),
    )


def archive_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source tree that would be committed for each archive."""
    files = unpack_archives(read_files(spark, data_dir)).tree_files
    return files.select("archive", "rel_path", "size_bytes", "sha256")


def tree_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's Git tree id and the number of archives that share it."""
    unpacked = unpack_archives(read_files(spark, data_dir), git_ids=True)
    trees = materialize(unpacked.usable.select("archive", "tree_id"))
    archive_counts = trees.groupBy("tree_id").agg(F.expr("count(*) AS n_same"))
    return join_dimension(trees, archive_counts, ["tree_id"]).select(
        "archive", "tree_id", "n_same"
    )


def blob_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store file contents deduplicated by Git blob id and return usage counts per blob."""
    store = create_scratch_store(spark, "blobs")
    store_blobs(read_files(spark, data_dir), store)
    return blob_usage(store)


def closest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archive, find the archive with the most similar source files."""
    return find_most_similar_archives(
        unpack_archives(read_files(spark, data_dir)).trees
    )


def archive_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched archive, if any, and the candidate count for each registry reference."""
    references = matching.build_reference_patterns(
        select_versions(read_lines(spark, data_dir))
    )
    matches = matching.match_archives(references, read_files(spark, data_dir))
    return references.rows.join(matches, "reference", "left").fillna(
        {"n_candidates": 0}
    )


def suspect_archive_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions whose matched archive likely belongs to a longer reference."""
    lines = read_lines(spark, data_dir)
    return matching.find_suspect_matches(
        select_versions(lines), lines, read_files(spark, data_dir)
    )


def unused_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives that no commit uses, with the reason for each."""
    lines = read_lines(spark, data_dir)
    known_refs = lines.select("reference", is_selected().alias("is_selected"))
    committed_refs = build_family_commits(lines).selectExpr(
        "reference", "true AS is_committed"
    )
    references = materialize(
        known_refs.unionByName(committed_refs, allowMissingColumns=True)
        .groupBy("reference")
        .agg(
            F.expr("max(is_selected) AS is_selected"),
            F.expr("max(is_committed) AS is_committed"),
        )
    )
    return matching.unused_archives(read_files(spark, data_dir), references)
