"""Match versions to archives by searching archive paths for each version's reference."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.archives.unpack import is_archive
from stemline.lineage.registry import distinct_references
from stemline.operators.joins import join_dimension
from stemline.operators.substrings import SubstringIndex
from stemline.runtime.scratch import materialize


def build_reference_patterns(versions: DataFrame) -> SubstringIndex:
    """Build a substring search index from the distinct references in ``versions``."""
    return replace(
        SubstringIndex.of(versions, "reference"), rows=distinct_references(versions)
    )


def find_candidate_paths(
    reference_index: SubstringIndex, files: DataFrame
) -> DataFrame:
    """Pair each reference with every archive ``path`` that contains it as a substring."""
    return reference_index.found_in(files.select("path").filter(is_archive()), "path")


def match_archives(reference_index: SubstringIndex, files: DataFrame) -> DataFrame:
    """Return ``archive`` (the minimum candidate path) and ``n_candidates`` per matched reference.

    Matching uses paths only, so the selected archive may be unreadable.
    """
    return (
        find_candidate_paths(reference_index, files)
        .groupBy("reference")
        .agg(F.expr("min(path) AS archive"), F.expr("count(*) AS n_candidates"))
    )


def find_suspect_matches(
    versions: DataFrame, lines: DataFrame, files: DataFrame
) -> DataFrame:
    """Find references in ``versions`` whose matched archive likely belongs to another version.

    For example, 'X-1' matches 'X-12.zip'. A path's ``likely_owner`` is the longest reference from
    ``lines`` that it contains. A match is suspect if its reference is a proper substring of
    ``likely_owner``. ``better_archive`` is the minimum non-suspect candidate path, if any.
    """
    candidates = materialize(
        find_candidate_paths(build_reference_patterns(lines), files)
    )
    likely_owners = candidates.groupBy("path").agg(
        F.expr(
            "max_by(reference, struct(length(reference), reference)) AS likely_owner"
        )
    )
    is_suspect_sql = "likely_owner != reference AND contains(likely_owner, reference)"
    return (
        join_dimension(candidates, likely_owners, ["path"])
        .groupBy("reference")
        .agg(
            F.expr("min(path) AS archive"),
            F.expr("min_by(likely_owner, path) AS likely_owner"),
            F.expr(f"min(if({is_suspect_sql}, NULL, path)) AS better_archive"),
        )
        .filter(is_suspect_sql)
        .join(distinct_references(versions), "reference", "left_semi")
    )


def unused_archives(files: DataFrame, references: DataFrame) -> DataFrame:
    """Find archives that no commit uses, with a ``reason`` based on the furthest stage reached.

    ``references`` has one row per known reference, with ``is_selected`` and ``is_committed`` flags.
    An archive is only carried forward from a commit that matched it, so the archives in use are
    exactly those selected by committed references.
    """
    candidates = materialize(
        find_candidate_paths(SubstringIndex.of(references, "reference"), files)
    )
    used_paths = (
        candidates.filter("is_committed")
        .groupBy("reference")
        .agg(F.min("path").alias("path"))
    )
    reasons = candidates.groupBy("path").agg(F.expr("""CASE
                WHEN max(is_committed) THEN 'shadowed'
                WHEN max(is_selected) THEN 'not_committed'
                ELSE 'other_target'
            END AS reason"""))
    archives = files.filter(is_archive()).selectExpr(
        "path", "bigint(octet_length(content)) AS size"
    )
    unused = archives.join(used_paths.select("path"), "path", "left_anti")
    return join_dimension(unused, reasons, ["path"]).selectExpr(
        "path", "coalesce(reason, 'unknown') AS reason", "size AS size_bytes"
    )
