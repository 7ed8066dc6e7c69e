"""Queries on the registry: the lines of the selected target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stemline.lineage import audit, estimates
from stemline.lineage.links import collect_successor_lists, build_successor_rows
from stemline.lineage.registry import select_versions, with_positions
from stemline.plans.prepare import store_registry
from stemline.queries.inputs import publish_and_read, create_scratch_store, get_versions
from stemline.sources.exports import read_lines
from stemline.sources.tables import LINE_KEY, read_table

OUTPUT_COLUMNS = (
    "reference",
    "based_on",
    "creation_date",
    "target",
    "author",
    "comments",
)


def build_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed, filtered, numbered and sorted registry and return its main columns."""
    store = create_scratch_store(spark, "registry")
    store_registry(read_lines(spark, data_dir), store)
    return store.read("registry").select(
        *LINE_KEY,
        "id",
        "pos",
        *OUTPUT_COLUMNS,
        "archive_date",
        "study_number",
        "expedition_date",
    )


def successor_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the list of successors for each referenced predecessor, newest first."""
    registry = with_positions(get_versions(read_lines(spark, data_dir)))
    return publish_and_read(
        "relation", collect_successor_lists(build_successor_rows(registry))
    )


def duplicate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate references, how their rows differ and which row links resolve to."""
    return audit.duplicate_references(
        get_versions(read_lines(spark, data_dir), "id", "author", "comments")
    )


def dangling_predecessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions whose history is truncated because their predecessor cannot be resolved."""
    lines = read_lines(spark, data_dir)
    return audit.dangling_predecessors(get_versions(lines, "id"), lines)


def predecessor_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest existing references for predecessors with a single-character typo."""
    lines = read_lines(spark, data_dir)
    return audit.find_typo_candidates(select_versions(lines), lines)


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the migration's author map, with one identity per email address."""
    return audit.author_identities(select_versions(read_lines(spark, data_dir)))


def approx_release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical and upper-tail time gaps between a version and its predecessor."""
    return estimates.estimate_release_gaps(
        with_positions(get_versions(read_lines(spark, data_dir)))
    )
