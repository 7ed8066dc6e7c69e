"""Queries on the links between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.lineage import kinship
from stemline.lineage.graph import Lineage
from stemline.queries.inputs import build_lineage, publish_and_read
from stemline.sources.exports import read_lines


def _load_lineage(spark: SparkSession, data_dir: str, *columns: str) -> Lineage:
    return build_lineage(read_lines(spark, data_dir), "id", *columns)


def version_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version with its parent, tip flag and child count."""
    lineage = _load_lineage(spark, data_dir)
    child_counts = lineage.links.groupBy(F.expr("parent AS pos")).count()
    links = lineage.describe(lineage.links, "parent", "id").join(
        child_counts, "pos", "left"
    )
    return links.selectExpr(
        "id",
        "pos",
        "reference",
        "parent_id",
        "is_tip",
        "coalesce(count, 0) AS n_children",
    )


def version_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's family root and its depth from that root."""
    return kinship.roots(_load_lineage(spark, data_dir))


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predecessor cycles and all versions whose ancestry leads into one."""
    return kinship.cycles(_load_lineage(spark, data_dir))


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transitive closure: one row per version and ancestor."""
    return publish_and_read(
        "closure", kinship.find_ancestors(_load_lineage(spark, data_dir))
    )


def descendant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's descendant count and subtree height."""
    return kinship.descendant_counts(_load_lineage(spark, data_dir))


def repair_version_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair version dates that are missing or earlier than an ancestor's date."""
    return kinship.enforce_monotonic_dates(
        _load_lineage(spark, data_dir, "creation_date")
    )


def connected_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group references across all targets into connected components, one per repository."""
    return kinship.find_connected_families(read_lines(spark, data_dir))


def bridge_filtered_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconnect histories that were disconnected by the target filter."""
    return kinship.link_to_selected_ancestors(read_lines(spark, data_dir))
