"""Lineage graph queries: roots, ancestors, descendants, cycles and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.functions.dates import created_on
from stemline.lineage.graph import Lineage
from stemline.lineage.links import with_parents
from stemline.lineage.registry import (
    DEFAULT_TARGET_PATTERN,
    LINKING_COLUMNS,
    is_selected,
    with_positions,
)
from stemline.operators.ancestry import Ancestry
from stemline.operators.components import connected_components
from stemline.operators.cycles import find_cycles
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize, materialize_and_measure
from stemline.sources.tables import LINE_KEY


def roots(lineage: Lineage) -> DataFrame:
    """Return each version's family root and depth, or nulls if its ancestry contains a cycle."""
    return lineage.describe(lineage.rooted(), "root", "id", "reference").selectExpr(
        "id", "reference", "root_id", "root_reference", "int(depth) AS depth"
    )


def cycles(lineage: Lineage) -> DataFrame:
    """Return each version that reaches a cycle, with that cycle and its entry point."""
    edges = lineage.edges.selectExpr("node", "parent", "id AS label", "reference")
    return find_cycles(edges, lineage.ancestry).selectExpr(
        "label AS id",
        "reference",
        "cycle AS cycle_id",
        "int(cycle_len) AS cycle_len",
        "entry AS entry_id",
        "int(distance) AS distance",
    )


def find_ancestors(lineage: Lineage) -> DataFrame:
    """Return all (version, ancestor) pairs. In a cycle, traversal stops before a node repeats."""
    step_limits, metrics = materialize_and_measure(
        cycles(lineage).selectExpr("id", "distance + cycle_len - 1 AS steps"),
        most_steps="coalesce(max(steps), 0)",
    )
    ancestry = lineage.ancestry.spanning(metrics["most_steps"] + 1)
    start_nodes = lineage.edges.filter("parent IS NOT NULL").select(
        "node", "id", "reference"
    )
    nodes_with_limits = materialize(start_nodes.join(step_limits, "id", "left"))
    pairs = ancestry.walks(nodes_with_limits, f"coalesce(steps, {ancestry.span})")
    return lineage.describe(
        pairs.filter("distance > 0"), "ancestor", "id", "reference"
    ).selectExpr(
        "id",
        "ancestor_id",
        "reference",
        "ancestor_reference",
        "int(distance) AS distance",
    )


def descendant_counts(lineage: Lineage) -> DataFrame:
    """Compute each version's descendant count, leaf descendant count and subtree height."""
    acyclic = lineage.rooted().filter("root IS NOT NULL")
    versions = materialize(acyclic.select("node", "parent", "depth", "id", "reference"))
    parents = versions.selectExpr("parent AS node", "0L AS is_leaf").distinct()
    node_stats = versions.join(parents, "node", "left").selectExpr(
        "node",
        "depth",
        "1L AS n_versions",
        "coalesce(is_leaf, 1) AS n_leaves",
        "depth AS deepest",
    )
    subtree_stats = lineage.ancestry.fold_descendants(
        node_stats, {"n_versions": "sum", "n_leaves": "sum", "deepest": "max"}
    )
    return versions.join(subtree_stats, ["node", "depth"]).selectExpr(
        "id",
        "reference",
        "n_versions - 1 AS n_descendants",
        "if(n_versions = 1, 0, n_leaves) AS n_leaves",
        "int(deepest - depth) AS height",
    )


def enforce_monotonic_dates(lineage: Lineage) -> DataFrame:
    """Make dates non-decreasing by taking the maximum over each version and its ancestors."""
    acyclic = lineage.edges.join(lineage.ancestry.endless(), "node", "left_anti")
    node_dates = materialize(
        acyclic.select("node", "id", created_on().alias("created_on"))
    )
    max_dates = lineage.ancestry.fold_ancestors(
        node_dates.selectExpr("node", "created_on AS repaired_on"),
        {"repaired_on": "max"},
    )
    return node_dates.join(max_dates, "node").selectExpr(
        "id",
        "created_on",
        "repaired_on",
        """CASE
            WHEN repaired_on IS NULL THEN 'undated'
            WHEN created_on IS NULL THEN 'inherited'
            WHEN repaired_on > created_on THEN 'raised'
            ELSE 'kept'
        END AS verdict""",
    )


def find_connected_families(lines: DataFrame) -> DataFrame:
    """Group references from all targets into connected components over their ``based_on`` links."""
    links = materialize(
        lines.filter("reference IS NOT NULL").select("reference", "based_on")
    )
    nodes = links.selectExpr("reference AS node").distinct()
    edges = join_dimension(links.toDF("a", "b"), nodes.toDF("b"), ["b"], "semi")
    members = materialize(
        connected_components(nodes, edges).select("node", "component")
    )
    component_sizes = members.groupBy("component").agg(
        F.expr("count(*) AS family_size")
    )
    return join_dimension(members, component_sizes, ["component"]).selectExpr(
        "node AS reference", "component AS family", "family_size"
    )


def link_to_selected_ancestors(
    lines: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """Link each selected line to its nearest selected ancestor, skipping over other targets."""
    keyed = lines.filter("reference IS NOT NULL").select(
        *LINKING_COLUMNS,
        F.coalesce(is_selected(pattern), F.lit(False)).alias("selected"),
    )
    linked = materialize(
        with_parents(with_positions(keyed)).drop("based_on", "creation_date")
    )
    selected = linked.filter("selected")
    unselected_ancestry = Ancestry.of(
        linked.filter("NOT selected").selectExpr("pos AS node", "parent")
    )
    # A line without a parent resolves to itself, which is treated as no match.
    resolved = unselected_ancestry.roots(
        selected.selectExpr("*", "coalesce(parent, pos) AS node")
    )
    ancestors = selected.selectExpr(
        "pos AS root",
        *[f"{name} AS ancestor_{name}" for name in (*LINE_KEY, "reference")],
    )
    joined = join_dimension(
        resolved.withColumn("root", F.expr("nullif(root, pos)")), ancestors, ["root"]
    )
    return joined.selectExpr(
        *LINE_KEY,
        "reference",
        *ancestors.columns[1:],
        "if(ancestor_source IS NULL, NULL, int(depth)) AS n_bridged",
    )
