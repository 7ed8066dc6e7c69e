"""Cycle detection in a graph where every node has at most one parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.operators.ancestry import Ancestry
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize


def find_cycles(edges: DataFrame, ancestry: Ancestry) -> DataFrame:
    """Return the ``edges`` (node, parent, label) that reach a cycle, using their ``ancestry`` index.

    Labels uniquely identify nodes. Each returned row gains ``cycle`` (the minimum label on the
    cycle it reaches), ``cycle_len``, ``entry`` (the label of the first cycle node on its path) and
    the ``distance`` to that node.
    """
    rootless_edges = materialize(edges.join(ancestry.endless(), "node", "left_semi"))
    members = _find_cycle_members(rootless_edges, ancestry)
    cycle_lengths = members.groupBy("cycle").agg(F.expr("count(*) AS cycle_len"))
    entry_nodes = join_dimension(members, cycle_lengths, ["cycle"]).selectExpr(
        "node AS root", "label AS entry", "cycle", "cycle_len"
    )
    entry_paths = Ancestry.of(rootless_edges.join(members, "node", "left_anti")).roots(
        rootless_edges
    )
    return (
        join_dimension(entry_paths, entry_nodes, ["root"])
        .drop("root")
        .withColumnRenamed("depth", "distance")
    )


def _find_cycle_members(rootless_edges: DataFrame, ancestry: Ancestry) -> DataFrame:
    """Return the nodes that lie on a cycle, each with that cycle's minimum label as ``cycle``.

    With a large enough span, the jump targets are exactly these nodes. The index grows one level at
    a time until every target is the parent of a target with the same minimum ancestor label.
    """
    while True:
        jump_targets = ancestry.endless().selectExpr("ancestor AS node").distinct()
        candidates = materialize(
            rootless_edges.select("node", "parent", "label").join(jump_targets, "node")
        )
        min_labels = ancestry.fold_ancestors(
            candidates.selectExpr("node", "label AS cycle"), {"cycle": "min"}
        )
        members = materialize(candidates.join(min_labels, "node"))
        parents = members.selectExpr("parent AS node", "cycle").distinct()
        if members.join(parents, ["node", "cycle"], "left_anti").isEmpty():
            return members
        ancestry = ancestry.spanning(ancestry.span + 1)
