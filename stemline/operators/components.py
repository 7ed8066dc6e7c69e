"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.operators.ancestry import Ancestry
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize, materialize_and_measure


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node reachable from each ``node`` through ``edges`` (a, b).

    Each iteration links every node to its smallest neighbour, if that is smaller than the node, and
    contracts the resulting trees into their roots. The graph at least halves every two iterations
    regardless of its diameter, and later iterations process only the contracted graph.
    """
    root_mappings = []
    while True:
        edges, metrics = materialize_and_measure(
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct(),
            n_edges="count(*)",
        )
        if not metrics["n_edges"]:
            break
        parent_links = materialize(
            edges.groupBy("a").agg(F.min("b")).toDF("node", "parent")
        )
        root_mappings.append(
            materialize(
                Ancestry.of(parent_links).roots(parent_links).select("node", "root")
            )
        )
        edges = _relabel(
            _relabel(edges, "a", root_mappings[-1]), "b", root_mappings[-1]
        )

    labelled = nodes.selectExpr("*", "node AS component")
    if not root_mappings:
        return labelled
    final_mapping = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_mapping = materialize(
            _relabel(mapping, "root", final_mapping).unionByName(final_mapping)
        )
    return _relabel(labelled, "component", final_mapping)


def _relabel(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``root_mapping``, if it has one."""
    roots = root_mapping.selectExpr(f"node AS {column}", "root AS _root")
    joined = join_dimension(df, roots, [column])
    return joined.withColumn(column, F.coalesce("_root", column)).drop("_root")
