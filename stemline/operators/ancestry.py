"""Ancestor traversal to any depth in a graph where every node has at most one parent.

:class:`Ancestry` stores skip pointers in levels. The first level lists each node's next eight
ancestors, the second its ancestors at 8, 16 ... 64 steps, and so on. A level holds only the nodes
deep enough to need it, so the levels shrink quickly and a chain of a million versions needs seven.
Each query then costs one join per level, and no tree is ever collected into a single task.

Nodes may be of any orderable type, and the graph may have cycles.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize_and_measure

FAN_OUT = 8


@dataclass(frozen=True)
class _Level:
    """One index level: ``table`` maps nodes to ancestors at 1 ... FAN_OUT times ``stride`` steps."""

    stride: int
    table: DataFrame
    may_end_higher: bool

    @classmethod
    def build(cls, pointers: DataFrame, stride: int) -> _Level:
        """Build a level from ``pointers`` (node, ancestor at ``stride`` steps) by pointer doubling."""
        # Filter nulls first so both sides of each self-join have the same plan and reuse its shuffles.
        valid_pointers = pointers.toDF("node", "hop").filter("node IS NOT NULL")
        paths = valid_pointers.selectExpr("node", "array(hop) AS hops")
        length = 1
        while length < FAN_OUT:
            # A terminated path uses its own node as the join key to avoid null-key skew.
            # The resulting match is ignored.
            join_condition = F.expr(f"coalesce(get(hops, {length - 1}), node) = _from")
            can_extend = f"size(hops) = {length} AND _onward IS NOT NULL"
            paths = paths.join(
                paths.toDF("_from", "_onward"), join_condition, "left"
            ).selectExpr(
                "node", f"if({can_extend}, concat(hops, _onward), hops) AS hops"
            )
            length *= 2
        # Any path that terminates beyond this level passes through a node with exactly FAN_OUT - 1
        # hops. If there is no such node, every full hop list belongs to a path that enters a cycle.
        table, metrics = materialize_and_measure(
            paths, one_short=f"count_if(size(hops) = {FAN_OUT - 1})"
        )
        return cls(stride, table, metrics["one_short"] > 0)

    def longest_jumps(self) -> DataFrame:
        full_paths = self.table.filter(f"size(hops) = {FAN_OUT}")
        return full_paths.selectExpr("node", f"hops[{FAN_OUT - 1}] AS ancestor")

    def above(self) -> _Level:
        return _Level.build(self.longest_jumps(), self.stride * FAN_OUT)

    def attach(self, df: DataFrame, column: str) -> DataFrame:
        return df.join(self.table.toDF(column, "_hops"), column, "left")

    def fan_out(self, df: DataFrame, column: str) -> DataFrame:
        """Explode each row into the nodes ``_reached`` after ``_hop`` = 0 ... FAN_OUT - 1 strides."""
        reachable_nodes = f"concat(array({column}), slice(coalesce(_hops, array()), 1, {FAN_OUT - 1}))"
        return self.attach(df, column).selectExpr(
            "* EXCEPT (_hops)", f"posexplode({reachable_nodes}) AS (_hop, _reached)"
        )


@dataclass(frozen=True)
class Ancestry:
    """A skip-pointer index over parent links. All methods identify nodes by the ``node`` column."""

    levels: tuple[_Level, ...]

    @classmethod
    def of(cls, edges: DataFrame) -> Ancestry:
        """Index ``edges`` (node, parent); a root has a null parent or no row."""
        levels = [
            _Level.build(edges.select("node", "parent").filter("parent IS NOT NULL"), 1)
        ]
        while levels[-1].may_end_higher:
            levels.append(levels[-1].above())
        return cls(tuple(levels))

    @property
    def span(self) -> int:
        """The path length, in nodes, that the index covers. It exceeds every terminating path."""
        return self.levels[-1].stride * FAN_OUT

    def spanning(self, min_span: int) -> Ancestry:
        """Return an index that also covers at least ``min_span`` nodes of each cyclic path."""
        index = self
        while index.span < min_span:
            index = Ancestry((*index.levels, index.levels[-1].above()))
        return index

    def endless(self) -> DataFrame:
        """Return each ``node`` that reaches a cycle, with its ``ancestor`` at :attr:`span` steps."""
        return self.levels[-1].longest_jumps()

    def roots(self, start_nodes: DataFrame) -> DataFrame:
        """Add each node's ``root`` and ``depth``; both are null if the node reaches a cycle."""
        result = start_nodes.selectExpr("*", "node AS root", "0L AS depth")
        for level in reversed(self.levels):
            last_hops = level.table.selectExpr(
                "node AS root", "element_at(hops, -1) AS _end", "size(hops) AS _n_hops"
            )
            result = result.join(last_hops, "root", "left").selectExpr(
                "* EXCEPT (root, depth, _end, _n_hops)",
                "coalesce(_end, root) AS root",
                f"depth + coalesce(_n_hops, 0) * {level.stride}L AS depth",
            )
        return result.selectExpr(
            "* EXCEPT (root, depth)",
            f"if(depth < {self.span}, root, NULL) AS root",
            f"if(depth < {self.span}, depth, NULL) AS depth",
        )

    def jump(self, start_nodes: DataFrame, steps: str) -> DataFrame:
        """Add the ``ancestor`` at exactly ``steps`` (a SQL expression), or null if past the root."""
        result = start_nodes.selectExpr("*", "node AS ancestor")
        for level in self.levels:
            hop = f"int(({steps}) div {level.stride} % {FAN_OUT})"
            result = level.attach(result, "ancestor").selectExpr(
                "* EXCEPT (ancestor, _hops)",
                f"if({hop} = 0, ancestor, get(_hops, {hop} - 1)) AS ancestor",
            )
        return result

    def walks(self, start_nodes: DataFrame, steps: str) -> DataFrame:
        """Explode each row into one row per ``ancestor`` at a ``distance`` of 0 up to ``steps``.

        ``steps`` is a SQL expression over ``start_nodes``. The longest strides are applied first, so
        no intermediate result is larger than the output. Each row enters at the longest stride it
        can take, so ``start_nodes`` is scanned once per level and should be materialized.
        """
        pending = start_nodes.selectExpr("*", "node AS ancestor", "0L AS distance")
        result = pending.limit(0)
        for level in reversed(self.levels):
            needs_level = F.expr(
                f"({steps}) >= {level.stride if level.stride > 1 else 0}"
            )
            result = result.union(pending.filter(needs_level))
            pending = pending.filter(~needs_level)
            result = level.fan_out(result, "ancestor").selectExpr(
                "* EXCEPT (ancestor, distance, _hop, _reached)",
                "_reached AS ancestor",
                f"distance + _hop * {level.stride}L AS distance",
            )
            result = result.filter(f"distance <= {steps}")
        return result

    def fold_descendants(
        self, values: DataFrame, aggregations: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate ``values`` over each node and all of its descendants.

        ``values`` has ``node``, its ``depth`` and the columns that ``aggregations`` maps to "min",
        "max" or "sum". Aggregating after every second level limits the intermediate fan-out to 64
        per row, regardless of the number of ancestors. No node may reach a cycle.
        """
        for level_index, level in reversed(list(enumerate(self.levels))):
            values = level.fan_out(values, "node").selectExpr(
                "_reached AS node",
                f"depth - _hop * {level.stride}L AS depth",
                *aggregations,
            )
            if level_index % 2 == 0:
                values = values.groupBy("node").agg(
                    *_build_merge_aggregates({"depth": "min", **aggregations})
                )
        return values

    def fold_ancestors(
        self, values: DataFrame, aggregations: Mapping[str, str]
    ) -> DataFrame:
        """Aggregate ``values`` over each node and all of its ancestors.

        ``values`` has one row per ``node`` and includes every ancestor of its nodes. A path that
        enters a cycle is aggregated over its first :attr:`span` nodes.
        """
        nodes = values.select("node")
        aggregated = values.select("node", *aggregations)
        for level in self.levels:
            ancestor_values = aggregated.withColumnRenamed("node", "_reached")
            pairs = join_dimension(
                level.fan_out(nodes, "node"), ancestor_values, ["_reached"]
            )
            aggregated = pairs.groupBy("node").agg(
                *_build_merge_aggregates(aggregations)
            )
        return aggregated


def _build_merge_aggregates(aggregations: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in aggregations.items()
    ]
