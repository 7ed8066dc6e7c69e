"""Substring containment joins, expressed as equi-joins.

Spark plans a join on ``contains`` as a nested loop join. Instead, this module extracts only the
substrings of each text that could match a pattern and equi-joins them to the patterns. Matching is
literal and case-sensitive, strings may have any length, and each matching pair is returned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize_and_measure

ANCHOR_WIDTH = 6
MAX_BROADCAST_ANCHORS = 2_000_000


@dataclass(frozen=True)
class SubstringIndex:
    """A reusable index of the literal search patterns in ``column`` of ``rows``.

    Each pattern is indexed by a short prefix, its anchor. Candidate substrings are extracted only
    where an anchor occurs, and only at the lengths of the patterns that start with it. That leaves
    one or two candidates per text, regardless of how many patterns share a prefix.
    """

    rows: DataFrame
    column: str
    anchors: DataFrame
    anchor_widths: Sequence[int]

    @classmethod
    def of(cls, patterns: DataFrame, column: str) -> SubstringIndex:
        """Build the index, shortening anchors to fit a broadcast. Shorter ones only add candidates."""
        pattern_lengths = patterns.filter(f"{column} IS NOT NULL").selectExpr(
            f"{column} AS _anchor", f"length({column}) AS _length"
        )
        for width in range(ANCHOR_WIDTH, -1, -1):
            grouped = pattern_lengths.groupBy(
                F.expr(f"left(_anchor, {width}) AS _anchor")
            )
            anchors, metrics = materialize_and_measure(
                grouped.agg(F.expr("collect_set(_length) AS _lengths")),
                n_entries="coalesce(sum(size(_lengths)), 0)",
                widths="collect_set(length(_anchor))",
            )
            if metrics["n_entries"] <= MAX_BROADCAST_ANCHORS:
                break
            pattern_lengths = anchors.withColumn("_length", F.explode("_lengths"))
        return cls(patterns, column, anchors, sorted(metrics["widths"]) or [width])

    def pieces(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Explode each row into the distinct substrings of ``text_col`` that may match a pattern."""
        widths = ", ".join(map(str, self.anchor_widths))
        last_offset = f"length({text_col}) - _length + 1"
        substring = F.expr(f"substr({text_col}, _offset, _length)")
        return (
            texts.selectExpr("*", f"explode(array({widths})) AS _length")
            .filter(f"{last_offset} >= 1")
            .selectExpr("*", f"explode(sequence(1, {last_offset})) AS _offset")
            .withColumn("_anchor", substring)
            .join(F.broadcast(self.anchors), "_anchor")
            .withColumn("_length", F.explode("_lengths"))
            .withColumn(self.column, substring)
            .filter(
                f"_offset <= {last_offset} AND instr({text_col}, {self.column}) = _offset"
            )
            .drop("_anchor", "_lengths", "_length", "_offset")
        )

    def found_in(
        self, texts: DataFrame, text_col: str, on: Sequence[str] = ()
    ) -> DataFrame:
        """Inner join where ``text_col`` contains an indexed pattern and the ``on`` keys match."""
        return join_dimension(
            self.pieces(texts, text_col), self.rows, [*on, self.column], "inner"
        )


def join_containing(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Inner join where ``text_col`` contains ``pattern_col`` and the ``on`` keys match."""
    return SubstringIndex.of(patterns, pattern_col).found_in(texts, text_col, on)
