"""Links between versions: each row's parent, the chain tips and the successor lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.operators.joins import join_dimension
from stemline.operators.ordering import top_n_per_group


def null_safe_join_key(column: str) -> str:
    """Return SQL for a null-safe join key. Null maps to '', which never occurs in a registry."""
    return f"coalesce({column}, '') AS _key"


def with_parents(registry: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``parent``: the lowest ``pos`` among the other rows whose reference matches ``based_on``.

    Only the row itself is excluded, so the first two rows per reference are sufficient,
    regardless of the number of duplicates.
    """
    join_keys = [*scope, "_key"]
    candidates = (
        top_n_per_group(
            registry.selectExpr(*scope, null_safe_join_key("reference"), "pos"),
            join_keys,
            ["pos"],
            2,
        )
        .groupBy(*join_keys)
        .agg(
            F.expr("min(pos) AS _first"),
            F.expr("nullif(max(pos), min(pos)) AS _second"),
        )
    )
    return join_dimension(
        registry.selectExpr("*", null_safe_join_key("based_on")), candidates, join_keys
    ).selectExpr(
        "* EXCEPT (_key, _first, _second)",
        "if(_first = pos, _second, _first) AS parent",
    )


def link_versions(registry: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``parent`` and ``is_tip``. A row is a tip if no newer row is based on its reference."""
    join_keys = [*scope, "_key"]
    newest_successors = (
        registry.selectExpr(*scope, null_safe_join_key("based_on"), "pos")
        .groupBy(*join_keys)
        .agg(F.expr("min(pos) AS _newest"))
    )
    linked = with_parents(registry, scope).selectExpr(
        "*", null_safe_join_key("reference")
    )
    return join_dimension(linked, newest_successors, join_keys).selectExpr(
        "* EXCEPT (_key, _newest)", "coalesce(_newest >= pos, true) AS is_tip"
    )


def build_successor_rows(registry: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per successor, so that no successor list has to fit in a single array.

    ``place`` is only a sort key: it orders the successors of each ``based_on`` from newest to
    oldest.
    """
    return registry.selectExpr(*scope, "based_on", "pos AS place", "reference")


def collect_successor_lists(
    successor_rows: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Collect successor references per ``based_on``, newest first, keeping nulls and duplicates."""
    return successor_rows.groupBy(*scope, "based_on").agg(
        F.expr(
            "sort_array(collect_list(struct(place, reference))).reference AS successors"
        ),
        F.expr("count(*) AS n_successors"),
    )
