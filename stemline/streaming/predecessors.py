"""Track streamed versions as pending until their predecessor arrives.

Pending versions never expire, and many of them reference the same placeholder. They are therefore
stored in a table rather than in per-key state, where the skewed key would overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stemline.lineage.registry import distinct_references
from stemline.operators.joins import join_dimension, null_safe_semi_join
from stemline.operators.ordering import top_n_per_group
from stemline.runtime.scratch import materialize
from stemline.sinks.store import Store
from stemline.sources.exports import with_reference
from stemline.streaming.batches import into_store, stored_like

_DEPENDENCY_COLUMNS = ["update_id", "reference", "based_on", "received_at"]


def store_known_references(lines_df: DataFrame, store: Store) -> None:
    """Publish the references that exist before the stream starts."""
    with store.release() as release:
        release.replace("known_references", distinct_references(lines_df))


def predecessor_arrivals(updates_df: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each update that references a predecessor into ``predecessors``, with its ``status``.

    The status is 'known' if the predecessor existed before the stream started, 'in_order' if it
    arrived no later than the update, 'waited' if it arrived later, and 'pending' otherwise.
    """
    return into_store(
        with_reference(updates_df).select(*_DEPENDENCY_COLUMNS),
        store,
        "predecessors",
        _upsert_predecessors,
    )


def _upsert_predecessors(store: Store, batch: DataFrame) -> None:
    updates_df = materialize(batch.distinct())
    batch_arrivals_df = updates_df.filter("reference IS NOT NULL").select(
        "reference", "received_at", "update_id"
    )
    dependencies_df = updates_df.filter("based_on IS NOT NULL")

    # An update cannot be its own predecessor, so keep the first two arrivals of each reference.
    lookup_keys_df = batch_arrivals_df.select("reference").union(
        dependencies_df.select("based_on")
    )
    stored_arrivals_df = null_safe_semi_join(
        stored_like(store, "first_arrivals", batch_arrivals_df), lookup_keys_df
    )
    candidates_df = stored_arrivals_df.union(batch_arrivals_df).distinct()
    arrivals_df = materialize(
        top_n_per_group(candidates_df, ["reference"], ["received_at", "update_id"], 2)
    )

    if store.has("predecessors"):
        new_arrivals_df = null_safe_semi_join(
            arrivals_df, updates_df.select("update_id")
        )
        changed_keys_df = new_arrivals_df.selectExpr("reference AS based_on")
        stored_dependencies_df = (
            store.read("predecessors")
            .filter("status != 'known'")
            .select(*_DEPENDENCY_COLUMNS)
        )
        dependencies_df = dependencies_df.unionByName(
            null_safe_semi_join(stored_dependencies_df, changed_keys_df)
        ).distinct()
    known_df = null_safe_semi_join(
        store.read("known_references"), updates_df.selectExpr("based_on AS reference")
    )
    upserts_df = materialize(_with_status(dependencies_df, known_df, arrivals_df))

    with store.release() as release:
        release.patch("first_arrivals", arrivals_df.select("reference"), arrivals_df)
        release.patch("predecessors", upserts_df.select("update_id"), upserts_df)


def _with_status(
    dependencies_df: DataFrame, known_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    candidates_df = arrivals_df.groupBy(F.expr("reference AS based_on")).agg(
        F.expr("collect_list(struct(update_id, received_at)) AS offers")
    )
    known_flags_df = known_df.selectExpr("reference AS based_on", "true AS is_known")
    arrived_at_expr = (
        "array_min(filter(offers, offer -> offer.update_id != update_id).received_at)"
    )
    return (
        join_dimension(
            join_dimension(dependencies_df, known_flags_df, ["based_on"]),
            candidates_df,
            ["based_on"],
        )
        .selectExpr("*", f"{arrived_at_expr} AS arrived_at")
        .selectExpr(
            *_DEPENDENCY_COLUMNS,
            """CASE
                WHEN is_known THEN 'known'
                WHEN arrived_at <= received_at THEN 'in_order'
                WHEN arrived_at > received_at THEN 'waited'
                ELSE 'pending'
            END AS status""",
            "if(is_known OR arrived_at <= received_at, received_at, arrived_at) AS resolved_at",
        )
    )
