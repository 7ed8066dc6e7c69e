"""Ingest source archives as they arrive and join them with streamed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stemline.archives.unpack import is_archive, unpack_archives
from stemline.functions.dates import MICROS_PER_DAY, micros_between, seconds_between
from stemline.lineage.registry import (
    DEFAULT_TARGET_PATTERN,
    distinct_references,
    is_selected,
)
from stemline.operators.joins import null_safe_semi_join
from stemline.operators.ordering import top_n_per_group
from stemline.operators.substrings import SubstringIndex, join_containing
from stemline.runtime.parallel import run_concurrently
from stemline.runtime.scratch import materialize, materialize_and_measure
from stemline.sinks.store import Store
from stemline.sources.exports import with_reference
from stemline.streaming.batches import into_store, stored_like, unseen

JOIN_WINDOW_DAYS = 30


def ingest_archives(
    files: DataFrame, registry: DataFrame, store: Store
) -> DataStreamWriter:
    """Unpack each incoming archive once and update the archive chosen for each version.

    ``archives``, ``trees`` and ``quarantine`` are append-only. ``chosen_archives`` is upserted
    with the lexicographically smallest matching path for each reference.
    """
    reference_index = SubstringIndex.of(
        materialize(distinct_references(registry)), "reference"
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        unpacked = unpack_archives(batch).stored()
        existing_archives = stored_like(store, "archives", unpacked.tree_sizes)
        new_archives = materialize(
            unseen(unpacked.tree_sizes, existing_archives, "archive")
        )
        # Materialize so Spark knows this side is small and scans the registry without shuffling it.
        substrings = materialize(reference_index.pieces(new_archives, "archive"))
        new_matches = substrings.join(reference_index.rows, "reference")
        existing_matches = stored_like(store, "chosen_archives", new_matches)
        candidates = null_safe_semi_join(
            existing_matches, substrings.select("reference")
        ).unionByName(new_matches)
        chosen_archives = materialize(
            top_n_per_group(candidates, ["reference"], ["archive"])
        )
        new_paths = new_archives.select("archive")
        with store.release() as release:
            release.append_batch("archives", new_archives)
            release.append_batch(
                "trees",
                null_safe_semi_join(unpacked.tree_files.drop("blob_id"), new_paths),
            )
            release.append_batch(
                "quarantine",
                null_safe_semi_join(unpacked.quarantine, new_paths.toDF("path")),
            )
            release.patch(
                "chosen_archives", chosen_archives.select("reference"), chosen_archives
            )

    return into_store(files.filter(is_archive()), store, "archives", process_batch)


def version_archive_pairs(
    updates: DataFrame,
    files: DataFrame,
    store: Store,
    target_pattern: str = DEFAULT_TARGET_PATTERN,
    window_days: int = JOIN_WINDOW_DAYS,
) -> DataStreamWriter:
    """Append matching updates and archives that are at most ``window_days`` apart to ``pairs``.

    Spark's stream-stream join requires an equality condition, but this join matches paths that
    contain a reference. The streams are therefore unioned and stored in ``arrivals``, and each
    micro-batch is joined with itself and with stored arrivals close in event time. State never
    expires, so late data is still matched. Event time is bucketed into window-sized periods, and
    only the same and adjacent periods are scanned.
    """
    window_micros = window_days * MICROS_PER_DAY
    versions = (
        with_reference(updates)
        .filter(is_selected(target_pattern))
        .filter("reference IS NOT NULL")
    )
    events = versions.selectExpr(
        "update_id", "reference", "exported_at AS at"
    ).unionByName(
        files.filter(is_archive()).selectExpr("path", "modified_at AS at"),
        allowMissingColumns=True,
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        batch_events, metrics = materialize_and_measure(
            batch.distinct().withColumn(
                "period", F.expr(f"unix_micros(at) div {window_micros + 1}")
            ),
            periods="collect_set(period)",
        )
        periods_to_scan = sorted(
            {period + offset for period in metrics["periods"] for offset in (-1, 0, 1)}
        )
        stored_events = stored_like(store, "arrivals", batch_events).filter(
            F.col("period").isin(periods_to_scan)
        )
        new_events = materialize(batch_events.subtract(stored_events))
        new_version_pairs, stored_version_pairs = run_concurrently(
            store.spark,
            lambda: _join_within_window(
                new_events, new_events.unionByName(stored_events), window_micros
            ),
            lambda: _join_within_window(stored_events, new_events, window_micros),
        )
        with store.release() as release:
            release.append_batch("arrivals", new_events.sortWithinPartitions("period"))
            release.append_batch(
                "pairs", new_version_pairs.unionByName(stored_version_pairs)
            )

    return into_store(events, store, "pairs", process_batch)


def _join_within_window(
    version_events: DataFrame, file_events: DataFrame, window_micros: int
) -> DataFrame:
    versions = version_events.filter("update_id IS NOT NULL").selectExpr(
        "update_id",
        "reference",
        "at AS exported_at",
        "explode(sequence(period - 1, period + 1)) AS period",
    )
    files = file_events.filter("path IS NOT NULL").selectExpr(
        "path", "at AS modified_at", "period"
    )
    time_columns = ("exported_at", "modified_at")
    return (
        join_containing(files, "path", versions, "reference", on=["period"])
        .filter(F.abs(micros_between(*time_columns)) <= window_micros)
        .select(
            "update_id",
            "path",
            "reference",
            seconds_between(*time_columns).alias("lag_s"),
        )
    )
