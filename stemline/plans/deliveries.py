"""Batch migration of delivered registries, from binary workbooks to commit histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.functions.commit_text import DEFAULT_EMAIL_DOMAIN
from stemline.history.reconcile import version_fates
from stemline.lineage.graph import Lineage
from stemline.lineage.registry import DEFAULT_TARGET_PATTERN
from stemline.operators.joins import join_dimension
from stemline.plans.prepare import (
    convert_workbooks,
    load_converted_workbooks,
    prepare_deliveries,
)
from stemline.plans.replay import replay_registries
from stemline.runtime.scratch import materialize
from stemline.sinks.store import Store
from stemline.sources.sheets import WORKBOOK_KEY
from stemline.sources.tables import SOURCES
from stemline.sources.workbooks import decode_deliveries


def convert_deliveries(files: DataFrame, store: Store) -> None:
    """Convert binary workbooks (path, delivery_id, source, content) from known sources to CSV.

    Workbooks are deduplicated by delivery and source, keeping the path that sorts first.
    Duplicates and files that cannot be decoded are listed in ``unused_workbooks`` with the reason.
    """
    decoded = materialize(
        decode_deliveries(files.filter(F.col("source").isin(*SOURCES)))
    )
    chosen_paths = (
        decoded.filter("line_no = 0")
        .groupBy(*WORKBOOK_KEY)
        .agg(F.min("path").alias("chosen"))
    )
    decoded = join_dimension(decoded, chosen_paths, WORKBOOK_KEY)
    convert_workbooks(
        decoded.filter("path = chosen").selectExpr("*", "0 AS sheet_no"), store
    )
    unused = decoded.filter(
        "error IS NOT NULL OR line_no = 0 AND path != chosen"
    ).selectExpr(
        *WORKBOOK_KEY,
        "path",
        "coalesce(error, concat('displaced by ', chosen)) AS reason",
    )
    with store.release() as release:
        release.replace("unused_workbooks", unused)


def migrate_deliveries(
    files: DataFrame,
    store: Store,
    target_pattern: str = DEFAULT_TARGET_PATTERN,
    date_order: str = "text",
    email_domain: str = DEFAULT_EMAIL_DOMAIN,
) -> DataFrame:
    """Convert the workbooks, build the chains from the CSV files and replay the stored chains.

    Invalid deliveries are listed in ``quarantine``. Returns the export lines of valid deliveries.
    """
    convert_deliveries(files, store)
    sheet_rows = materialize(load_converted_workbooks(store))
    lines = prepare_deliveries(sheet_rows, store, target_pattern, date_order)
    replay_registries(store, email_domain)
    return lines


def build_line_report(lines: DataFrame, store: Store) -> DataFrame:
    """Map each export line of the migrated deliveries to its commit or the step that dropped it."""
    lineage = Lineage(store.read("registry"), ["delivery_id"])
    commit_columns = ("parent_seq", "branch", "author_name", "message", "commit_unix")
    outcomes = version_fates(lines, lineage, store.read("commits"), commit_columns)
    return outcomes.withColumn("row_no", F.expr("int(row_no)")).withColumnRenamed(
        "row_no", "line_no"
    )
