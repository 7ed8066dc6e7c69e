"""Queries that build version chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.lineage.graph import chain_label, summarize_families
from stemline.operators.ordering import add_row_numbers
from stemline.plans.prepare import prepare, prepare_deliveries, prepare_per_target
from stemline.plans.update import apply_updates
from stemline.queries.inputs import (
    build_lineage,
    create_prepared_store,
    create_scratch_store,
)
from stemline.sinks.csv_files import write_base_references
from stemline.sources.exports import read_lines
from stemline.sources.tables import LINE_KEY, read_table

MEMBER_COLUMNS = (
    "chain_id",
    "seq",
    "base_reference",
    "id",
    "reference",
    "based_on",
    "creation_date",
)


def build_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first stage of a migration and return the members of the stored chains."""
    return create_prepared_store(spark, data_dir).read("chains").select(*MEMBER_COLUMNS)


def rebuild_for_other_target(
    spark: SparkSession, data_dir: str, target_pattern: str = "SD MX|^LD CT"
) -> DataFrame:
    """Prepare a store for the default target, rebuild it for another and return the new chains."""
    store = create_prepared_store(spark, data_dir)
    prepare(read_lines(spark, data_dir), store, target_pattern)
    return store.read("chains").select(*MEMBER_COLUMNS)


def workbooks_to_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chains of all delivered registries from raw sheets and return their members."""
    store = create_scratch_store(spark, "deliveries")
    prepare_deliveries(read_table(spark, data_dir, "sheet_rows"), store)
    return store.read("chains").select("delivery_id", *MEMBER_COLUMNS)


def chains_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each target's chains independently, and return one row per chain."""
    store = create_scratch_store(spark, "targets")
    prepare_per_target(read_lines(spark, data_dir), store)
    tips = store.read("chains").filter("seq = chain_len")
    return tips.selectExpr(
        "target",
        "chain_id",
        "base_reference",
        "reference AS tip_reference",
        "chain_len",
    )


def chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chain with its label, length, base and tip, without expanding members."""
    return build_lineage(read_lines(spark, data_dir)).chains.select(
        "chain_id", "base_reference", chain_label(), "chain_len", "tip_reference"
    )


def chains_by_numeric_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chain, sorting dates numerically so invalid ones do not rank as latest."""
    lineage = build_lineage(read_lines(spark, data_dir), "id", date_order="numeric")
    return lineage.chains.select(
        "chain_id", "tip_id", "tip_reference", "base_reference", "chain_len"
    )


def base_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families and their sizes, numbered in first-seen order, and write the names to CSV."""
    lineage = build_lineage(read_lines(spark, data_dir))
    families = add_row_numbers(
        summarize_families(lineage.chains), ["first_chain_id"], "list_no", start=1
    )
    with create_scratch_store(spark, "families").release() as release:
        release.replace_files(
            "base_references", lambda path: write_base_references(families, path)
        )
    versions = lineage.first_places(lineage.chains)
    version_counts = versions.groupBy("root").agg(F.expr("count(*) AS n_versions"))
    return families.join(version_counts, "root").select(
        "base_reference",
        "list_no",
        "first_chain_id",
        "n_chains",
        "n_versions",
        "longest_chain",
    )


def refresh_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the chains, relink the families affected by export updates, and return all chains."""
    store = create_scratch_store(spark, "chains")
    prepare(read_lines(spark, data_dir), store, expect_updates=True)
    apply_updates(store, read_table(spark, data_dir, "export_updates"))
    return store.read("chains").select(
        "tip_source",
        "tip_row_no",
        "seq",
        "base_reference",
        *LINE_KEY,
        "reference",
        "creation_date",
    )
