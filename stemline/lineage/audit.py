"""Pre-migration data quality checks that find and quantify problems in the exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.functions import commit_text
from stemline.functions.dates import created_on
from stemline.functions.keys import normalize_reference
from stemline.lineage.registry import distinct_references, newest_first
from stemline.operators.edits import join_on_edit_distance_one
from stemline.operators.joins import join_dimension
from stemline.operators.ordering import top_n_per_group
from stemline.runtime.parallel import ensure_min_partitions
from stemline.runtime.scratch import materialize
from stemline.sources.exports import Exports


def profile_columns(exports: Exports) -> DataFrame:
    """Report missing, distinct, padded and multi-line value counts and max length per column."""

    def count_values(source: str, export: DataFrame) -> DataFrame:
        text_columns = [name for name in export.columns if name != "row_no"]
        # A zero-weight placeholder row keeps the columns of an empty export in the report.
        placeholder = export.sparkSession.sql("SELECT 0 AS weight")
        weighted = (
            ensure_min_partitions(export)
            .selectExpr("*", "1 AS weight")
            .unionByName(placeholder, True)
        )
        unpivoted = weighted.unpivot(["weight"], text_columns, "column_name", "value")
        return unpivoted.groupBy(
            F.lit(source).alias("source"),
            "column_name",
            F.expr("nullif(value, '') AS value"),
        ).agg(F.expr("sum(weight) AS n"))

    def count_rows_where(condition: str, alias: str) -> Column:
        return F.expr(f"sum(if({condition}, n, 0)) AS {alias}")

    value_counts = reduce(
        DataFrame.unionByName, [count_values(*item) for item in exports.items()]
    )
    return value_counts.groupBy("source", "column_name").agg(
        count_rows_where("true", "n_rows"),
        count_rows_where("value IS NULL", "n_missing"),
        F.expr("count(value) AS n_distinct"),
        count_rows_where("startswith(value, ' ') OR endswith(value, ' ')", "n_padded"),
        count_rows_where(
            r"contains(value, '\n') OR contains(value, '\r')", "n_multiline"
        ),
        F.expr("max(length(value)) AS max_length"),
    )


def duplicate_references(registry: DataFrame) -> DataFrame:
    """Return each duplicated reference with the ``id`` of the row that links resolve to."""
    keyed_rows = registry.filter("reference IS NOT NULL")
    duplicate_keys = keyed_rows.groupBy("reference").count().filter("count > 1")
    duplicate_rows = materialize(
        join_dimension(keyed_rows, duplicate_keys, ["reference"], "semi")
    )
    latest_rows = top_n_per_group(duplicate_rows, ["reference"], newest_first())
    return (
        duplicate_rows.groupBy(
            "reference", "based_on", "creation_date", "author", "comments"
        )
        .count()
        .groupBy("reference", "based_on")
        .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_variants"))
        .groupBy("reference")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_variants) AS n_variants"),
            F.expr("count(*) AS n_predecessors"),
            F.expr("max(based_on <=> reference) AS self_based"),
        )
        .join(latest_rows.selectExpr("reference", "id AS winner_id"), "reference")
        .select(
            "reference",
            "n_rows",
            "n_variants",
            "n_predecessors",
            "winner_id",
            "self_based",
        )
    )


def dangling_predecessors(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """Return rows whose predecessor matches no other registry row, with the likely ``cause``."""
    reference_counts = registry.groupBy(F.expr("reference AS based_on")).agg(
        F.expr("count(*) AS n_holders")
    )
    dangling = join_dimension(
        registry.filter("based_on IS NOT NULL"), reference_counts, ["based_on"]
    ).filter("n_holders IS NULL OR (n_holders = 1 AND based_on = reference)")
    known_refs = distinct_references(lines)
    exact_refs = known_refs.selectExpr("reference AS based_on", "true AS is_known")
    normalized_refs = known_refs.select(
        normalize_reference("reference"), F.lit(True)
    ).toDF("spelling", "is_near")
    normalized = dangling.withColumn("spelling", normalize_reference("based_on"))
    return join_dimension(
        join_dimension(normalized, exact_refs, ["based_on"]),
        normalized_refs.distinct(),
        ["spelling"],
    ).selectExpr(
        "id",
        "reference",
        "based_on",
        """CASE
            WHEN based_on = reference THEN 'self'
            WHEN is_known THEN 'filtered_out'
            WHEN is_near THEN 'spelling'
            ELSE 'unknown'
        END AS cause""",
    )


def find_typo_candidates(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """Return references at edit distance 1 from each predecessor not found in ``lines``."""
    known_refs = materialize(distinct_references(lines).toDF("candidate"))
    predecessor_counts = (
        registry.filter("based_on IS NOT NULL").groupBy("based_on").count()
    )
    unmatched = predecessor_counts.join(
        known_refs.toDF("based_on"), "based_on", "left_anti"
    )
    pairs = materialize(
        join_on_edit_distance_one(
            unmatched, "based_on", ensure_min_partitions(known_refs), "candidate"
        )
    )
    candidate_counts = pairs.groupBy("based_on").agg(F.expr("count(*) AS n_candidates"))
    return join_dimension(pairs, candidate_counts, ["based_on"]).selectExpr(
        "based_on", "candidate", "count AS n_rows", "n_candidates"
    )


def author_identities(
    registry: DataFrame, email_domain: str = commit_text.DEFAULT_EMAIL_DOMAIN
) -> DataFrame:
    """Return the most frequent name spelling and activity statistics per lowercased email."""
    spellings = (
        registry.select(
            commit_text.author_name().alias("author"), created_on().alias("day")
        )
        .groupBy("author")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(day) AS first_on"),
            F.expr("max(day) AS last_on"),
        )
    )
    email = commit_text.author_email(F.lit(True), email_domain)
    return spellings.groupBy(email.alias("email")).agg(
        F.expr("min_by(author, struct(-n, author)) AS usual_name"),
        F.expr("count(*) AS n_spellings"),
        F.expr("sum(n) AS n_versions"),
        F.expr("min(first_on) AS first_on"),
        F.expr("max(last_on) AS last_on"),
    )
