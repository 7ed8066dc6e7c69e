"""Predict the predecessor of versions whose ``based_on`` link is missing or mistyped.

A line's candidates are the other references of the same product on earlier lines. The data can be
heavily skewed towards one product, so candidate pairs are never enumerated. Instead, a few
heuristic *rules* each select one candidate, and the model learns which rule to use given the
pattern of the version label and which rules agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.learning.holdout import split
from stemline.operators.joins import join_dimension
from stemline.operators.ordering import forward_fill, add_row_numbers
from stemline.runtime.scratch import materialize
from stemline.sinks.store import Store
from stemline.sources.tables import LINE_KEY

_PRODUCT_KEY = ["source", "software_pn"]

# Each rule selects the latest candidate that matches the line on the given SQL expression.
_LATEST_RULE_KEYS = {
    "latest": "''",
    "same_title": "designation",
    "same_series": r"regexp_extract(version, r'\A(.*\.)?', 0)",
}
RULES = (*_LATEST_RULE_KEYS, "previous_label", "first")

# The preceding version label: '8' -> '7', 'AC' -> 'AB', 'Bx' -> 'B'.
_PREVIOUS_LABEL_SQL = r"""CASE
    WHEN version RLIKE r'[0-9]\z' THEN concat(
        regexp_replace(version, r'[0-9]+\z', ''),
        try_cast(regexp_extract(version, r'[0-9]+\z', 0) AS bigint) - 1
    )
    WHEN version RLIKE r'[A-Z]\z'
        THEN concat(left(version, length(version) - 1), char(ascii(right(version, 1)) - 1))
    ELSE regexp_replace(version, r'[^A-Z0-9]+\z', '')
END"""
# Normalize ``based_on`` if its part number is within edit distance 1 of this product's, ignoring
# case and surrounding spaces.
_NORMALIZED_PREDECESSOR_SQL = """if(
    levenshtein(substring_index(upper(trim(based_on)), '-', 1), upper(software_pn), 1) >= 0,
    concat(software_pn, regexp_extract(upper(trim(based_on)), '-.*', 0)),
    NULL
)"""
_LABEL_SHAPE_SQL = "regexp_replace(regexp_replace(coalesce(version, ''), '[A-Z]+', 'A'), '[0-9]+', '9')"


def label_lines(lines: DataFrame) -> DataFrame:
    """Return lines that have a candidate, with per-rule predictions, ``situation`` and ``split``."""
    versions = materialize(
        lines.filter("source != 'study' AND software_pn IS NOT NULL").select(
            *LINE_KEY, "software_pn", "version", "reference", "based_on", "designation"
        )
    )
    first_occurrences = materialize(
        versions.groupBy(*_PRODUCT_KEY, "reference").agg(F.expr("min(row_no) AS debut"))
    )
    first_references = first_occurrences.groupBy(*_PRODUCT_KEY).agg(
        F.expr("min_by(reference, debut) AS first")
    )

    def with_valid_candidate(df: DataFrame, column: str, value_sql: str) -> DataFrame:
        known_references = first_occurrences.withColumnRenamed("reference", column)
        joined = join_dimension(
            df.withColumn(column, F.expr(value_sql)),
            known_references,
            [*_PRODUCT_KEY, column],
        )
        is_candidate = f"debut < row_no AND {column} != reference"
        return joined.withColumn(
            column, F.expr(f"if({is_candidate}, {column}, NULL)")
        ).drop("debut")

    examples = join_dimension(
        versions.join(_find_latest_candidates(versions), LINE_KEY),
        first_references,
        _PRODUCT_KEY,
    )
    examples = examples.withColumn("first", F.expr("nullif(first, reference)"))
    examples = with_valid_candidate(
        examples, "previous_label", f"concat(software_pn, '-', {_PREVIOUS_LABEL_SQL})"
    )
    examples = with_valid_candidate(examples, "answer", "based_on")
    examples = with_valid_candidate(
        examples, "respelt", f"if(answer IS NULL, {_NORMALIZED_PREDECESSOR_SQL}, NULL)"
    )
    agreement_sql = "transform(picks, pick -> array_position(picks, pick))"
    return (
        examples.selectExpr("*", f"array({', '.join(RULES)}) AS picks")
        .withColumn(
            "situation", F.expr(f"concat(to_json({agreement_sql}), {_LABEL_SHAPE_SQL})")
        )
        .withColumn("split", split("answer IS NOT NULL"))
        .select(
            *LINE_KEY,
            "reference",
            "based_on",
            "answer",
            "respelt",
            "picks",
            "situation",
            "split",
        )
    )


def _find_latest_candidates(versions: DataFrame) -> DataFrame:
    """For each line and rule, find the latest different reference among earlier matching lines.

    This comes from the previous line with the same rule key, skipping consecutive duplicates of
    the current reference.
    """
    rule_keys_sql = ", ".join(
        f"'{rule}', {key_sql}" for rule, key_sql in _LATEST_RULE_KEYS.items()
    )
    group_key_sql = "unhex(md5(to_json(array(rule, source, software_pn, value))))"
    rule_rows = versions.selectExpr(
        "*", f"explode(map({rule_keys_sql})) AS (rule, value)"
    ).selectExpr(*LINE_KEY, "reference", "rule", f"{group_key_sql} AS peers")
    numbered_rows = add_row_numbers(rule_rows, ["peers", "row_no"], "place")
    previous_rows = numbered_rows.selectExpr(
        "peers", "place + 1 AS place", "reference AS pick"
    )
    reference_changes = materialize(
        numbered_rows.join(previous_rows, ["place", "peers"], "left").withColumn(
            "pick", F.expr("nullif(pick, reference)")
        )
    )
    pivot_columns = [
        F.expr(f"max(if(rule = '{rule}', pick, NULL)) AS {rule}")
        for rule in _LATEST_RULE_KEYS
    ]
    candidates = forward_fill(reference_changes, "pick", ["peers"], "place").filter(
        "pick IS NOT NULL"
    )
    return candidates.groupBy(*LINE_KEY).agg(*pivot_columns)


def train(examples: DataFrame, store: Store) -> None:
    """Select the most accurate rule per ``situation`` and publish ``predecessor_model``.

    To avoid overfitting rare situations, a rule must beat 'latest' by at least two correct
    predictions.
    """
    rule_scores_sql = ", ".join(
        f"count_if(picks[{i}] = answer) + {int(i == 0)}" for i in range(len(RULES))
    )
    model = (
        examples.filter("split = 'train'")
        .groupBy("situation")
        .agg(F.expr(f"array({rule_scores_sql}) AS hits"))
        .selectExpr(
            "situation", "int(array_position(hits, array_max(hits))) - 1 AS rule"
        )
    )
    with store.release() as release:
        release.replace("predecessor_model", model)


def score(examples: DataFrame, store: Store) -> DataFrame:
    """Add ``predicted_based_on``, which is always one of the line's candidates."""
    with_rules = join_dimension(
        examples, store.read("predecessor_model"), ["situation"]
    )
    return with_rules.selectExpr(
        *examples.columns, "picks[coalesce(rule, 0)] AS predicted_based_on"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and a latest-candidate baseline."""
    return predictions.filter("split = 'test'").agg(
        F.expr("count(*) AS n_test"),
        F.expr("avg(int(predicted_based_on = answer)) AS accuracy"),
        F.expr("avg(int(picks[0] = answer)) AS baseline_accuracy"),
    )


def predict_predecessor(lines: DataFrame, store: Store) -> DataFrame:
    """Train and score, then publish ``predecessor_evaluation`` and ``predecessor_proposals``.

    ``based_on`` is never used as a feature. If it fuzzy-matches a candidate, the proposal includes
    that candidate as ``respelt`` alongside the prediction.
    """
    examples = materialize(label_lines(lines))
    train(examples, store)
    predictions = score(examples, store)
    proposals = predictions.filter("split = 'unlabelled'")
    with store.release() as release:
        release.replace("predecessor_evaluation", evaluate(predictions))
        release.replace(
            "predecessor_proposals",
            proposals.select(
                *LINE_KEY, "reference", "based_on", "predicted_based_on", "respelt"
            ),
        )
    return predictions.select(*LINE_KEY, "reference", "split", "predicted_based_on")
