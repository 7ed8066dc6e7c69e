"""Predict whether lines with a missing target belong to the selected target.

Uses logistic regression on each line's categorical columns and the label log-odds of the other
lines with the same product.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.learning.holdout import split
from stemline.lineage.registry import DEFAULT_TARGET_PATTERN, is_selected
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize, materialize_and_measure
from stemline.sinks.store import Store
from stemline.sources.tables import LINE_KEY

CATEGORICAL_COLUMNS = ("source", "hardware", "site", "toolchain", "status")
FEATURES = [*CATEGORICAL_COLUMNS, "product_odds"]
NUM_HASHED_FEATURES = 1 << 12


def label_lines(lines: DataFrame, pattern: str = DEFAULT_TARGET_PATTERN) -> DataFrame:
    """Select the model's input columns and add each line's ``label`` and ``split``."""
    product = F.expr(
        "coalesce(software_pn, substring_index(based_on, '-', 1)) AS product"
    )
    examples = lines.select(
        "row_no", *CATEGORICAL_COLUMNS, product, is_selected(pattern).alias("label")
    )
    return examples.fillna("", list(CATEGORICAL_COLUMNS)).withColumn(
        "split", split("label IS NOT NULL")
    )


def _with_product_odds(examples: DataFrame, product_counts: DataFrame) -> DataFrame:
    # Leave-one-out encoding: exclude a training line's own label to avoid target leakage.
    n_selected_sql = "coalesce(n_selected, 0) - int(split = 'train' AND label)"
    n_other_sql = "coalesce(n_other, 0) - int(split = 'train' AND NOT label)"
    return join_dimension(examples, product_counts, ["product"]).selectExpr(
        "*",
        f"rint(4 * ln(({n_selected_sql} + 0.5D) / ({n_other_sql} + 0.5D))) / 4 AS product_odds",
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hasher.transform(examples)


def train(examples: DataFrame, store: Store) -> None:
    """Fit on the training split and publish ``target_model`` and ``target_products``.

    Lines with identical features and label are aggregated into one weighted row, so the table
    scanned on each solver iteration barely grows with the registry.
    """
    training = examples.filter("split = 'train'")
    product_counts, metrics = materialize_and_measure(
        training.groupBy("product").agg(
            F.expr("count_if(label) AS n_selected"),
            F.expr("count_if(NOT label) AS n_other"),
        ),
        n_products="count(*)",
    )
    with store.release() as release:
        release.replace("target_products", product_counts)
        release.withdraw("target_model")
        if metrics["n_products"]:
            encoded = _with_product_odds(training, product_counts)
            weighted = encoded.groupBy(
                *FEATURES, F.expr("double(label) AS label")
            ).count()
            estimator = LogisticRegression(
                family="binomial", weightCol="count", regParam=1e-3, maxIter=25
            )
            release.replace_files(
                "target_model", estimator.fit(_with_features(weighted)).save
            )


def score(examples: DataFrame, store: Store) -> DataFrame:
    """Add ``score`` and ``predicted`` using the saved model. Without a model, the score is 0.5."""
    if store.has("target_model"):
        model = LogisticRegressionModel.load(*store.locations("target_model"))
        features = _with_features(
            _with_product_odds(examples, store.read("target_products"))
        )
        # Round for reproducibility: floating-point sums differ in their last bits between runs.
        scored = model.transform(features).withColumn(
            "score", F.round(vector_to_array(F.col("probability"))[1], 6)
        )
    else:
        scored = examples.withColumn("score", F.lit(0.5))
    return scored.selectExpr(*examples.columns, "score", "score >= 0.5 AS predicted")


def evaluate(scored: DataFrame) -> DataFrame:
    """Compare test accuracy with a baseline: the majority training label per ``hardware``."""
    majority_labels = (
        scored.filter("split = 'train'")
        .groupBy("hardware")
        .agg(F.expr("count_if(label) >= count_if(NOT label) AS usual"))
    )
    return join_dimension(
        scored.filter("split = 'test'"), majority_labels, ["hardware"]
    ).agg(
        F.expr("count(*) AS n_test"),
        F.expr("avg(int(predicted = label)) AS accuracy"),
        F.expr("avg(int(coalesce(usual, true) = label)) AS baseline_accuracy"),
    )


def predict_target(
    lines: DataFrame, store: Store, pattern: str = DEFAULT_TARGET_PATTERN
) -> DataFrame:
    """Train, score every line with the saved model and publish ``target_evaluation``."""
    examples = label_lines(lines, pattern)
    train(examples, store)
    scored = materialize(score(examples, store))
    with store.release() as release:
        release.replace("target_evaluation", evaluate(scored))
    return scored.select(*LINE_KEY, "split", "label", "score", "predicted")
