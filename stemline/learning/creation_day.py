"""Impute the creation day of undated versions, whose commits would otherwise be dated 1899.

Each registry line has up to three predictors: its archive date, its shipping date and the creation
dates of neighbouring lines. The model learns the median lag until archiving and until shipping, and
the median day per bucket of line numbers, then predicts the median of the three estimates. Using
medians throughout makes it robust to outliers such as mistyped dates and lines entered years late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.functions.dates import MAX_PLAUSIBLE_DAY, UNIX_EPOCH_DAY, plausible_day
from stemline.learning.holdout import split
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize
from stemline.sinks.store import Store
from stemline.sources.tables import LINE_KEY

# A stretch is a bucket of 2^bits line numbers. The smallest bucket with training data is used.
STRETCH_BITS = (4, 8, 14)


def label_lines(lines: DataFrame) -> DataFrame:
    """Return each line's date features, ``known_day`` label and ``split``."""
    date_columns = {
        "known_day": "creation_date",
        "filed": "archive_date",
        "shipped": "expedition_date",
    }
    examples = lines.select(
        *LINE_KEY,
        *[plausible_day(column).alias(name) for name, column in date_columns.items()],
    )
    return examples.withColumn("split", split("known_day IS NOT NULL"))


def train(examples: DataFrame, store: Store) -> None:
    """Train the model and publish it as the ``day_waits`` and ``day_stretches`` tables.

    Exact medians are cheap because rows are pre-aggregated by day, which has low cardinality.
    """
    train_examples = examples.filter("split = 'train'")
    measures_sql = "array(filed - known_day, shipped - known_day, known_day)"
    format_median_sql = "percentile(if(kind = {}, days, NULL), 0.5, count)".format
    global_medians = (
        train_examples.selectExpr(f"posexplode({measures_sql}) AS (kind, days)")
        .groupBy("kind", "days")
        .count()
        .agg(
            F.expr(f"coalesce({format_median_sql(0)}, 0) AS until_filed"),
            F.expr(f"coalesce({format_median_sql(1)}, 0) AS until_shipped"),
            F.expr(f"coalesce({format_median_sql(2)}, {UNIX_EPOCH_DAY}) AS usual_day"),
        )
    )
    bucket_medians = (
        train_examples.selectExpr("*", f"explode(array{STRETCH_BITS}) AS bits")
        .groupBy("source", "bits", F.expr("shiftright(row_no, bits) AS stretch"))
        .agg(F.expr("median(known_day) AS day"))
    )
    with store.release() as release:
        release.replace("day_waits", global_medians)
        release.replace("day_stretches", bucket_medians)


def score(examples: DataFrame, store: Store) -> DataFrame:
    """Add the saved model's ``predicted_day``, and the median training day as ``usual_day``."""
    global_medians = store.read("day_waits").first()
    bucket_medians = store.read("day_stretches")
    features = examples
    for bits in STRETCH_BITS:
        median_days = bucket_medians.filter(f"bits = {bits}").drop("bits")
        features = features.withColumn("stretch", F.shiftright("row_no", bits))
        features = join_dimension(
            features, median_days, ["source", "stretch"]
        ).withColumnRenamed("day", f"day_{bits}")
    estimates = features.selectExpr(
        *examples.columns,
        f"coalesce({', '.join(f'day_{bits}' for bits in STRETCH_BITS)}) AS a",
        f"filed - double({global_medians.until_filed}) AS b",
        f"shipped - double({global_medians.until_shipped}) AS c",
        f"double({global_medians.usual_day}) AS usual_day",
    )
    # With only two estimates, use the earlier: data entry, archiving and shipping are far more
    # often late than early.
    prediction_sql = "coalesce(a + b + c - least(a, b, c) - greatest(a, b, c), least(a, b, c), usual_day)"
    return estimates.selectExpr(
        *examples.columns,
        "usual_day",
        f"least(greatest({prediction_sql}, {UNIX_EPOCH_DAY}), {MAX_PLAUSIBLE_DAY}) AS predicted_day",
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the test mean absolute error in days for the model and a median-day baseline."""
    return predictions.filter("split = 'test'").agg(
        F.expr("count(*) AS n_test"),
        F.expr("avg(abs(predicted_day - known_day)) AS error_days"),
        F.expr("avg(abs(usual_day - known_day)) AS baseline_error_days"),
    )


def predict_creation_day(lines: DataFrame, store: Store) -> DataFrame:
    """Train, score every line with the saved model and publish ``day_evaluation``."""
    examples = materialize(label_lines(lines))
    train(examples, store)
    predictions = materialize(score(examples, store))
    with store.release() as release:
        release.replace("day_evaluation", evaluate(predictions))
    return predictions.select(*LINE_KEY, "split", "known_day", "predicted_day")
