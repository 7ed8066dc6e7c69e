"""Check that test labels do not leak into the models. Accuracy is checked with the other queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stemline import cli
from stemline.learning.creation_day import predict_creation_day
from stemline.learning.predecessor import predict_predecessor
from stemline.learning.target import predict_target
from stemline.sources.exports import read_lines
from tests.support.awkward_data import write_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.example import make_code_line


@pytest.fixture
def lines(spark, sample):
    return read_lines(spark, sample.data_dir)


def overwrite_test_split_column(lines, column: str, value_expr: str):
    return lines.withColumn(
        column, F.expr(f"if(row_no % 5 = 0, {value_expr}, {column})")
    )


def test_target_model_has_no_label_leakage(lines, store):
    def predict_scores(lines) -> list[float]:
        return [row[4] for row in sorted(collect_rows(predict_target(lines, store)))]

    original = predict_scores(lines)
    report = store.read("target_evaluation").first()
    assert report.n_test > 500 and report.accuracy > report.baseline_accuracy
    assert predict_scores(
        overwrite_test_split_column(lines, "target", "'other'")
    ) == pytest.approx(original, abs=2e-6)


def test_creation_day_model_has_no_label_leakage(spark, sample, lines, store):
    cli.main(
        ["predict", "day", f"--parquet={sample.data_dir}", f"--output={store.folder}"],
        spark,
    )
    original = store.read("day_predictions")
    report = store.read("day_evaluation").first()
    assert report.n_test > 500 and report.error_days < report.baseline_error_days / 10
    perturbed = predict_creation_day(
        overwrite_test_split_column(lines, "creation_date", "'70000'"), store
    )
    assert_same_rows(
        *(result.drop("split", "known_day") for result in (perturbed, original))
    )


def test_proposals_are_valid_candidates_and_correct_typos(spark, store, tmp_path):
    entries = [("A", None), ("A", None), ("B", "NEW"), ("B", "K10-B"), ("C", " k10-a")]
    entries += [("D", "K1O-B"), ("E", "k10-f"), ("F", "Z99-A")]
    lines = [
        make_code_line(n, "K10", version, None, based_on)
        for n, (version, based_on) in enumerate(entries)
    ]
    predict_predecessor(
        read_lines(spark, write_tables(tmp_path, code_export=lines)), store
    )
    assert_same_rows(
        store.read("predecessor_proposals").select(
            "row_no", "predicted_based_on", "respelt"
        ),
        [
            (2, "K10-A", None),
            (3, "K10-A", None),
            (4, "K10-B", "K10-A"),
            (5, "K10-C", "K10-B"),
            (6, "K10-D", None),
            (7, "K10-E", None),
        ],
    )


def test_predecessor_model_has_no_label_leakage(lines, store):
    original = predict_predecessor(lines, store)
    report = store.read("predecessor_evaluation").first()
    assert report.n_test > 500 and report.accuracy > report.baseline_accuracy + 0.1
    proposals = store.read("predecessor_proposals")
    assert proposals.count() == original.filter("split = 'unlabelled'").count()
    perturbed = predict_predecessor(
        overwrite_test_split_column(lines, "based_on", "software_pn || '-A'"), store
    )
    assert_same_rows(perturbed.drop("split"), original.drop("split"))
