from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stemline.llm.fingerprints import (
    add_fingerprints,
    containment,
    merge_sketches,
    resemblance,
    sketch,
)
from tests.llm import support
from tests.llm.support import make_documents_df


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    shingles = [(make_numbered_words(n, n + 5).split(),) for n in range(996)]
    hashes_df = support.make_df(spark, shingles, words=pa.list_(pa.string())).select(
        F.xxhash64("words")
    )
    all_hashes = [row[0] % 2**64 >> 1 for row in hashes_df.collect()]
    row = add_fingerprints(
        make_documents_df(spark, [(1, make_numbered_words(0, 1000))]), fraction=0.25
    ).first()
    assert row.sketch == sorted(value for value in all_hashes if value < 2**61)
    assert row.fingerprint == "".join(f"{value:016X}" for value in row.sketch)


def test_estimates_overlap_between_short_and_long_texts(spark):
    texts = [(make_numbered_words(-1000, 3000), make_numbered_words(0, 200_000))]
    pair_df = support.make_df(spark, texts, a=pa.string(), b=pa.string())
    short_sketch = sketch(F.col("a"))
    long_sketch = sketch(F.col("b"))
    scores_df = pair_df.select(
        containment(short_sketch, long_sketch),
        containment(long_sketch, short_sketch),
        resemblance(short_sketch, long_sketch),
    )
    assert scores_df.first() == pytest.approx((3 / 4, 3 / 200, 3 / 201), rel=0.15)


def test_merged_sketches_equal_full_text_sketch(spark):
    texts = [
        (
            make_numbered_words(n, n + split_at + 4),
            make_numbered_words(n + split_at, n + size),
            make_numbered_words(n, n + size),
        )
        for n in range(20)
        for split_at, size in [(1, 6), (1, 600), (300, 600)]
    ]
    texts_df = support.make_df(
        spark, texts, a=pa.string(), b=pa.string(), whole=pa.string()
    )
    merged = merge_sketches(sketch(F.col("a")), sketch(F.col("b"), fraction=0.5))
    rows = texts_df.select(merged, sketch(F.col("whole"))).collect()
    assert all(actual == expected != [] for actual, expected in rows)


def test_unrelated_short_texts_have_zero_similarity(spark):
    fingerprints_df = add_fingerprints(
        make_documents_df(spark, [(n, f"short text {n}") for n in range(200)])
    )
    other_sketch = sketch(F.concat("text", F.lit("0")))
    rows = fingerprints_df.select(
        "fingerprint",
        containment(F.col("sketch"), other_sketch),
        resemblance(F.col("sketch"), other_sketch),
    ).collect()
    assert len({row.fingerprint for row in rows}) == 200
    assert {row[1:] for row in rows} == {(0, 0)}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "Two words"),
        (4, " two\tWORDS"),
        (4, "other"),
    ]
    docs_df = support.add_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint"
    )
    fingerprints_df = add_fingerprints(docs_df, fraction=1).withColumn(
        "self", containment(F.col("sketch"), F.col("sketch"))
    )
    rows = fingerprints_df.collect()
    support.assert_conflicting_columns_preserved(rows)
    assert [len(row.fingerprint) for row in rows] == [0, 0, 0, 16, 16, 16]
    assert rows[3].fingerprint == rows[4].fingerprint != rows[5].fingerprint
    assert {row.self for row in rows} == {1.0}
    assert add_fingerprints(make_documents_df(spark, [])).collect() == []
