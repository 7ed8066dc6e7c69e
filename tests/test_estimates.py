from __future__ import annotations

from stemline.lineage import estimates
from stemline.lineage.audit import profile_columns
from stemline.sources.exports import read_lines, read_parquet_exports
from tests.support import tolerances
from tests.support.awkward_data import write_tables
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import Expected


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(estimates, "_SPLITS_PER_MERGE", 2)
    lines = spark.range(500_000, numPartitions=6).selectExpr(
        "'spread out' AS reference",
        """CASE
            WHEN id % 500 = 0 THEN 'spread out'
            WHEN id <= 1002 THEN 'all in one place'
            WHEN id % 1100 = 1 THEN 'too rare'
            ELSE string(id)
        END AS based_on""",
    )
    rows = sorted(collect_rows(estimates.find_frequent_predecessors(lines)))
    assert [row[::2] for row in rows] == [
        ("all in one place", False),
        ("spread out", True),
    ]
    assert all(abs(n_estimate - 1_000) <= 500 for _, n_estimate, _ in rows)


def test_distinct_counts_merge_across_shards(spark, sample, monkeypatch, as_if_large):
    monkeypatch.setattr(estimates, "_SPLITS_PER_MERGE", 1)
    cardinalities = estimates.estimate_target_cardinality(
        read_lines(spark, sample.data_dir)
    )
    tolerances.approx_target_cardinality(sample, collect_rows(cardinalities))


def test_empty_exports_still_produce_report_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    lines = read_lines(spark, data_dir)
    exports = read_parquet_exports(spark, data_dir)
    assert_same_rows(estimates.find_frequent_predecessors(lines), [])
    assert_same_rows(
        estimates.estimate_target_cardinality(lines), [(True, None, 0, 0, 0, 0)]
    )
    assert_same_rows(
        profile_columns(exports), Expected(data_dir).export_column_profile()
    )
