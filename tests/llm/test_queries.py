from __future__ import annotations

import contextlib
import io

import duckdb
import pytest

from stemline.llm import queries, queries_sql


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["near_duplicate_groups", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert sorted(query(spark, data_dir).collect()) == sorted(
            conn.sql(sql).fetchall()
        )


@pytest.mark.parametrize(
    "query", [queries.page_texts, queries.benchmark_overlap, queries.document_languages]
)
def test_row_wise_query_evaluates_udf_once_without_shuffle(
    spark, data_dir, configure, query
):
    configure({"files.maxPartitionBytes": "16k"})
    plan = get_query_plan(query(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
