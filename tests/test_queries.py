"""Check each query against its brute-force model and reference SQL on edge-case and sample data."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from stemline.queries import (
    archives_sql,
    chains_sql,
    exports_sql,
    files_sql,
    history_sql,
    kinship_sql,
    registry_sql,
)
from stemline.queries.catalog import QUERIES
from tests.support import tolerances
from tests.support.awkward_data import COLUMNS
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows

SQL = {
    "workbook_schema_check": exports_sql.WORKBOOK_SCHEMA_CHECK,
    "version_keys": exports_sql.VERSION_KEYS,
    "version_dates": exports_sql.VERSION_DATES,
    "export_column_profile": exports_sql.EXPORT_COLUMN_PROFILE,
    "build_registry": registry_sql.REGISTRY,
    "duplicate_references": registry_sql.DUPLICATE_REFERENCES,
    "dangling_predecessors": registry_sql.DANGLING_PREDECESSORS,
    "author_identities": registry_sql.AUTHOR_IDENTITIES,
    "build_version_chains": chains_sql.VERSION_CHAINS,
    "chain_summary": chains_sql.CHAIN_SUMMARY,
    "base_references": chains_sql.BASE_REFERENCES,
    "version_links": kinship_sql.VERSION_LINKS,
    "version_roots": kinship_sql.VERSION_ROOTS,
    "lineage_cycles": kinship_sql.LINEAGE_CYCLES,
    "ancestor_closure": kinship_sql.ANCESTOR_CLOSURE,
    "descendant_counts": kinship_sql.DESCENDANT_COUNTS,
    "repair_version_dates": kinship_sql.REPAIRED_VERSION_DATES,
    "commit_log": history_sql.COMMIT_LOG,
    "commit_metadata": history_sql.COMMIT_METADATA,
    "history_branches": history_sql.HISTORY_BRANCHES,
    "history_tags": history_sql.HISTORY_TAGS,
    "branch_divergence": history_sql.BRANCH_DIVERGENCE,
    "history_rejects": history_sql.HISTORY_REJECTS,
    "substring_skips": history_sql.SUBSTRING_SKIPS,
    "version_fates": history_sql.VERSION_FATES,
    "archive_match": archives_sql.ARCHIVE_MATCH,
    "suspect_archive_matches": archives_sql.SUSPECT_ARCHIVE_MATCHES,
    "unused_archives": archives_sql.UNUSED_ARCHIVES,
    "commit_archives": files_sql.COMMIT_ARCHIVES,
    "nearest_archived_ancestor": files_sql.NEAREST_ARCHIVED_ANCESTOR,
}

CROSS_JOIN_PATTERN = re.compile("CartesianProduct|BroadcastNestedLoopJoin")
UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


class Results:
    """Query results, computed concurrently because each query is mostly idle on small data."""

    def __init__(self, spark, expected, query_names, record_plans: bool):
        self.expected, self.plans = expected, []
        write_parquet = DataFrameWriter.parquet

        def record_plan_and_write(writer, *args, **kwargs):
            self.plans.append(get_executed_plan(writer._df))
            write_parquet(writer, *args, **kwargs)

        def run_query(name):
            result = QUERIES[name](spark, expected.data_dir)
            self.plans.append(get_executed_plan(result))
            return result.toArrow()

        with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(8) as pool:
            if record_plans:
                patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
            self._tables = {name: pool.submit(run_query, name) for name in query_names}

    def __getitem__(self, name):
        return self._tables[name].result()


@pytest.fixture(scope="module", params=["awkward", "sample"])
def results(request, spark) -> Results:
    dependent_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    requested_names = {item.callspec.params.get("name") for item in dependent_tests}
    names = [
        name for name in QUERIES if name in requested_names or None in requested_names
    ]
    return Results(
        spark, request.getfixturevalue(request.param), names, request.param == "awkward"
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_brute_force_model(results, name):
    if hasattr(tolerances, name):
        getattr(tolerances, name)(results.expected, collect_rows(results[name]))
    else:
        assert_same_rows(results[name], getattr(results.expected, name)())


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, name):
    with duckdb.connect() as conn:
        for table in COLUMNS:
            conn.read_parquet(
                f"{results.expected.data_dir}/{table}.parquet"
            ).create_view(table)
        expected = conn.sql(SQL[name])
        assert results[name].column_names == expected.columns
        assert_same_rows(results[name], expected.fetchall())


def test_plans_have_no_cross_joins_or_unpartitioned_windows(results):
    for plan in results.plans:
        assert not CROSS_JOIN_PATTERN.search(
            plan
        ) and not UNPARTITIONED_WINDOW_PATTERN.search(plan), plan


def test_plan_patterns_detect_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(9)
    assert CROSS_JOIN_PATTERN.search(get_executed_plan(df.crossJoin(df)))
    assert UNPARTITIONED_WINDOW_PATTERN.search(
        get_executed_plan(df.selectExpr("row_number() OVER (ORDER BY -id)"))
    )
