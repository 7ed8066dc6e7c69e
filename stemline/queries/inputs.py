"""Shared input loading and preparation for the queries.

Intermediate tables are materialized, which prevents Spark from pushing down later projections. Each
query therefore lists the non-key registry columns it needs, and all others are pruned up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stemline.archives.matching import match_archives, build_reference_patterns
from stemline.archives.unpack import UnpackedArchives, unpack_archives
from stemline.history.commits import TEXT_COLUMNS, with_commit_metadata
from stemline.history.runs import replay_families
from stemline.history.snapshots import assign_archives
from stemline.lineage.graph import Lineage
from stemline.lineage.registry import (
    LINKING_COLUMNS,
    select_versions,
    with_ids,
    with_positions,
)
from stemline.plans.prepare import prepare
from stemline.runtime.parallel import run_concurrently
from stemline.runtime.scratch import materialize, scratch_path
from stemline.sinks.store import Store
from stemline.sources.exports import read_lines
from stemline.sources.tables import read_table


def create_scratch_store(spark: SparkSession, prefix: str) -> Store:
    return Store(spark, scratch_path(spark, prefix))


def publish_and_read(table_name: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as a table in scratch space and read it back."""
    store = create_scratch_store(df.sparkSession, table_name)
    with store.release() as release:
        release.replace(table_name, df)
    return store.read(table_name)


def create_prepared_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store with the registry, relation, chains and base references."""
    store = create_scratch_store(spark, "chains")
    prepare(read_lines(spark, data_dir), store)
    return store


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def get_versions(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the selected lines with their keys and ``columns``, which may include ``id``."""
    required_columns = dict.fromkeys(
        name for name in (*LINKING_COLUMNS, *columns) if name != "id"
    )
    versions = select_versions(lines).select(*required_columns)
    return with_ids(versions) if "id" in columns else versions


def build_lineage(lines: DataFrame, *columns: str, date_order: str = "text") -> Lineage:
    registry = with_positions(get_versions(lines, *columns), date_order=date_order)
    return Lineage(registry.select("pos", "reference", "based_on", *columns))


def build_family_commits(lines: DataFrame, *columns: str) -> DataFrame:
    """Build the commits of every family."""
    return replay_families(build_lineage(lines, *columns)).commits


def _build_commits_and_texts(
    lines: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame | None]:
    """Like :func:`build_family_commits`, but split off text columns if ``comments`` is requested.

    Comments are long, so the commits carry only the ``text_no`` join key through the shuffles.
    """
    if "comments" not in columns:
        return build_family_commits(lines, *columns), None
    registry = with_positions(get_versions(lines, *columns)).selectExpr(
        "*", "pos AS text_no"
    )
    text_columns = [name for name in columns if name in TEXT_COLUMNS]
    keys = registry.select("pos", "reference", "based_on", "text_no", *columns).drop(
        *text_columns
    )
    return replay_families(Lineage(keys)).commits, registry.select(
        "text_no", *text_columns
    )


def _join_texts(commits: DataFrame, texts: DataFrame | None) -> DataFrame:
    return commits if texts is None else commits.join(texts, "text_no").drop("text_no")


def build_described_commits(lines: DataFrame) -> DataFrame:
    return with_commit_metadata(
        _join_texts(*_build_commits_and_texts(lines, *TEXT_COLUMNS))
    )


def load_commits_with_archives(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the commits of every family, each with its effective archive."""
    lines = read_lines(spark, data_dir)
    files = read_files(spark, data_dir)
    (commits, texts), matches = run_concurrently(
        spark,
        lambda: _build_commits_and_texts(lines, *columns),
        lambda: materialize(
            match_archives(build_reference_patterns(select_versions(lines)), files)
        ),
    )
    return _join_texts(
        assign_archives(commits.drop("pos", "chain_id", "seq"), matches), texts
    )


def load_commits_and_sources(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    git_ids: bool = False,
    contents_of: str | None = None,
) -> tuple[DataFrame, UnpackedArchives]:
    """Run :func:`load_commits_with_archives` and unpack the archives concurrently."""
    commits, unpacked = run_concurrently(
        spark,
        lambda: materialize(load_commits_with_archives(spark, data_dir, *columns)),
        lambda: unpack_archives(
            read_files(spark, data_dir), git_ids, contents_of
        ).stored(),
    )
    return commits, unpacked
