"""Second migration stage: build and store commit histories from chains and source archives.

Each job overwrites ``commits``, ``branches``, ``tags`` and ``rejects``, clustered by run. Data
quality errors are recorded in ``rejects`` and never fail the job.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.archives.matching import match_archives, build_reference_patterns
from stemline.archives.unpack import UnpackedArchives, unpack_archives
from stemline.functions.commit_text import DEFAULT_EMAIL_DOMAIN
from stemline.history import refs, runs
from stemline.history.commits import (
    cluster_by_run,
    with_commit_metadata,
    truncate_at_orphans,
)
from stemline.history.hashing import with_tree_ids
from stemline.history.snapshots import assign_archives, build_snapshots
from stemline.history.staging import IGNORE_FILE, with_ignore_rules
from stemline.lineage.graph import select_families
from stemline.operators.joins import join_dimension
from stemline.operators.ordering import cluster_rows
from stemline.operators.substrings import SubstringIndex
from stemline.plans.contents import STREAM_TABLES, replace_import_streams
from stemline.runtime.parallel import run_concurrently
from stemline.runtime.scratch import materialize
from stemline.sinks.store import Release, Store
from stemline.sources.chains import read_chains, read_prepared

# All tables that can belong to a history. They are dropped whenever a new history is published.
HISTORY_TABLES = (
    "commits",
    "branches",
    "tags",
    "rejects",
    "snapshots",
    *STREAM_TABLES,
    "outcomes",
    "wave_members",
    "completed_families",
    "stale_families",
    "refresh_plan",
)

_WORKING_COLUMNS = ("node", "parent", "opener", "fork", "is_head", "is_repeat")


@dataclass(frozen=True)
class ReplayOptions:
    """Options for building histories.

    ``start_archive`` is used until a version has its own archive. A chain without a fork point
    stops its run, or starts at the initial commit if ``attach_orphans`` is set.
    ``apply_ignore_rules`` excludes files that the trees' ``.gitignore`` rules prevent from being
    staged. ``git_streams`` also writes each history as a ``git fast-import`` stream. ``registry``
    selects one target or delivery when the chain folder contains several.
    """

    start_archive: str | None = None
    email_domain: str = DEFAULT_EMAIL_DOMAIN
    attach_orphans: bool = False
    apply_ignore_rules: bool = False
    git_streams: bool = False
    registry: str | int | None = None


DEFAULT_OPTIONS = ReplayOptions()


@dataclass(frozen=True)
class Histories:
    """Commits with metadata and assigned archives, the unpacked archives, and rejected records."""

    commits: DataFrame
    unpacked: UnpackedArchives
    rejects: DataFrame

    @classmethod
    def of(
        cls,
        commits: DataFrame,
        rejects: DataFrame,
        unpacked: UnpackedArchives,
        options: ReplayOptions,
    ) -> Histories:
        if options.apply_ignore_rules:
            commits = materialize(with_ignore_rules(commits, unpacked))
        if options.git_streams:
            commits = materialize(with_tree_ids(commits, unpacked))
        return cls(commits, unpacked, rejects)

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames to publish, keyed by table name."""
        commits_with_stats = join_dimension(
            self.commits, self.unpacked.tree_sizes.drop("total_bytes"), ["archive"]
        )
        archive_rejects = refs.reject(
            "unusable_archive",
            commits_with_stats.filter(
                "archive IS NOT NULL AND status IS DISTINCT FROM 'ok'"
            ),
            detail="concat(coalesce(status, 'missing'), ': ', archive)",
        )
        n_files_expr = "coalesce(n_files, 0)"
        if "left_out" in commits_with_stats.columns:
            n_files_expr += " - coalesce(array_size(left_out), 0)"
        return {
            **_build_ref_tables(self.commits),
            "commits": build_commit_table(
                commits_with_stats.withColumn("n_files", F.expr(n_files_expr)).drop(
                    "status"
                )
            ),
            "snapshots": build_snapshots(
                self.commits, self.unpacked.trees, clustered=True
            ),
            "rejects": self.rejects.unionByName(archive_rejects),
        }


def replay_family(
    chain_folder: str,
    files: DataFrame,
    selector: str,
    store: Store,
    options: ReplayOptions = DEFAULT_OPTIONS,
) -> None:
    """Replay the families whose base reference contains ``selector`` as one history.

    Only their chains are read, and only the archives that their commits use are unpacked.
    """
    chains = select_families(
        read_chains(store.spark, chain_folder, options.registry), selector
    )
    members, null_ref_rows = runs.first_members(chains)
    commits, rejects = _build_run_commits(
        runs.assign_selector_run(members, selector), null_ref_rows, files, options
    )
    histories = Histories.of(
        commits, rejects, unpack_used_archives(files, commits, options), options
    )
    with store.release() as release:
        _replace_histories(release, histories, options)


def replay_all_families(
    chain_folder: str,
    files: DataFrame,
    store: Store,
    options: ReplayOptions = DEFAULT_OPTIONS,
) -> None:
    """Replay each family as a separate history."""
    chain_store = Store(store.spark, chain_folder)
    chain_version = chain_store.version("chains")
    chains = read_chains(store.spark, chain_folder, options.registry)
    (commits, rejects), unpacked = run_concurrently(
        store.spark,
        lambda: commit_families(chains, files, options),
        lambda: _unpack(files, options),
    )
    if chain_store.has("endless_tips"):
        cyclic_tips = read_prepared(chain_store, "endless_tips", options.registry)
        rejects = rejects.unionByName(refs.reject("cycle", cyclic_tips))
    with store.release() as release:
        _replace_histories(
            release, Histories.of(commits, rejects, unpacked, options), options
        )
        release.note("histories", {"chains": chain_version, "options": asdict(options)})


def replay_requests(
    chain_folder: str,
    files: DataFrame,
    requests: DataFrame,
    store: Store,
    options: ReplayOptions = DEFAULT_OPTIONS,
) -> None:
    """Replay a batch of ``requests`` (request_id, selector, start_archive), one run per request.

    Source archives are assigned as for any other run. ``outcomes`` records each request's status:
    'done', 'stopped' or 'empty'.
    """
    chains = read_chains(store.spark, chain_folder, options.registry)
    members, null_ref_rows = runs.select_requested_members(chains, requests)
    commits, rejects = _build_run_commits(
        members, null_ref_rows, files, options, F.col("start_archive")
    )
    commits = commits.drop("start_archive")
    histories = Histories.of(
        commits, rejects, unpack_used_archives(files, commits, options), options
    )
    with store.release() as release:
        _replace_histories(release, histories, options)
        release.replace(
            "outcomes", _build_request_outcomes(requests, members, commits, rejects)
        )


def replay_registries(store: Store, email_domain: str = DEFAULT_EMAIL_DOMAIN) -> None:
    """Replay every family of every target or delivery whose chains are in ``store``.

    The histories contain no source files. A run never spans registries, even if references match.
    """
    scope = store.notes["scope"]
    members, null_ref_rows = runs.first_members(store.read("chains"), scope)
    scoped_members = runs.assign_family_runs(members).withColumn(
        "run", F.struct(*scope, "run")
    )
    history = runs.replay_members(
        scoped_members, SubstringIndex.of(members, "reference")
    )
    commits = with_commit_metadata(history.commits, email_domain)
    violations = (
        ("null_reference", null_ref_rows),
        ("cycle", store.read("endless_tips")),
    )
    rejects = [refs.reject(rule, df, scope=scope) for rule, df in violations]

    def flatten_run_key(df: DataFrame) -> DataFrame:
        return df.drop(*scope).selectExpr("run.*", "* EXCEPT (run)")

    with store.release() as release:
        clear_histories(release)
        for name, df in {
            **_build_ref_tables(commits),
            "commits": build_commit_table(commits),
        }.items():
            release.replace(name, flatten_run_key(df))
        release.replace(
            "rejects",
            refs.name_rejects(flatten_run_key(commits), *rejects, scope=scope),
        )


def commit_families(
    chains: DataFrame, files: DataFrame, options: ReplayOptions
) -> tuple[DataFrame, DataFrame]:
    """Return the commits of each family in the stored ``chains`` and the rejects found so far."""
    members, null_ref_rows = runs.first_members(chains)
    return _build_run_commits(
        runs.assign_family_runs(members),
        null_ref_rows,
        files,
        options,
        one_root_per_run=True,
    )


def clear_histories(release: Release) -> None:
    release.withdraw(*HISTORY_TABLES)
    release.note("histories", None)
    release.note("waves", None)


def _build_run_commits(
    members: DataFrame,
    null_ref_rows: DataFrame,
    files: DataFrame,
    options: ReplayOptions,
    start_archive_col: Column | None = None,
    one_root_per_run: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the commits of all runs, with metadata and archives, and the rejects found so far."""
    rejects = [
        refs.reject(
            "null_reference", null_ref_rows.select("id", "reference").distinct()
        )
    ]
    start_archive = (
        options.start_archive if start_archive_col is None else start_archive_col
    )
    references = build_reference_patterns(members)
    commits, matches = run_concurrently(
        members.sparkSession,
        lambda: runs.replay_members(members, references).commits,
        lambda: materialize(match_archives(references, files)),
    )
    if not (options.attach_orphans or one_root_per_run):
        commits, orphans = truncate_at_orphans(commits)
        rejects.append(refs.reject("no_fork_point", orphans, detail="chain_id"))
    commits_with_metadata = with_commit_metadata(commits, options.email_domain)
    commits = materialize(
        assign_archives(commits_with_metadata, matches, start_archive)
    )
    return commits, refs.name_rejects(commits, *rejects)


def unpack_used_archives(
    files: DataFrame, commits: DataFrame, options: ReplayOptions
) -> UnpackedArchives:
    """Unpack only the archives referenced by ``commits``."""
    used_paths = materialize(commits.selectExpr("archive AS path").distinct())
    return _unpack(
        _prune_part_files(files, used_paths).join(used_paths, "path", "left_semi"),
        options,
    )


def _prune_part_files(files: DataFrame, required_paths: DataFrame) -> DataFrame:
    """If ``files`` is a stored table, scan only the part files that contain a required path."""
    try:
        part_path = files.metadataColumn("_metadata").file_path
    except AnalysisException:
        return files
    matching_parts = files.select("path", part_path.alias("part")).join(
        required_paths, "path", "left_semi"
    )
    # Safe to collect: at most the table's file names, which scan planning has already listed.
    return files.filter(
        part_path.isin(
            [row.part for row in matching_parts.select("part").distinct().collect()]
        )
    )


def _unpack(files: DataFrame, options: ReplayOptions) -> UnpackedArchives:
    ignore_files = IGNORE_FILE if options.apply_ignore_rules else None
    return unpack_archives(
        files, options.git_streams, "" if options.git_streams else ignore_files
    ).stored()


def _replace_histories(
    release: Release, histories: Histories, options: ReplayOptions
) -> None:
    clear_histories(release)
    for name, df in histories.tables().items():
        release.replace(name, df)
    if options.git_streams:
        replace_import_streams(release, histories.commits, histories.unpacked)


def _build_ref_tables(commits: DataFrame) -> dict[str, DataFrame]:
    return {
        "branches": cluster_rows(refs.branches(commits), ["run"], ["chain_id"]),
        "tags": cluster_by_run(refs.tags(commits)),
    }


def build_commit_table(commits: DataFrame) -> DataFrame:
    """Prepare commits for publishing: add tags, drop intermediate columns and cluster by run."""
    return cluster_by_run(refs.with_tags(commits).drop(*_WORKING_COLUMNS))


def _build_request_outcomes(
    requests: DataFrame, members: DataFrame, commits: DataFrame, rejects: DataFrame
) -> DataFrame:
    chain_counts = (
        members.filter("seq = 1").groupBy("run").agg(F.sum("n_chains").alias("count"))
    )
    commit_stats = (
        commits.filter("commit_seq > 0")
        .groupBy("run")
        .agg(
            F.expr("count(*) AS n_commits"),
            F.expr("count_if(is_head) AS n_branches"),
            F.expr("max_by(struct(reference, archive), commit_seq) AS last"),
        )
    )
    stopped_runs = rejects.filter("rule = 'no_fork_point'").selectExpr(
        "bigint(run) AS run", "bigint(detail) AS stopped_chain_id"
    )
    return (
        requests.selectExpr("request_id AS run")
        .join(chain_counts, "run", "left")
        .join(commit_stats, "run", "left")
        .join(stopped_runs, "run", "left")
        .selectExpr(
            "run AS request_id",
            """CASE
                WHEN count IS NULL THEN 'empty'
                WHEN stopped_chain_id IS NOT NULL THEN 'stopped'
                ELSE 'done'
            END AS status""",
            "coalesce(count, 0) AS n_chains",
            "stopped_chain_id",
            "coalesce(n_commits, 0) AS n_commits",
            "coalesce(n_branches, 0) AS n_branches",
            "last.reference AS last_reference",
            "last.archive AS last_archive",
        )
    )
