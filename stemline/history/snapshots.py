"""Resolve each commit's effective source archive, file snapshot and file changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stemline.history.commits import COMMIT_KEY, cluster_by_run
from stemline.operators.ancestry import Ancestry
from stemline.operators.joins import join_dimension
from stemline.operators.ordering import forward_fill
from stemline.runtime.scratch import materialize


def assign_archives(
    commits: DataFrame, matches: DataFrame, start_archive: Column | str | None = None
) -> DataFrame:
    """Add ``archive``, ``is_own`` and ``from_seq`` (the commit that the archive belongs to).

    A version without an archive in ``matches`` inherits the archive of the run's previous commit,
    even if that is on another branch. ``start_archive`` applies until the first matched archive.
    The initial commit has no archive.
    """
    # Join on key columns only. Each match sorts just before its commit for the forward fill.
    matched_commits = join_dimension(
        commits.select(*COMMIT_KEY, "reference"), matches, ["reference"], "inner"
    )
    archive_events = materialize(
        matched_commits.selectExpr(
            "run", "2 * commit_seq AS _turn", "struct(commit_seq, archive) AS _origin"
        )
    )
    events = commits.selectExpr("*", "2 * commit_seq + 1 AS _turn").unionByName(
        archive_events, True
    )
    effective_archive = F.coalesce("_origin.archive", F.lit(start_archive))
    return (
        forward_fill(events, "_origin", ["run"], "_turn")
        .filter("commit_seq IS NOT NULL")
        .withColumn("is_own", F.expr("_origin.commit_seq <=> commit_seq"))
        .withColumn("archive", F.when(F.expr("commit_seq > 0"), effective_archive))
        .selectExpr("* EXCEPT (_turn, _origin)", "_origin.commit_seq AS from_seq")
    )


def find_nearest_archived_ancestors(commits: DataFrame) -> DataFrame:
    """Find each commit's nearest ancestor with its own archive and flag archive mismatches."""
    commits = materialize(
        commits.select(*COMMIT_KEY, "node", "parent", "archive", "is_own")
    )
    inheriting_commits = commits.filter("NOT is_own AND commit_seq > 0")
    commit_roots = Ancestry.of(inheriting_commits).roots(
        commits.filter("commit_seq > 0").select(*COMMIT_KEY, "node", "archive")
    )
    archived_commits = commits.filter("is_own").selectExpr(
        "node AS root", "commit_seq AS ancestor_seq", "archive AS ancestor_archive"
    )
    return join_dimension(commit_roots, archived_commits, ["root"]).selectExpr(
        *COMMIT_KEY,
        "ancestor_seq",
        "ancestor_archive",
        "if(ancestor_seq IS NULL, NULL, int(depth)) AS distance",
        "ancestor_archive IS DISTINCT FROM archive AS differs",
    )


def _select_snapshot_sources(commits: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, ``archive`` and, if present, ``left_out`` (paths excluded by staging)."""
    return commits.select(
        *columns, "archive", *{"left_out"}.intersection(commits.columns)
    )


def _with_files(sources: DataFrame, trees: DataFrame) -> DataFrame:
    snapshots = join_dimension(sources, trees, ["archive"])
    if "left_out" in snapshots.columns:
        staged_files_sql = (
            "filter(files, f -> array_contains(left_out, f.rel_path) IS NOT TRUE)"
        )
        snapshots = snapshots.withColumn("files", F.expr(staged_files_sql))
    return snapshots.drop("archive", "left_out")


def build_snapshots(
    commits: DataFrame, trees: DataFrame, clustered: bool = False
) -> DataFrame:
    """Return one row per commit and file, optionally ``clustered`` by run for storage.

    File arrays are exploded only after the last shuffle.
    """
    snapshots = _with_files(
        _select_snapshot_sources(commits, *COMMIT_KEY).filter("archive IS NOT NULL"),
        trees,
    )
    return (cluster_by_run(snapshots) if clustered else snapshots).selectExpr(
        *COMMIT_KEY, "inline(files)"
    )


def compute_file_changes(
    commits: DataFrame,
    trees: DataFrame,
    key_columns: Sequence[str] = (*COMMIT_KEY, "node"),
) -> DataFrame:
    """Return the files that each commit adds, modifies or deletes relative to its parent.

    Most commits share their parent's archive and are filtered out before the trees are joined. For
    the rest, both trees are compared within one row, so per-file rows are never shuffled. Digests
    are shuffled as binary, half the size of hex. ``key_columns`` identify each change's commit.
    """
    parents = _select_snapshot_sources(
        commits.filter("archive IS NOT NULL"), "node"
    ).selectExpr("node AS parent", "struct(* EXCEPT (node)) AS was")
    children = _select_snapshot_sources(
        commits.filter("commit_seq > 0"), *key_columns, "parent"
    )
    archive_changes = join_dimension(children, parents, ["parent"]).filter(
        "archive IS DISTINCT FROM was.archive"
    )
    compact_files_sql = "transform(files, f -> struct(f.rel_path AS rel_path, unhex(f.sha256) AS sha256))"
    trees = trees.selectExpr("archive", f"{compact_files_sql} AS files")
    digest_map_sql = "map_from_arrays(files.rel_path, files.sha256)"
    new_trees = _with_files(archive_changes, trees).selectExpr(
        *key_columns, f"{digest_map_sql} AS new", "was.*"
    )
    tree_pairs = _with_files(new_trees, trees).withColumn("old", F.expr(digest_map_sql))
    digest_pairs_sql = """map_zip_with(
        coalesce(old, map()), coalesce(new, map()), (path, old, new) -> struct(old, new)
    )"""
    return (
        tree_pairs.selectExpr(
            *key_columns, f"explode({digest_pairs_sql}) AS (rel_path, hash)"
        )
        .filter("hash.old IS DISTINCT FROM hash.new")
        .selectExpr(
            *key_columns,
            "rel_path",
            """CASE
                WHEN hash.old IS NULL THEN 'added'
                WHEN hash.new IS NULL THEN 'deleted'
                ELSE 'modified'
            END AS change_type""",
            "lower(hex(hash.old)) AS old_sha256",
            "lower(hex(hash.new)) AS new_sha256",
        )
    )


def detect_renames(changes: DataFrame) -> DataFrame:
    """Pair each commit's deleted and added files with identical, non-empty content in path order.

    Group size is bounded by the size of the two archives being compared.
    """
    group_keys = [*COMMIT_KEY, "sha256"]
    path_window = Window.partitionBy(*group_keys, "change_type").orderBy("rel_path")
    return (
        changes.filter("change_type != 'modified'")
        .withColumn("sha256", F.coalesce("old_sha256", "new_sha256"))
        .filter("sha256 != sha2('', 256)")
        .repartition(*group_keys)
        .withColumn("place", F.row_number().over(path_window))
        .groupBy(*group_keys, "place")
        .agg(
            F.expr("max(if(change_type = 'added', rel_path, NULL)) AS new_path"),
            F.expr("max(if(change_type = 'deleted', rel_path, NULL)) AS old_path"),
        )
        .filter("new_path IS NOT NULL AND old_path IS NOT NULL")
        .select(*COMMIT_KEY, "new_path", "old_path", "sha256")
    )


def find_last_changes(commits: DataFrame, trees: DataFrame) -> DataFrame:
    """Find the ``node`` that last changed each file at each branch head, and its distance.

    Only files at heads and fork points are traced. Each was either last changed on its own branch,
    which a forward fill resolves, or is unchanged since that branch's fork point.
    """
    boundary_nodes = (
        commits.filter("is_head")
        .selectExpr("explode(array(node, fork)) AS node")
        .distinct()
    )
    boundary_commits = _select_snapshot_sources(
        commits, "node", "opener", "fork", "is_head"
    ).join(boundary_nodes, "node", "left_semi")
    boundary_files = _with_files(boundary_commits, trees).selectExpr(
        "* EXCEPT (files)",
        "explode(files.rel_path) AS rel_path",
        "2 * node + 1 AS turn",
    )
    changes = compute_file_changes(commits, trees, ["node", "opener"])
    events = boundary_files.unionByName(
        changes.selectExpr("opener", "rel_path", "2 * node AS turn", "node AS changed"),
        allowMissingColumns=True,
    )
    file_nodes = materialize(
        forward_fill(events, "changed", ["opener", "rel_path"], "turn")
        .filter("node IS NOT NULL")
        .selectExpr(
            "struct(node AS commit, rel_path) AS node",
            "if(changed IS NULL, struct(fork AS commit, rel_path), NULL) AS parent",
            "changed",
            "opener",
            "is_head",
        )
    )
    file_roots = Ancestry.of(file_nodes).roots(
        file_nodes.filter("is_head").select("node")
    )
    depth_offsets = _compute_depth_offsets(commits)
    change_depths = join_dimension(
        file_nodes.filter("changed IS NOT NULL"), depth_offsets, ["opener"]
    ).selectExpr("node AS root", "changed", "changed + coalesce(shift, 0) AS level")
    last_changes = join_dimension(file_roots, change_depths, ["root"]).selectExpr(
        "node.*", "changed AS node", "level"
    )
    heads = join_dimension(
        commits.filter("is_head"), depth_offsets, ["opener"]
    ).selectExpr(
        "run", "branch", "node AS commit", "node + coalesce(shift, 0) AS head_level"
    )
    return join_dimension(last_changes, heads, ["commit"]).selectExpr(
        "run", "branch", "rel_path", "node", "int(head_level - level) AS distance"
    )


def _compute_depth_offsets(commits: DataFrame) -> DataFrame:
    """Compute the ``shift`` that renumbers each non-trunk branch to continue from its fork point.

    The result is keyed by ``opener``. Nodes within a branch are consecutive, so the traversal only
    visits branches, not individual commits.
    """
    branches = commits.filter("node = opener").select("opener", "fork")
    forks = commits.selectExpr("node AS fork", "opener AS parent")
    branch_edges = materialize(
        join_dimension(branches, forks, ["fork"], "inner").selectExpr(
            "opener AS node", "parent", "fork + 1 - opener AS shift"
        )
    )
    depth_offsets = Ancestry.of(branch_edges).fold_ancestors(
        branch_edges, {"shift": "sum"}
    )
    return materialize(depth_offsets.withColumnRenamed("node", "opener"))
