"""Build the commit graph: select the chain members to commit, order them and assign parents.

A *run* is the set of chains for one repository, processed in ``chain_id`` order. Its first chain is
the trunk, which is committed in full after a synthetic initial commit. A member of a later chain is
skipped if an earlier commit's reference equals or contains its own.

This rule looks sequential, but containment is transitive: a skipped member's reference is itself
contained in that of an earlier commit. It is therefore enough to check whether any earlier *member*
contains the reference. That is an aggregation, so a run of any size distributes across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemline.functions import commit_text
from stemline.functions.dates import commit_unix
from stemline.operators.joins import join_dimension
from stemline.operators.ordering import (
    cluster_rows,
    top_n_per_group,
    add_row_numbers_prepartitioned,
)
from stemline.operators.substrings import SubstringIndex
from stemline.runtime.scratch import materialize

# Registry input columns and derived output columns of with_commit_metadata().
TEXT_COLUMNS = ("author", "comments", "creation_date")
COMMIT_TEXTS = ("author_name", "author_email", "message", "commit_unix")

COMMIT_KEY = ["run", "commit_seq"]

_VERSION_COLUMNS = ("reference", "id", "pos", "source", "row_no")
_MEMBER_KEY = ("run", "_turn", "reference")


@dataclass(frozen=True)
class History:
    """The result of a replay.

    ``commits`` has one row per commit, with the chain member's columns plus:

    * ``commit_seq`` and ``parent_seq``: sequence numbers within the run (the initial commit is 0);
    * ``node`` and ``parent``: the corresponding sequence numbers across all runs;
    * ``branch``: the first committed reference of the chain;
    * ``opener`` and ``fork``: the nodes of the branch's first commit and of that commit's parent;
    * ``is_trunk`` and ``is_head``;
    * ``is_orphan``: the commit has no fork point and was attached to the initial commit;
    * ``is_repeat``: an earlier commit in the run has the same reference.

    ``skipped`` maps each skipped ``reference`` to the ``node`` whose reference contains it.
    """

    commits: DataFrame
    skipped: DataFrame


def replay(
    members: DataFrame, reference_index: SubstringIndex, named_by: str = "run"
) -> History:
    """Build a commit history from chain members (run, chain_id, seq, reference, based_on, ...).

    Member references must be non-null and present in ``reference_index``. Versions that appear in
    an earlier chain of the same run may be omitted. Each output run is named after the ``named_by``
    column of its first member. ``members`` is scanned several times and should be materialized.
    """
    members = _with_replay_order(members)
    run_starts = top_n_per_group(members.filter("seq = 1"), ["run"], ["chain_id"])

    conflicts = materialize(
        _find_conflicting_references(members, reference_index, run_starts)
    )
    initial_commits = run_starts.withColumns(
        {"seq": F.lit(0), "_turn": F.expr("_turn - 1")}
    )
    numbered_commits = _number_commits(
        initial_commits.unionByName(members),
        _find_skipped_and_repeated_members(members, conflicts),
    )

    contained_references = conflicts.filter("_first < _first_equal AND _trunk IS NULL")
    skipped = join_dimension(
        contained_references.selectExpr("run", "reference", "_first AS _turn"),
        numbered_commits.select("run", "_turn", "node"),
        ["run", "_turn"],
        "inner",
    ).drop("_turn")

    with_branches = join_dimension(
        numbered_commits,
        _resolve_branch_nodes(numbered_commits, skipped, named_by),
        ["run", "chain_id"],
    )
    commits = _with_derived_columns(
        materialize(with_branches.drop("run", "based_on", "_turn"))
    )
    return History(commits, skipped.drop("run"))


def _with_replay_order(members: DataFrame) -> DataFrame:
    """Add ``_turn``, a single numeric sort key for (chain_id, seq) that is cheap to aggregate."""
    stats = members.selectExpr(
        "coalesce(max(seq), 0) AS longest", "coalesce(max(chain_id), 0) AS last_chain"
    ).first()
    chain_stride = stats["longest"] + 1
    key_type = (
        "bigint" if (stats["last_chain"] + 1) * chain_stride < 2**63 else "decimal(20)"
    )
    return members.selectExpr(
        "*", f"cast(chain_id AS {key_type}) * {chain_stride} + seq AS _turn"
    )


def _with_derived_columns(commits: DataFrame) -> DataFrame:
    """Derive columns that need not be stored and null the version columns of initial commits."""
    version_columns = [name for name in _VERSION_COLUMNS if name in commits.columns]
    parent_sql = "if(node = opener, fork, node - 1)"
    return commits.selectExpr(
        "_name AS run",
        "node - _origin AS commit_seq",
        f"{parent_sql} - _origin AS parent_seq",
        f"{parent_sql} AS parent",
        *[f"if(seq = 0, NULL, {name}) AS {name}" for name in version_columns],
        f"* EXCEPT (_name, _origin, _head, {', '.join(version_columns)})",
        "opener = _origin AS is_trunk",
        "node = _head AS is_head",
        "node = opener AND seq = 1 AS is_orphan",
    )


def _find_conflicting_references(
    members: DataFrame, reference_index: SubstringIndex, run_starts: DataFrame
) -> DataFrame:
    """Find the few references that are duplicated in a run or contained in an earlier reference.

    ``_first`` is the ``_turn`` of the first member that contains the reference, ``_first_equal``
    that of the first exact match, and ``_trunk`` the trunk's chain_id if the reference is on it.
    """
    member_references = members.selectExpr("run", "_turn", "reference AS holder")
    substring_matches = (
        reference_index.pieces(member_references, "holder")
        .filter("reference != holder")
        .drop("holder")
    )
    exact_matches = members.selectExpr(
        "run", "_turn", "reference", "_turn AS _equal", "chain_id"
    )
    conflicts = (
        exact_matches.unionByName(substring_matches, allowMissingColumns=True)
        .groupBy("run", "reference")
        .agg(
            F.expr("min(_turn) AS _first"),
            F.expr("min(_equal) AS _first_equal"),
            F.expr("max(_equal) AS _last_equal"),
            F.expr("min(chain_id) AS chain_id"),
        )
        .filter("_first < _last_equal")
    )
    trunks = run_starts.selectExpr("run", "chain_id", "chain_id AS _trunk")
    return join_dimension(conflicts, trunks, ["run", "chain_id"]).drop(
        "chain_id", "_last_equal"
    )


def _find_skipped_and_repeated_members(
    members: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return the keys of skipped and repeated members, distinguished by ``_is_skipped``."""
    member_keys = members.select(*_MEMBER_KEY, "chain_id")
    return materialize(
        join_dimension(member_keys, conflicts, ["run", "reference"], "inner")
        .withColumn(
            "_is_skipped", F.expr("(_first = _turn OR _trunk = chain_id) IS NOT TRUE")
        )
        .filter("_is_skipped OR _turn > _first_equal")
        .select(*_MEMBER_KEY, "_is_skipped")
    )


def _number_commits(members: DataFrame, conflict_flags: DataFrame) -> DataFrame:
    """Filter out skipped members and add ``node`` and ``is_repeat``.

    The flags are applied in the same sort that numbers the rows, so full rows are shuffled once.
    """
    sort_keys = ["run", "_turn"]
    commits = (
        members.unionByName(conflict_flags, allowMissingColumns=True)
        .repartitionByRange(*sort_keys)
        .withColumn(
            "_objection", F.max("_is_skipped").over(Window.partitionBy(*_MEMBER_KEY))
        )
        .filter("_is_skipped IS NULL AND _objection IS NOT TRUE")
        .selectExpr(
            "* EXCEPT (_is_skipped, _objection)", "_objection IS NOT NULL AS is_repeat"
        )
    )
    return add_row_numbers_prepartitioned(commits, sort_keys, "node")


def _resolve_branch_nodes(
    numbered_commits: DataFrame, skipped: DataFrame, named_by: str
) -> DataFrame:
    """Resolve each chain's first commit, fork point and head, and its run's initial commit.

    A chain's first commit is based on the preceding chain member. The fork point is the first
    commit with that member's reference or, if it was skipped, the commit whose reference contains it.
    """
    branches = (
        numbered_commits.groupBy("chain_id", "run")
        .agg(
            F.expr(
                "min(struct(node AS opener, seq, reference AS branch, based_on)) AS first"
            ),
            F.expr("max(node) AS _head"),
        )
        .select("run", "chain_id", "first.*", "_head")
    )
    first_occurrences = numbered_commits.filter("seq > 0 AND NOT is_repeat").select(
        *skipped.columns
    )
    fork_points = first_occurrences.union(skipped).withColumnRenamed(
        "reference", "based_on"
    )
    initial_commits = numbered_commits.filter("seq = 0").selectExpr(
        "run", "node AS _origin", f"{named_by} AS _name"
    )
    return join_dimension(
        join_dimension(branches, fork_points, ["run", "based_on"]),
        initial_commits,
        ["run"],
    ).selectExpr(
        "* EXCEPT (seq, based_on, node)",
        "CASE seq WHEN 0 THEN NULL WHEN 1 THEN _origin ELSE node END AS fork",
    )


def cluster_by_run(df: DataFrame) -> DataFrame:
    """Cluster rows by run and commit before writing, to speed up reads of a single run."""
    return cluster_rows(df, ["run"], ["commit_seq"])


def truncate_at_orphans(commits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Truncate each run before its first chain without a fork point.

    Returns the retained commits and the first orphan commit of each truncated run.
    """
    first_orphans = top_n_per_group(
        commits.filter("is_orphan"), ["run"], ["commit_seq"]
    )
    cutoffs = first_orphans.selectExpr("run", "commit_seq AS _limit")
    retained_commits = join_dimension(commits, cutoffs, ["run"]).filter(
        "_limit IS NULL OR commit_seq < _limit"
    )
    return retained_commits.drop("_limit"), first_orphans


def with_commit_metadata(
    commits: DataFrame, email_domain: str = commit_text.DEFAULT_EMAIL_DOMAIN
) -> DataFrame:
    """Replace :data:`TEXT_COLUMNS` with author_name, author_email, message and commit_unix."""
    is_trunk = F.col("is_trunk")
    message = F.when(F.expr("commit_seq = 0"), commit_text.INITIAL_MESSAGE)
    return commits.withColumns(
        {
            "author_name": commit_text.author_name(),
            "author_email": commit_text.author_email(is_trunk, email_domain),
            "message": message.otherwise(commit_text.version_message(is_trunk)),
            "commit_unix": commit_unix(),
        }
    ).drop(*TEXT_COLUMNS)
