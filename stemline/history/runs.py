"""Group chains into runs, each of which produces one commit history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.history.commits import TEXT_COLUMNS, History, replay
from stemline.lineage.graph import Lineage, select_families
from stemline.operators.joins import broadcast_if_small, join_dimension
from stemline.operators.substrings import SubstringIndex, join_containing
from stemline.runtime.parallel import run_concurrently
from stemline.runtime.scratch import materialize
from stemline.sources.tables import LINE_KEY

FAMILY_BUCKETS = 2_000_000

_VERSION_COLUMNS = (
    "base_reference",
    "id",
    *LINE_KEY,
    "reference",
    "based_on",
    *TEXT_COLUMNS,
)
_KEYLESS_COLUMNS = ("base_reference", "id", "reference")


def drop_keyless_chains(members: DataFrame) -> DataFrame:
    """Drop every chain that contains a member with a null reference."""
    keyless_chain_ids = (
        members.filter("reference IS NULL").select("chain_id").distinct()
    )
    return join_dimension(members, keyless_chain_ids, ["chain_id"], "anti")


def first_members(
    chains: DataFrame, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate stored chain members, which repeat shared ancestors, to one row per version.

    Returns the deduplicated members and the keyless (null-reference) members. Chains with a keyless
    member are excluded; each version is taken from its first remaining chain, and ``n_chains``
    counts the remaining chains that contain it. The chains are scanned twice, first for keyless
    members only, and duplicates are combined map-side before the shuffle.
    """
    keyless_members = broadcast_if_small(
        chains.filter("reference IS NULL")
        .select(*scope, "chain_id", *_KEYLESS_COLUMNS)
        .distinct()
    )
    members = materialize(_deduplicate_members(chains, keyless_members, scope))
    return members, keyless_members.select(*scope, *_KEYLESS_COLUMNS).distinct()


def _deduplicate_members(
    chains: DataFrame, keyless_members: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    return (
        join_dimension(
            chains,
            keyless_members.select(*scope, "chain_id"),
            [*scope, "chain_id"],
            "anti",
        )
        .dropna(subset=[*scope, "id"])
        .groupBy(*scope, *_VERSION_COLUMNS)
        .agg(
            F.expr("min(chain_id) AS chain_id"),
            F.expr("min(seq) AS seq"),
            F.expr("count(*) AS n_chains"),
        )
        .select(
            *dict.fromkeys(
                [*scope, "id", "chain_id", "seq", "n_chains", *_VERSION_COLUMNS]
            )
        )
    )


def assign_family_runs(members: DataFrame) -> DataFrame:
    """Assign each family to its own run, named after its base reference."""
    return members.withColumnRenamed("base_reference", "run")


def assign_selector_run(members: DataFrame, selector: str) -> DataFrame:
    """Assign all families whose base reference contains ``selector`` to one run of that name."""
    selected_members = select_families(members, selector)
    return selected_members.withColumn("run", F.lit(selector)).drop("base_reference")


def select_requested_members(
    chains: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`first_members` results with one run per request, named by ``request_id``.

    Rows include the request's ``start_archive``. Families that match no ``selector`` are filtered
    out while the chains are scanned.
    """
    keyless_sql = (
        "if(reference IS NULL, struct(chain_id, id, reference), NULL) AS keyless"
    )
    family_summary = materialize(
        chains.selectExpr("base_reference", keyless_sql).distinct()
    )
    keyless_members = broadcast_if_small(
        family_summary.filter("keyless IS NOT NULL").select(
            "base_reference", "keyless.*"
        )
    )
    families = family_summary.select("base_reference").distinct()
    selectors = requests.selectExpr("request_id AS run", "selector")
    matched_families = join_containing(
        families, "base_reference", selectors, "selector"
    ).drop("selector")
    start_archives = requests.selectExpr("request_id AS run", "start_archive")
    requested_families = materialize(
        join_dimension(matched_families, start_archives, ["run"])
    )

    def join_requests(df: DataFrame) -> DataFrame:
        return join_dimension(df, requested_families, ["base_reference"], "inner").drop(
            "base_reference"
        )

    # Prefilter on hash buckets, which are always small enough to broadcast. False positives from
    # hash collisions are removed by join_requests().
    bucket = F.expr(f"pmod(xxhash64(base_reference), {FAMILY_BUCKETS})")
    buckets = F.broadcast(requested_families.select(bucket.alias("_bucket")).distinct())
    candidate_chains = chains.join(buckets, bucket == F.col("_bucket"), "left_semi")
    return materialize(
        join_requests(_deduplicate_members(candidate_chains, keyless_members))
    ), join_requests(keyless_members)


def replay_members(members: DataFrame, reference_index: SubstringIndex) -> History:
    """Replay members from :func:`first_members` that have been assigned a ``run``."""
    return replay(members.drop("n_chains"), reference_index)


def replay_families(lineage: Lineage) -> History:
    """Build each family's history directly from a lineage, without expanding its chains."""
    members, reference_index = run_concurrently(
        lineage.links.sparkSession,
        lambda: materialize(lineage.first_members(lineage.keyed_chains)),
        lambda: SubstringIndex.of(lineage.links, "reference"),
    )
    return replay(
        members.withColumnRenamed("root", "run"), reference_index, named_by="reference"
    )


def replay_selection(lineage: Lineage, selector: str) -> History:
    """Build one history from the lineage's families whose base reference contains ``selector``."""
    members = materialize(
        lineage.first_members(select_families(lineage.keyed_chains, selector))
    )
    run_members = members.withColumn("run", F.lit(selector)).drop("root")
    return replay(run_members, SubstringIndex.of(lineage.links, "reference"))
