"""Run both migration stages in sequence, either all at once or in resumable batches (waves)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.functions.commit_text import DEFAULT_EMAIL_DOMAIN
from stemline.history.commits import with_commit_metadata
from stemline.history.runs import (
    first_members,
    replay_members,
    assign_family_runs,
    drop_keyless_chains,
)
from stemline.lineage.registry import DEFAULT_TARGET_PATTERN
from stemline.operators.substrings import SubstringIndex
from stemline.plans.prepare import prepare
from stemline.plans.replay import (
    DEFAULT_OPTIONS,
    ReplayOptions,
    build_commit_table,
    clear_histories,
    replay_all_families,
)
from stemline.runtime.scratch import scratch_scope
from stemline.sinks.store import Store
from stemline.sources.chains import read_chains

DEFAULT_WAVES = 16


def migrate(
    store: Store,
    lines: DataFrame | None = None,
    files: DataFrame | None = None,
    target_pattern: str = DEFAULT_TARGET_PATTERN,
    date_order: str = "text",
    options: ReplayOptions = DEFAULT_OPTIONS,
) -> None:
    """Build the chains if export ``lines`` are given; replay them if archive ``files`` are given.

    The replay stage reads versions only from what the prepare stage published to ``store``.
    """
    if lines is None and files is None:
        raise ValueError("nothing to do: give export lines, archive files or both")
    if lines is not None:
        with scratch_scope(store.spark):
            prepare(lines, store, target_pattern, date_order)
    if files is not None:
        with scratch_scope(store.spark):
            replay_all_families(store.folder, files, store, options)


def migration_report(store: Store) -> DataFrame:
    """Aggregate per-family migration metrics from the published tables."""
    if (store.notes.get("histories") or {}).get("chains", "") != store.version(
        "chains"
    ):
        raise ValueError(
            f"{store.folder} holds no histories that were made from its present chains"
        )
    chains = assign_family_runs(
        drop_keyless_chains(read_chains(store.spark, store.folder))
    )
    aggregations_by_table = {
        "commits": [
            "count(*) AS n_commits",
            "count_if(is_own) AS n_own_archives",
        ],
        "branches": [
            "count(*) AS n_branches",
            "max(if(is_trunk, head_reference, NULL)) AS trunk_head",
        ],
        "tags": ["count(*) AS n_tags"],
        "snapshots": [
            "count(*) AS n_snapshot_files",
            "sum(size_bytes) AS snapshot_bytes",
        ],
    }
    report = chains.filter("seq = 1").groupBy("run").agg(F.expr("count(*) AS n_chains"))
    for table, agg_exprs in aggregations_by_table.items():
        metrics = store.read(table).groupBy("run").agg(*map(F.expr, agg_exprs))
        report = report.join(metrics, "run", "left")
    return report.fillna(0).select(
        "run",
        "n_chains",
        "n_commits",
        "n_branches",
        "n_tags",
        "n_own_archives",
        "n_snapshot_files",
        "snapshot_bytes",
        "trunk_head",
    )


def migrate_in_waves(
    store: Store,
    lines: DataFrame,
    n_waves: int = DEFAULT_WAVES,
    target_pattern: str = DEFAULT_TARGET_PATTERN,
    date_order: str = "text",
    email_domain: str = DEFAULT_EMAIL_DOMAIN,
) -> None:
    """Build ``commits`` for all families, resuming after the last completed wave on a rerun.

    Families are hash-partitioned into waves by name. A wave's commits, its ``completed_families``
    rows and the progress checkpoint are published atomically in one release, so readers never see
    a partial family. A restart keeps the original number of waves and raises ValueError if any
    other setting differs.
    """
    if not store.has("chains"):
        migrate(store, lines, None, target_pattern, date_order)
    progress = store.notes.get("waves") or {
        "total": n_waves,
        "complete": 0,
        "domain": email_domain,
    }
    stored_settings = (
        store.notes["target_pattern"],
        store.notes["date_order"],
        progress["domain"],
    )
    if stored_settings != (
        requested_settings := (target_pattern, date_order, email_domain)
    ):
        raise ValueError(
            f"{store.folder} was begun with the settings {stored_settings}, not {requested_settings}"
        )
    if not store.notes.get("waves"):
        _partition_into_waves(store, progress)

    for wave in range(progress["complete"], progress["total"]):
        members = store.read("wave_members").filter(f"wave = {wave}").drop("wave")
        with scratch_scope(store.spark), store.release() as release:
            commits = replay_members(
                members, SubstringIndex.of(members, "reference")
            ).commits
            families = commits.filter("commit_seq = 0").selectExpr(
                "run", f"{wave} AS wave"
            )
            release.append(
                "commits",
                build_commit_table(with_commit_metadata(commits, email_domain)),
            )
            release.append("completed_families", families)
            release.note("waves", {**progress, "complete": wave + 1})


def _partition_into_waves(store: Store, progress: dict) -> None:
    """Read the chains once and write their members to ``wave_members``, partitioned by wave."""
    with scratch_scope(store.spark), store.release() as release:
        members = assign_family_runs(
            first_members(read_chains(store.spark, store.folder))[0]
        )
        wave = F.expr(f"pmod(xxhash64(run), {progress['total']})")
        clear_histories(release)
        release.replace(
            "wave_members", members.withColumn("wave", wave), partition_by=["wave"]
        )
        release.note("waves", progress)
