"""Approximate statistics for migration planning, computed from bounded-size sketches."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.functions.dates import plausible_day, created_on
from stemline.lineage.links import with_parents
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize, materialize_and_measure

# 2^14 registers give a standard error of 0.8%. Small sets are counted almost exactly.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 2_000
_SPLITS_PER_MERGE = 1_000

MIN_SUPPORT = 0.002


def distinct_sketch(column: str) -> Column:
    return F.expr(f"hll_sketch_agg({column}, {_HLL_PRECISION})")


def _shard_id() -> Column:
    """Return a shard ID for two-stage merging, so no task gets a sketch from every input split."""
    return F.expr(f"spark_partition_id() div {_SPLITS_PER_MERGE} AS shard")


def estimate_target_cardinality(lines: DataFrame) -> DataFrame:
    """Count rows and estimate distinct references, predecessors and authors.

    Returns one row per target plus a grand total.
    """
    metric_columns = {
        "n_references": "reference",
        "n_predecessors": "based_on",
        "n_authors": "author",
    }
    sketches = materialize(
        lines.select("target", *metric_columns.values(), _shard_id())
        .groupBy("target", "shard")
        .agg(
            F.expr("count(*) AS n_rows"),
            *[distinct_sketch(c).alias(c) for c in metric_columns.values()],
        )
    )
    agg_exprs = [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(c)).alias(name)
            for name, c in metric_columns.items()
        ],
    ]
    per_target = (
        sketches.groupBy("target").agg(*agg_exprs).selectExpr("false AS is_total", "*")
    )
    return per_target.union(sketches.agg(*agg_exprs).selectExpr("true", "NULL", "*"))


def estimate_release_gaps(registry: DataFrame) -> DataFrame:
    """Estimate quantiles of the days between a version and its parent, by source and year."""
    parents = registry.select(
        F.col("pos").alias("parent"), plausible_day().alias("parent_day")
    )
    gaps = join_dimension(with_parents(registry), parents, ["parent"], "inner").select(
        "source",
        F.year(created_on()).alias("created_year"),
        (plausible_day() - F.col("parent_day")).alias("gap"),
    )
    quantiles_sql = (
        f"percentile_approx(gap, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        gaps.filter("gap IS NOT NULL")
        .groupBy("source", "created_year")
        .agg(F.expr("count(*) AS n_gaps"), F.expr(f"{quantiles_sql} AS q"))
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_days", "q[1] AS p90_days", "q[2] AS p99_days"
        )
    )


def find_frequent_predecessors(
    lines: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find the heavy hitters among the non-null ``based_on`` values.

    Returns every value with a relative frequency of at least ``min_support``, and none below half
    of that.

    Each input shard computes an approximate top-k. Sketch overcounting and top-k truncation each
    cause an error below a quarter of ``min_support``, so the threshold is set at three quarters.
    That leaves at most 2 / ``min_support`` values, which are safe to broadcast.
    """
    top_k_sql = f"approx_top_k(based_on, {ceil(8 / min_support)}, {ceil(16 / min_support)}) AS top"
    predecessors = lines.filter("based_on IS NOT NULL").select("based_on", _shard_id())
    shard_top_k, metrics = materialize_and_measure(
        predecessors.groupBy("shard").agg(
            F.expr("count(*) AS n_values"), F.expr(top_k_sql)
        ),
        n_values="coalesce(sum(n_values), 0)",
    )
    frequent = materialize(
        shard_top_k.selectExpr("inline(top)")
        .groupBy(F.expr("item AS based_on"))
        .agg(F.expr("sum(count) AS n_estimate"))
        .filter(f"n_estimate >= {0.75 * min_support * metrics['n_values']}")
    )
    references = lines.selectExpr("reference AS based_on", "true AS is_version")
    matched_refs = references.join(
        F.broadcast(frequent), "based_on", "left_semi"
    ).distinct()
    return frequent.join(matched_refs, "based_on", "left").fillna({"is_version": False})


def estimate_repository_sizes(commits: DataFrame, trees: DataFrame) -> DataFrame:
    """Count snapshot files per run and estimate their distinct contents and paths.

    Each archive is read once per run, regardless of how many commits reference it.
    """
    archive_counts = (
        commits.filter("archive IS NOT NULL").groupBy("run", "archive").count()
    )
    files = join_dimension(archive_counts, trees, ["archive"], "inner").selectExpr(
        "run", "count", "inline(files)"
    )
    return files.groupBy("run").agg(
        F.expr("sum(count) AS n_snapshot_files"),
        F.hll_sketch_estimate(distinct_sketch("sha256")).alias("n_contents"),
        F.hll_sketch_estimate(distinct_sketch("xxhash64(rel_path)")).alias("n_paths"),
    )
