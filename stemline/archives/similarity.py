"""Approximate nearest-neighbour search over source archives.

Similarity is the Jaccard index of the sets of non-empty file contents. Enumerating all overlapping
pairs is quadratic, because a notice file appears in half of all archives and archives of the same
product are all similar. Instead, each set starts with a few candidates from its MinHash buckets,
then evaluates its neighbours' neighbours until no set finds a better match (NN-descent: Dong,
Charikar and Li, 2011). Larger families therefore take more iterations. The search is approximate,
but the reported similarity is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.operators.joins import join_dimension
from stemline.operators.ordering import top_n_per_group
from stemline.runtime.scratch import materialize

MIN_SIMILARITY = 0.5

NUM_PERMUTATIONS = 12
SKETCH_SIZES = (1, 2, 4, 8)
# Number of neighbours retained per set between iterations.
NUM_NEIGHBOURS = 6


def find_most_similar_archives(
    trees: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``archive``, ``closest`` and ``similarity`` for each tree with a non-empty file."""
    content_hashes_sql = (
        "sort_array(array_distinct(filter(files, f -> f.size_bytes > 0).sha256))"
    )
    archives = materialize(
        trees.selectExpr("archive", f"{content_hashes_sql} AS contents").selectExpr(
            "*", "unhex(sha2(array_join(contents, ''), 256)) AS set_id"
        )
    ).filter("size(contents) > 0")

    # Deduplicate identical sets first. Each set is then keyed by its minimum archive path.
    duplicate_groups = archives.groupBy("set_id").agg(
        F.expr("min(archive) AS name"), F.expr("max(archive) AS last")
    )
    keyed_archives = materialize(
        join_dimension(archives, duplicate_groups, ["set_id"]).drop("set_id")
    )
    content_sets = materialize(
        keyed_archives.filter("archive = name").selectExpr(
            "name", "transform(contents, content -> xxhash64(content)) AS contents"
        )
    )

    best_matches = (
        _find_nearest_neighbours(content_sets)
        .filter(f"similarity >= {min_similarity}")
        .groupBy("name")
        .agg(F.expr("max(struct(similarity, other)) AS best"))
    )
    return join_dimension(keyed_archives, best_matches, ["name"]).selectExpr(
        "archive",
        "if(name = last, best.other, if(archive = name, last, name)) AS closest",
        "if(name = last, best.similarity, 1D) AS similarity",
    )


def _find_nearest_neighbours(content_sets: DataFrame) -> DataFrame:
    """Find each set's nearest neighbours (``other``), iterating until no best match improves."""
    neighbours = materialize(
        _select_top_neighbours(
            _score_pairs(
                _generate_initial_pairs(content_sets), content_sets
            ).withColumn("is_new", F.lit(True))
        )
    )
    while True:
        # A set can have thousands of reverse neighbours, so expand only the nearest ones.
        reverse_edges = neighbours.selectExpr(
            "other AS name", "name AS other", "similarity", "is_new"
        )
        edges = neighbours.unionByName(_select_top_neighbours(reverse_edges))
        first_hops = edges.selectExpr("name", "other AS via", "is_new")
        second_hops = edges.selectExpr("name AS via", "other", "is_new AS leads_anew")
        candidates = join_dimension(first_hops, second_hops, ["via"], "inner").filter(
            "is_new OR leads_anew"
        )
        scored_pairs = _score_pairs(candidates, content_sets).withColumn(
            "is_new", F.lit(True)
        )
        merged = (
            neighbours.withColumn("is_new", F.lit(False))
            .unionByName(_select_top_neighbours(scored_pairs))
            .groupBy("name", "other", "similarity")
            .agg(F.expr("every(is_new) AS is_new"))
        )
        neighbours = materialize(_select_top_neighbours(merged))
        if (
            top_n_per_group(neighbours, ["name"], [F.desc("similarity"), "is_new"])
            .filter("is_new")
            .isEmpty()
        ):
            return neighbours


def _select_top_neighbours(scored_pairs: DataFrame) -> DataFrame:
    order_by = [F.desc("similarity"), "is_new", F.xxhash64("name", "other")]
    return top_n_per_group(scored_pairs, ["name"], order_by, NUM_NEIGHBOURS)


def _generate_initial_pairs(content_sets: DataFrame) -> DataFrame:
    """Pair each set with the smallest set in each of its buckets.

    For a given overlap, the smallest set has the highest Jaccard similarity. Only contents shared
    by multiple sets can produce a match. Bucket keys hash the first k shared contents under several
    random permutations (bottom-k MinHash) and by ascending frequency, plus the full shared list.
    """
    set_elements = content_sets.selectExpr(
        "name", "size(contents) AS size", "explode(contents) AS content"
    )
    shared_contents = (
        set_elements.groupBy("content")
        .agg(F.expr("count(*) AS n_sets"))
        .filter("n_sets > 1")
    )
    shared_by_frequency = (
        join_dimension(set_elements, shared_contents, ["content"], "inner")
        .groupBy("name", "size")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(n_sets, content))).content AS shared"
            )
        )
    )
    permutation_sql = (
        "if(seed = 0, shared, sort_array(transform(shared, c -> xxhash64(seed, c))))"
    )
    sketches_sql = ", ".join(
        f"xxhash64(slice(ordered, 1, {size}))" for size in SKETCH_SIZES
    )
    bucket_members = materialize(
        shared_by_frequency.selectExpr(
            "*", f"explode(sequence(0, {NUM_PERMUTATIONS})) AS seed"
        )
        .selectExpr("*", f"{permutation_sql} AS ordered")
        .selectExpr(
            "name",
            "size",
            f"""explode(array_distinct(array_compact(
                array({sketches_sql}, if(seed = 0, xxhash64(shared), NULL))
            ))) AS bucket""",
        )
    )
    smallest_per_bucket = bucket_members.groupBy("bucket").agg(
        F.expr("min(struct(size, name)).name AS other")
    )
    return (
        join_dimension(bucket_members, smallest_per_bucket, ["bucket"])
        .filter("name != other")
        .select("name", "other")
        .distinct()
    )


def _score_pairs(pairs: DataFrame, content_sets: DataFrame) -> DataFrame:
    """Return Jaccard ``similarity`` per distinct pair in both directions, excluding self-pairs."""
    pairs = pairs.filter("name != other").selectExpr(
        "least(name, other) AS name", "greatest(name, other) AS other"
    )
    pairs_with_contents = join_dimension(
        join_dimension(pairs.distinct(), content_sets, ["name"]),
        content_sets.toDF("other", "other_contents"),
        ["other"],
    )
    return pairs_with_contents.selectExpr(
        "name",
        "other",
        "size(contents) + size(other_contents) AS n_both",
        "size(array_intersect(contents, other_contents)) AS n_common",
    ).selectExpr(
        "stack(2, name, other, other, name) AS (name, other)",
        "n_common / (n_both - n_common) AS similarity",
    )
