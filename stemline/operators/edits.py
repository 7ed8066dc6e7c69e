"""A fuzzy join on edit distance 1, expressed as an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stemline.runtime.scratch import materialize_and_measure

MAX_BROADCAST_BYTES = 64 << 20


def join_on_edit_distance_one(
    queries: DataFrame, query_col: str, candidates: DataFrame, candidate_col: str
) -> DataFrame:
    """Join where ``query_col`` is one insertion, deletion or substitution from ``candidate_col``.

    Each candidate is keyed by the prefix and suffix around each character, and by its full text.
    Each query generates a join key for every substitution, insertion and deletion position. Only
    true matches share a key, so no join bucket is larger than its output.
    """

    def build_split_key(column: str, gap_width: int) -> str:
        return f"xxhash64(_place, left({column}, _place), substr({column}, _place + {1 + gap_width}))"

    def explode_positions(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr("*", f"explode(sequence(0, length({column}))) AS _place")

    queries, metrics = materialize_and_measure(
        queries,
        key_bytes=f"coalesce(sum(3D * (length({query_col}) + 1) * (length({query_col}) + 48)), 0)",
    )
    strategy = "broadcast" if metrics["key_bytes"] <= MAX_BROADCAST_BYTES else "merge"
    candidate_key = f"if(_place < length({candidate_col}), {build_split_key(candidate_col, 1)}, xxhash64({candidate_col}))"
    deletion_key = (
        f"xxhash64(concat(left({query_col}, _place), substr({query_col}, _place + 2)))"
    )
    query_keys = f"array({build_split_key(query_col, 1)}, {build_split_key(query_col, 0)}, {deletion_key})"
    keyed_candidates = explode_positions(candidates, candidate_col).selectExpr(
        *candidates.columns, f"{candidate_key} AS _key"
    )
    keyed_queries = explode_positions(queries, query_col).selectExpr(
        *queries.columns, f"explode({query_keys}) AS _key"
    )
    pairs = (
        keyed_queries.hint(strategy)
        .join(keyed_candidates, "_key")
        .drop("_key")
        .distinct()
    )
    return pairs.filter(f"levenshtein({query_col}, {candidate_col}, 1) = 1")
