"""Exact Jaccard self-join on word shingles, using prefix filters under several global token orders.

If two sets are similar enough, their prefixes overlap under any global token order. Only pairs
whose prefixes overlap under *every* one of several orders therefore need to be verified.

1. Exact duplicates collapse into one node, and shingle frequencies are counted over all nodes.
2. All orders put rare shingles first and differ otherwise. A node whose prefix contains only
   shingles unique to it cannot match and is pruned here, which eliminates most nodes.
3. Nodes that share a prefix token under the first order are grouped by that token's *leader*, its
   smallest node. Near-duplicates share many tokens but few leaders, so their sets are shuffled only
   a few times.
4. Each leader's group is split into parts of bounded size. A task takes a *tile* of one or two
   parts, intersects the prefix filters of all orders and verifies the remaining candidates.
   Candidate pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.llm.blocks import (
    TextBatch,
    sizes_to_offsets,
    range_sums,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from stemline.llm.columns import (
    doc_id_key,
    pack_row_struct,
    text_or_empty,
    join_results,
)
from stemline.operators.components import connected_components
from stemline.operators.decoding import decode_rows
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize, materialize_and_measure

# Target bytes of text per shingling block, and per shingle-counting bucket.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
# Fixed weight added to each group member's shingle count, which bounds the members per part.
MEMBER_WEIGHT = 512

_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_SETS_ARROW_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "node": pa.int64(),
        "n_shingles": pa.int64(),
        "n_indexed": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "prefixes": pa.binary(),
        "shingles": pa.binary(),
    }
)
_SETS_DDL = (
    "digest binary, node long, n_shingles long, n_indexed long, tokens array<long>, "
    "prefixes binary, shingles binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts match if their shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle; a null text or one without words has no shingles and matches nothing.
    Shingles are compared by a 64-bit hash. ``n_orders`` and ``part_weight`` never affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    part_weight: int = 1 << 18

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(
                "threshold must be in (0, 1]; shingle_words and n_orders positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_lengths(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix lengths for probing (any match) and indexing (equal or larger matches)."""
        numerator, denominator = self.ratio
        slack = sizes * (denominator - numerator)
        return slack // denominator + 1, slack // (denominator + numerator) + 1


class _TileMember(NamedTuple):
    leader: int
    low: int
    high: int
    part: int
    node: int
    n_indexed: int
    prefixes: bytes
    shingles: bytes


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    ``class_id`` is the smallest ``doc_id`` with identical text; :func:`find_similar_pairs` uses it
    to identify texts. Repeated rows are treated as exact duplicates. A null ``doc_id`` sorts last.
    """
    clusters = _cluster_distinct_texts(documents, similarity).drop("leads")
    joined = join_results(documents, {"digest": _text_digest()}, clusters)
    singleton_id = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return joined.withColumn(
        "component_id", singleton_id.otherwise(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the one with the smallest ``doc_id``.

    Texts without words match nothing, so each is kept once per ``doc_id``.
    """
    duplicates = (
        _cluster_distinct_texts(documents, similarity)
        .filter("NOT leads")
        .select("digest")
    )
    per_doc_digest = F.concat(
        _text_digest(), doc_id_key().cast("string").cast("binary")
    )
    digest = F.when(text_or_empty().rlike(r"[^ \t-\r]"), _text_digest()).otherwise(
        per_doc_digest
    )
    packed = pack_row_struct(documents, {"digest": digest, "id": doc_id_key()})
    deduplicated = packed.groupBy("digest").agg(F.min_by("row", "id").alias("row"))
    return deduplicated.join(duplicates, "digest", "left_anti").select("row.*")


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct texts as ``left_id``, ``right_id`` and ``jaccard``.

    Each text is identified by its smallest ``doc_id``, so exact duplicates add no extra pairs.
    """
    classes, sets = _build_classes_and_sets(documents, similarity)
    tiles = _assign_tiles(
        _assign_candidate_groups(sets).withColumn("settled", F.lit(False)), similarity
    )
    pairs = (
        _verify_candidates(tiles, sets, similarity, spanning=False)
        .select("a", "b", "jaccard")
        .distinct()
    )
    class_ids = sets.join(classes, "digest").select("node", "class_id")
    for side in ("a", "b"):
        pairs = join_dimension(pairs, class_ids.toDF(side, f"{side}_id"), [side])
    return pairs.selectExpr(
        "least(a_id, b_id) AS left_id",
        "if(a_id IS NULL OR b_id IS NULL, NULL, greatest(a_id, b_id)) AS right_id",
        "jaccard",
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _cluster_distinct_texts(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per distinct text, with ``leads`` flagging the smallest id in each cluster."""
    classes, sets = _build_classes_and_sets(documents, similarity)
    nodes = sets.select("digest", "node", "n_shingles").join(
        classes.drop("n_bytes"), "digest"
    )
    nodes = materialize(
        connected_components(nodes, _find_spanning_edges(sets, similarity))
    )
    representatives = nodes.groupBy("component").agg(
        F.min("class_id").alias("component_id"),
        F.min_by("node", F.struct(F.isnull("class_id"), "class_id", "node")).alias(
            "first"
        ),
    )
    return join_dimension(nodes, representatives, ["component"]).selectExpr(
        "digest", "n_shingles", "component_id", "class_id", "node = first AS leads"
    )


def _build_classes_and_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Build the exact-duplicate classes and shingle sets, each with one row per distinct text.

    Classes hold the smallest id. Sets hold the shingle count, plus the prefixes and shingles of
    texts that could have a match.
    """
    texts = documents.select(
        "doc_id", _text_digest().alias("digest"), text_or_empty().alias("text")
    )
    classes, metrics = materialize_and_measure(
        texts.groupBy("digest").agg(
            F.min("doc_id").alias("class_id"),
            F.max(F.octet_length("text")).alias("n_bytes"),
        ),
        n_bytes="coalesce(sum(n_bytes + 64L), 0)",
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(metrics["n_bytes"] / BLOCK_BYTES), 4 * parallelism)
    n_buckets = max(math.ceil(metrics["n_bytes"] / BUCKET_BYTES), 4 * parallelism)

    # The texts are shuffled once and read twice: to count their shingles, and to sort them.
    blocks = (
        texts.drop("doc_id")
        .mapInArrow(_deduplicate_within_partition, "digest binary, text string")
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks)))
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    log_freqs = (
        blocks.applyInArrow(
            lambda block: _count_block_shingles(block, similarity, n_buckets),
            "block long, bucket long, tokens binary, counts binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            _compute_log_frequencies, "origin long, bucket long, rarities binary"
        )
    )
    sets = blocks.cogroup(log_freqs.groupBy("origin")).applyInArrow(
        lambda block, freq_table: _extract_prefixes(block, freq_table, similarity),
        _SETS_DDL,
    )
    return classes, materialize(sets)


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen_digests: set[bytes] = set()
    for batch in batches:
        row_by_digest = {
            digest: row for row, digest in enumerate(batch["digest"].to_pylist())
        }
        new_rows = [
            row for digest, row in row_by_digest.items() if digest not in seen_digests
        ]
        yield batch.take(pa.array(new_rows, pa.int64()))
        seen_digests.update(row_by_digest)


def _shingle_sets(
    block: pa.Table, width: int
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return a block's sorted digests, each text's sorted distinct shingle hashes, and offsets."""
    block = block.sort_by("digest")
    digests = block["digest"].to_pylist()
    texts = TextBatch.of(block["text"].combine_chunks())
    words = texts.lower_ascii().words(texts.classify(_NON_SPACE_TABLE))

    # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    ngrams = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams += padded[shift : shift + len(ngrams)]
    n_words = np.diff(words.offsets)
    sizes = np.maximum(n_words - width + 1, n_words > 0)
    shingles = splitmix64(
        ngrams[concat_ranges(words.offsets[:-1] + width * np.arange(len(texts)), sizes)]
    )

    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][sizes > 0]] = True
    distinct_indices = np.flatnonzero(distinct_mask)
    return (
        digests,
        shingles[distinct_indices],
        np.searchsorted(distinct_indices, offsets),
    )


def _count_block_shingles(
    block: pa.Table, similarity: SimilarityConfig, n_buckets: int
) -> pa.Table:
    """Return a block's distinct shingles and their counts, packed into one row per bucket.

    The upper 32 bits of a hash select the bucket and only the lower 32 are shuffled. Rare
    collisions inflate a shingle's frequency, but consistently, which is all a global order needs.
    """
    shingles = np.sort(_shingle_sets(block, similarity.shingle_words)[1])
    run_starts = np.flatnonzero(run_start_mask(shingles))
    counts = np.minimum(np.diff(run_starts, append=len(shingles)), 255).astype(np.uint8)
    buckets = ((shingles[run_starts] >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.int64
    )
    tokens = shingles[run_starts].astype(np.uint32)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    bucket_spans = [
        slice(*bounds) for bounds in pairwise([*bucket_starts, len(buckets)])
    ]
    return pa.table(
        {
            "block": np.full(len(bucket_spans), block["block"][0].as_py()),
            "bucket": buckets[bucket_starts],
            "tokens": pa.array(
                [tokens[span].tobytes() for span in bucket_spans], pa.binary()
            ),
            "counts": pa.array(
                [counts[span].tobytes() for span in bucket_spans], pa.binary()
            ),
        }
    )


def _compute_log_frequencies(bucket: pa.Table) -> pa.Table:
    """Return ceil(log2(document frequency)) for each block's shingles, one byte per shingle."""
    counts = TextBatch.of(bucket["counts"].combine_chunks())
    tokens = np.frombuffer(
        TextBatch.of(bucket["tokens"].combine_chunks()).data, np.uint32
    )
    sorted_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    group_ids = np.cumsum(run_start_mask(sorted_keys >> 32)) - 1
    doc_freqs = np.bincount(group_ids, np.frombuffer(counts.data, np.uint8)[order])
    log_freqs = np.empty(len(tokens), np.uint8)
    log_freqs[order] = np.frexp(doc_freqs - 1)[1].astype(np.uint8)[group_ids]
    packed = [log_freqs[start:end].tobytes() for start, end in pairwise(counts.offsets)]
    return pa.table(
        {"origin": bucket["block"], "bucket": bucket["bucket"], "rarities": packed}
    )


def _extract_prefixes(
    block: pa.Table, freq_table: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    digests, shingles, offsets = _shingle_sets(block, similarity.shingle_words)
    freq_lookup = np.frombuffer(
        b"".join(freq_table.sort_by("bucket")["rarities"].to_pylist()), np.uint8
    )
    log_freqs = freq_lookup[np.unique(shingles, return_inverse=True)[1]]
    sizes = np.diff(offsets)
    # Shingles unique to one text sort first in every order and can be omitted from its prefixes.
    n_unique = range_sums(log_freqs == 0, offsets).astype(np.int64)
    n_probed, n_indexed = similarity.prefix_lengths(sizes)

    first_node = block["block"][0].as_py() << 32
    rows = [
        {"digest": digest, "node": first_node + row, "n_shingles": size}
        for row, (digest, size) in enumerate(zip(digests, sizes.tolist()))
    ]
    for row in np.flatnonzero((n_unique < n_probed) & (sizes > 0)):
        span = slice(offsets[row], offsets[row + 1])
        orders = [
            _sort_shingles(shingles[span], log_freqs[span], k)
            for k in range(similarity.n_orders)
        ]
        prefixes = np.stack(orders)[:, n_unique[row] : n_probed[row]]
        rows[row] |= {
            "n_indexed": max(int(n_indexed[row] - n_unique[row]), 0),
            "tokens": prefixes[0].view(np.int64),
            "prefixes": prefixes.tobytes(),
            "shingles": shingles[span].tobytes(),
        }
    return pa.Table.from_pylist(rows, _SETS_ARROW_SCHEMA)


def _sort_shingles(
    shingles: np.ndarray, log_freqs: np.ndarray, order_idx: int
) -> np.ndarray:
    """Sort by one global order. Each successive order has coarser bands and its own tie-breaker."""
    freq_bands = np.ceil(log_freqs / 3.0**order_idx).astype(np.uint64)
    return shingles[
        np.argsort(
            freq_bands << 56 | splitmix64(shingles, order_idx + 1) >> 8, kind="stable"
        )
    ]


def _assign_candidate_groups(sets: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every group in which it could have a match."""
    postings = sets.selectExpr(
        "node",
        f"n_shingles + {MEMBER_WEIGHT} AS weight",
        "n_indexed",
        "posexplode(tokens) AS (place, token)",
    )
    leaders = (
        postings.groupBy("token")
        .agg(
            F.min("node").alias("leader"),
            F.expr("count(*) > 1 AND any(place < n_indexed) AS pairs"),
        )
        .filter("pairs")
    )
    members = join_dimension(
        postings.select("token", "node", "weight"), leaders, ["token"], "inner"
    )
    return materialize(members.select("leader", "node", "weight").distinct())


def _count_parts(condition: Column, similarity: SimilarityConfig) -> Column:
    weight = F.when(
        condition, F.least("weight", F.lit(similarity.part_weight))
    ).otherwise(0)
    return F.ceil(F.sum(weight) / similarity.part_weight)


def _find_spanning_edges(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough edges (a, b) to preserve the connected components of the similarity graph.

    Each part of a group is first verified together with the leader. Members connected to the leader
    are marked ``settled`` and need not be compared with each other, so a very large group of
    near-duplicates takes linear time.
    """
    members = _assign_candidate_groups(sets)
    part_counts, metrics = materialize_and_measure(
        members.groupBy("leader").agg(
            _count_parts(F.lit(True), similarity).alias("n_parts")
        ),
        n_divided="count_if(n_parts > 1)",
    )
    members = join_dimension(members, part_counts, ["leader"])
    parts_expr = "if(node = leader, sequence(0, n_parts - 1), array(pmod(xxhash64(node), n_parts)))"
    tiles = members.selectExpr(
        "leader", "node", f"explode({parts_expr}) AS part"
    ).selectExpr("*", "part AS low", "part AS high")
    edges = _verify_candidates(tiles, sets, similarity, spanning=True)
    if not metrics["n_divided"]:
        return edges.select("a", "b")

    edges = materialize(edges)
    settled = edges.filter("b = leader").selectExpr(
        "leader", "a AS node", "true AS settled"
    )
    remaining = members.filter("n_parts > 1 AND node != leader").join(
        settled, ["leader", "node"], "left"
    )
    remaining = materialize(remaining.fillna({"settled": False}))
    return edges.union(
        _verify_candidates(
            _assign_tiles(remaining, similarity), sets, similarity, spanning=True
        )
    ).select("a", "b")


def _assign_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each member to every tile containing its part, skipping pairs of settled parts."""
    part_counts = members.groupBy("leader").agg(
        _count_parts(~F.col("settled"), similarity).alias("n_open"),
        _count_parts(F.col("settled"), similarity).alias("n_settled"),
    )
    return (
        join_dimension(members, part_counts.filter("n_open > 0"), ["leader"], "inner")
        .selectExpr(
            "leader",
            "node",
            "if(settled, n_open, 0) + pmod(xxhash64(node), if(settled, n_settled, n_open)) AS part",
            "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1)) AS other",
        )
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
    )


def _verify_candidates(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return each tile's matches, or if ``spanning``, an edge to each node's component minimum."""
    tile_members = join_dimension(
        tiles, sets.filter("shingles IS NOT NULL"), ["node"], "inner"
    )
    tile_keys = ["leader", "low", "high"]
    return decode_rows(
        tile_members.select(*_TileMember._fields)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys),
        partial(_verify_tiles, similarity, spanning),
        "leader long, a long, b long, jaccard double",
    )


def _verify_tiles(
    similarity: SimilarityConfig, spanning: bool, rows: Iterator[tuple]
) -> Iterator[dict]:
    numerator, denominator = similarity.ratio
    for (leader, _, _), tile in groupby(
        map(_TileMember._make, rows), key=lambda member: member[:3]
    ):
        members = sorted(tile, key=lambda member: len(member.shingles))
        bitsets = _to_bitsets(members)
        # Sets of members are also represented as bitmasks.
        components = [1 << i for i in range(len(members))]
        for i, candidates in enumerate(_iter_candidate_masks(members, similarity)):
            while candidates:
                j = candidates.bit_length() - 1
                candidates ^= 1 << j
                overlap = (bitsets[i] & bitsets[j]).bit_count()
                union_size = (
                    len(members[i].shingles) + len(members[j].shingles)
                ) // 8 - overlap
                if denominator * overlap < numerator * union_size:
                    continue
                if spanning:
                    components[i] |= components[j]
                    candidates &= ~components[j]
                else:
                    b, a = sorted([members[i].node, members[j].node])
                    yield {
                        "leader": leader,
                        "a": a,
                        "b": b,
                        "jaccard": overlap / union_size,
                    }
            for j in _iter_set_bits(components[i]):
                components[j] = components[i]
        for component in set(components):
            root, *other_nodes = sorted(
                members[i].node for i in _iter_set_bits(component)
            )
            yield from (
                {"leader": leader, "a": node, "b": root} for node in other_nodes
            )


def _iter_candidate_masks(
    members: list[_TileMember], similarity: SimilarityConfig
) -> Iterator[int]:
    """Yield, for each member, a bitmask of earlier members that pass every order's prefix filter.

    ``members`` must be sorted by ascending set size.
    """
    numerator, denominator = similarity.ratio
    inverted_indexes = [defaultdict(int) for _ in range(similarity.n_orders)]
    part_masks, min_idx = defaultdict(int), 0
    for i, member in enumerate(members):
        while denominator * len(members[min_idx].shingles) < numerator * len(
            member.shingles
        ):
            min_idx += 1
        candidates = (
            part_masks[member.low + member.high - member.part] >> min_idx << min_idx
        )
        part_masks[member.part] |= 1 << i
        prefixes = (
            np.frombuffer(member.prefixes, np.uint64)
            .reshape(len(inverted_indexes), -1)
            .tolist()
        )
        for index, prefix in zip(inverted_indexes, prefixes):
            overlap_mask = 0
            for token in index.keys() & prefix:
                overlap_mask |= index[token]
            candidates &= overlap_mask
            for token in prefix[: member.n_indexed]:
                index[token] |= 1 << i
        yield candidates


def _to_bitsets(members: list[_TileMember]) -> list[int]:
    """Encode each member's set as an integer with one bit per distinct shingle in the tile."""
    shingles = np.frombuffer(b"".join(member.shingles for member in members), np.uint64)
    distinct, bit_positions = np.unique(shingles, return_inverse=True)
    bitsets = []
    for start, end in pairwise(
        sizes_to_offsets([len(member.shingles) // 8 for member in members])
    ):
        bits = np.zeros(len(distinct), bool)
        bits[bit_positions[start:end]] = True
        bitsets.append(int.from_bytes(np.packbits(bits).tobytes()))
    return bitsets


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (highest_bit := mask.bit_length() - 1)
        mask ^= 1 << highest_bit
