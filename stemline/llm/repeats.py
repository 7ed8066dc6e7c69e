"""Exact substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. A corpus-wide suffix array would not
fit in one task, so windows are partitioned such that identical windows land in the same shard:

1. A window's *anchor* is a substring selected only by its content (a minimiser). Consecutive
   windows usually share an anchor, and each such run forms a *fragment*.
2. Initially, only anchor and fragment hashes are shuffled. Fragments with a unique anchor contain
   no duplicates, and identical fragments are represented by their earliest occurrence.
3. The remaining fragments are sharded by anchor. Each shard builds a suffix array and computes the
   longest previous factor of every window to determine whether an earlier copy exists.
4. Fragments of a skewed anchor that would overflow a shard are split again with a longer anchor.
   The longest is the whole window, which has a single distinct fragment, so shard size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.llm.blocks import (
    TextBatch,
    split_batches,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from stemline.llm.columns import (
    doc_id_key,
    pack_row_struct,
    text_or_empty,
    with_struct_fields,
)
from stemline.llm.suffix_arrays import SEPARATOR, SuffixArray
from stemline.operators.decoding import decode_rows
from stemline.operators.joins import join_dimension
from stemline.runtime.scratch import materialize, materialize_and_measure

SHARD_BYTES = 256 << 10
# Long texts are split into overlapping chunks of this many windows.
WINDOWS_PER_CHUNK = 256 << 10

_DOCUMENT_KEY = ["id", "text_hash"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "offset"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FRAGMENTS_SCHEMA = (
    "id long, text_hash long, offset long, anchor long, digest long, "
    "skip int, n_windows int, n_repeats int"
)


@dataclass(frozen=True)
class _SearchConfig:
    min_bytes: int
    keep_first: bool
    shard_bytes: int


class _Fragment(NamedTuple):
    id: int
    text_hash: int
    start: int
    anchor: int
    crowded: bool
    data: bytes


def deduplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    *,
    keep_first: bool = True,
    min_words: int = 0,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a duplicate window of ``min_bytes`` bytes.

    With ``keep_first``, a window is a duplicate only if it also occurs earlier, ordered by
    ``doc_id`` and position; otherwise every occurrence is. Copies may overlap or occur in the same
    text, but never span two texts. Duplicate spans with fewer than ``min_words`` words are
    retained, and ``whole_characters`` shrinks spans so that the output is valid UTF-8.

    Adds ``removed_spans`` (maximal removed spans as half-open byte offsets) and ``kept`` (the
    remaining bytes). Null text is treated as empty. A null ``doc_id`` sorts last, and different
    texts with the same ``doc_id`` are ordered by hash. Rows with the same id and text are
    duplicates but tie for first occurrence. Fragments are assumed equal if two 64-bit hashes match.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keys = {"id": doc_id_key(), "text_hash": F.xxhash64(text_or_empty())}
    duplicate_spans = _find_duplicate_spans(
        _pieces(documents, keys, min_bytes),
        _SearchConfig(min_bytes, keep_first, shard_bytes),
    )
    spans_by_document = duplicate_spans.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("covered")
    )
    text_bytes = text_or_empty("row.text").cast("binary")
    remove_spans_udf = F.arrow_udf(
        _make_span_remover(min_words, whole_characters),
        f"removed_spans {_SPANS_TYPE}, kept binary",
    )
    rows = join_dimension(
        pack_row_struct(documents.drop("removed_spans", "kept"), keys),
        spans_by_document,
        _DOCUMENT_KEY,
    )
    # Pass null for texts without duplicates to avoid serialising them to Python.
    rows = with_struct_fields(
        rows, remove_spans_udf(F.when(F.isnotnull("covered"), text_bytes), "covered")
    )
    return rows.select(
        "row.*", "removed_spans", F.coalesce("kept", text_bytes).alias("kept")
    )


def remove_duplicate_passages(
    documents: DataFrame, min_bytes: int = 400, min_words: int = 0
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence of each.

    Preserves all rows, columns and null texts. See :func:`deduplicate_substrings` for the rules.
    """
    rows = pack_row_struct(
        documents, {"doc_id": F.col("doc_id"), "text": F.col("text")}
    )
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduplicated = deduplicate_substrings(
        rows, min_bytes, min_words=min_words, whole_characters=True
    )
    deduplicated_text = F.when(F.isnotnull("text"), F.col("kept").cast("string"))
    return deduplicated.select(
        F.col("row").withField("text", deduplicated_text).alias("row")
    ).select("row.*")


def _pieces(documents: DataFrame, keys: dict[str, Column], min_bytes: int) -> DataFrame:
    """Split texts into byte chunks starting at ``offset``; each window is in exactly one chunk."""
    return (
        pack_row_struct(documents, {**keys, "data": text_or_empty().cast("binary")})
        .filter(F.length("data") >= min_bytes)
        .selectExpr(
            *_DOCUMENT_KEY,
            f"explode(sequence(0L, length(data) - {min_bytes}L, {WINDOWS_PER_CHUNK}L)) AS offset",
            "data",
        )
        .withColumn(
            "data",
            F.expr(f"substring(data, offset + 1, {WINDOWS_PER_CHUNK + min_bytes - 1})"),
        )
    )


def _find_duplicate_spans(chunks: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return possibly overlapping byte spans that cover exactly the duplicate windows."""
    window, span_dfs = search.min_bytes, []
    for anchor_bytes in sorted({max(window // 4, 1), window - window // 16, window}):
        fragment_metadata = materialize(
            chunks.mapInArrow(
                partial(_split_at_anchors, window, anchor_bytes), _FRAGMENTS_SCHEMA
            )
        )
        duplicate_anchors = (
            fragment_metadata.groupBy("anchor")
            .agg(F.sum("n_repeats").alias("n"))
            .filter("n > 1")
        )
        candidates = materialize(
            join_dimension(
                fragment_metadata, duplicate_anchors, ["anchor"], "left_semi"
            )
        )
        distinct_fragments = materialize(
            candidates.groupBy("anchor", "digest").agg(
                F.min(F.struct(*_CHUNK_KEY, "skip", "n_windows")).alias("first"),
                F.sum("n_repeats").alias("n_copies"),
            )
        )
        fragments = _fetch_distinct_fragments(
            chunks, distinct_fragments, search, may_split=anchor_bytes < window
        )
        shards = fragments.repartition(
            "anchor", F.when(F.col("crowded"), F.xxhash64("data"))
        )
        search_results, metrics = materialize_and_measure(
            decode_rows(
                shards.sortWithinPartitions("anchor"),
                partial(_search_shards, search),
                "id long, text_hash long, start long, end long, data binary",
            ),
            n_postponed="count(data)",
        )
        span_dfs.append(
            _duplicate_fragment_spans(candidates, distinct_fragments, search)
        )
        span_dfs.append(search_results.filter("data IS NULL").drop("data"))
        if not metrics["n_postponed"]:
            break
        chunks = search_results.filter("data IS NOT NULL").selectExpr(
            *_DOCUMENT_KEY, "start AS offset", "data"
        )
    return reduce(DataFrame.unionByName, span_dfs)


def _split_at_anchors(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's fragment metadata, run-length encoding consecutive identical fragments."""
    for block in split_batches(batches, "data", WINDOWS_PER_CHUNK):
        texts = TextBatch.of(block["data"])
        anchors = _find_minimisers(
            texts.data, min(anchor_bytes, 8), window - anchor_bytes + 1
        )
        window_ends = texts.offsets[1:] - window + 1
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[texts.offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(texts.offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < window_ends[rows]
        rows, starts, sizes = (
            rows[in_bounds],
            boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds],
        )

        digests = _hash_ranges(texts.data, starts, starts + sizes + window - 1)
        run_starts = np.flatnonzero(run_start_mask(digests, rows))
        run_lengths = np.diff(run_starts, append=len(rows))
        rows, starts, sizes = rows[run_starts], starts[run_starts], sizes[run_starts]
        yield pa.RecordBatch.from_pydict(
            {
                **{name: block[name].take(rows) for name in _CHUNK_KEY},
                "anchor": _hash_ranges(
                    texts.data, anchors[starts], anchors[starts] + anchor_bytes
                ),
                "digest": digests[run_starts],
                "skip": (starts - texts.offsets[rows]).astype(np.int32),
                "n_windows": sizes.astype(np.int32),
                "n_repeats": run_lengths.astype(np.int32),
            }
        )


def _find_minimisers(data: bytes, ngram_bytes: int, choices: int) -> np.ndarray:
    """Return the start of the lowest-hash n-gram in each sliding window of ``choices`` offsets."""
    ngrams = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    keys = (ngrams << (64 - 8 * ngram_bytes)) * np.uint64(0x9E3779B97F4A7C15)
    # Store the position in the low 32 bits so that ties resolve to the leftmost n-gram.
    keys &= np.uint64(0xFFFFFFFF00000000)
    keys |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < choices:
        step = min(width, choices - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys.astype(np.uint32)


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)


def _duplicate_fragment_spans(
    candidates: DataFrame, distinct_fragments: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return the spans of exact duplicate fragments, of which the shards see only one copy."""
    duplicates = join_dimension(
        candidates,
        distinct_fragments.filter("n_copies > 1"),
        ["anchor", "digest"],
        "inner",
    )
    is_first = F.struct(*_CHUNK_KEY, "skip", "n_windows") == F.col("first")
    return (
        duplicates.withColumn(
            "n_spared", (is_first & F.lit(search.keep_first)).cast("int")
        )
        .filter("n_spared < n_repeats")
        .selectExpr(
            *_DOCUMENT_KEY,
            "offset + skip + n_spared * n_windows AS start",
            f"offset + skip + n_repeats * n_windows + {search.min_bytes - 1} AS end",
        )
    )


def _fetch_distinct_fragments(
    chunks: DataFrame,
    distinct_fragments: DataFrame,
    search: _SearchConfig,
    may_split: bool,
) -> DataFrame:
    """Fetch the earliest copy of each distinct fragment, with the columns of :class:`_Fragment`."""
    first_occurrences = distinct_fragments.selectExpr(
        "anchor", "first.*", f"first.n_windows + {search.min_bytes - 1} AS n_bytes"
    )
    needs_split = (
        (F.sum("n_bytes") > search.shard_bytes) & (F.count("*") > 1) & F.lit(may_split)
    )
    skew_flags = first_occurrences.groupBy("anchor").agg(needs_split.alias("crowded"))
    requests = (
        join_dimension(first_occurrences, skew_flags, ["anchor"])
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.collect_list(F.struct("anchor", "crowded", "skip", "n_bytes")).alias(
                "requests"
            )
        )
    )
    return (
        chunks.dropDuplicates(_CHUNK_KEY)
        .join(requests, _CHUNK_KEY)
        .select(*_CHUNK_KEY, "data", F.inline("requests"))
        .selectExpr(
            *_DOCUMENT_KEY,
            "offset + skip AS start",
            "anchor",
            "crowded",
            "substring(data, skip + 1, n_bytes) AS data",
        )
    )


def _search_shards(search: _SearchConfig, rows: Iterator[tuple]) -> Iterator[dict]:
    """Search anchor-sorted fragments shard by shard, passing through those with skewed anchors."""
    shard, shard_size = [], 0
    for fragment in map(_Fragment._make, rows):
        if fragment.crowded:
            yield fragment._asdict()
            continue
        if shard_size >= search.shard_bytes and fragment.anchor != shard[-1].anchor:
            yield from _search_shard(search, shard)
            shard, shard_size = [], 0
        shard.append(fragment)
        shard_size += len(fragment.data)
    if shard:
        yield from _search_shard(search, shard)


def _search_shard(search: _SearchConfig, fragments: list[_Fragment]) -> Iterator[dict]:
    # Sort so that position in the shard follows corpus order.
    fragments = sorted(fragments)
    sizes = np.array([len(fragment.data) for fragment in fragments])
    offsets = sizes_to_offsets(sizes + 1)
    shard_data = b"".join(fragment.data + b"\0" for fragment in fragments)
    symbols = np.frombuffer(shard_data, np.uint8).astype(np.int16) + 1
    symbols[offsets[1:] - 1] = SEPARATOR
    is_window_start = np.zeros(len(symbols), bool)
    is_window_start[concat_ranges(offsets[:-1], sizes - search.min_bytes + 1)] = True

    lengths, sources = SuffixArray(symbols, sizes.max() + 1).longest_previous_factors(
        is_window_start
    )
    is_duplicate = lengths >= search.min_bytes
    if not search.keep_first:
        is_duplicate[sources[is_duplicate]] = True

    window_starts = np.flatnonzero(is_duplicate)
    starts, ends = merge_spans(window_starts, window_starts + search.min_bytes)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    for row, start, end in zip(
        rows, (starts - offsets[rows]).tolist(), (ends - offsets[rows]).tolist()
    ):
        fragment = fragments[row]
        yield {
            "id": fragment.id,
            "text_hash": fragment.text_hash,
            "start": fragment.start + start,
            "end": fragment.start + end,
        }


def _make_span_remover(min_words: int, whole_characters: bool):
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    result_type = pa.struct([("removed_spans", span_type), ("kept", pa.binary())])

    def remove_spans(data: bytes, spans: pa.StructArray) -> tuple[list, bytes]:
        merged_spans = merge_spans(
            spans.field("start").to_numpy(), spans.field("end").to_numpy()
        )
        removed_spans = []
        retained_parts = []
        position = 0
        for start, end in zip(merged_spans[0].tolist(), merged_spans[1].tolist()):
            while whole_characters and start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < end < len(data)
                and data[end] & 0xC0 == 0x80
            ):
                end -= 1
            if (
                start < end
                and len(data[start:end].split(maxsplit=min_words)) >= min_words
            ):
                removed_spans.append((start, end))
                retained_parts.append(data[position:start])
                position = end
        return removed_spans, b"".join([*retained_parts, data[position:]])

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [
            remove_spans(text.as_py(), spans.values) if spans.is_valid else ([], None)
            for text, spans in zip(texts, span_lists)
        ]
        return pa.array(results, result_type)

    return remove_spans_batch
