"""Detect benchmark contamination in training documents using suffix arrays.

Each task builds word-level suffix arrays over shards of the documents that it scans, and
binary-searches them for every suffix of every benchmark item. This yields the longest exact
matches and their positions. The search is partition-local, so the corpus is not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.llm.blocks import (
    BLOCK_BYTES,
    TextBatch,
    WordBatch,
    merge_spans,
    sizes_to_offsets,
    offsets_to_range_ids,
    concat_ranges,
    run_start_mask,
    build_struct_lists,
)
from stemline.llm.columns import (
    block_udf,
    pack_row_struct,
    text_or_empty,
    with_struct_fields,
)
from stemline.llm.suffix_arrays import NOT_FOUND, SEPARATOR, SuffixArray
from stemline.runtime.scratch import materialize

# Maximum bytes of benchmark text sent to the executors at a time.
BENCHMARK_SHARD_BYTES = 16 << 20

_WORD_BYTE_TABLE = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_TYPE = "array<struct<item_id: string, start: long, n_words: long>>"
_SCAN_RESULT_SCHEMA = (
    f"n_words long, new_spans {_SPANS_TYPE}, new_matches {_MATCHES_TYPE}"
)
_OUTPUT_COLUMNS = ("n_words", "n_hit", "matches", "item_ids", "contaminated")


@dataclass(frozen=True)
class _BenchmarkItems:
    """Concatenated items, with a word code, item index and minimum match length per position."""

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    item: np.ndarray
    min_match: np.ndarray
    longest: int

    @classmethod
    def of(cls, table: pa.Table, window: int) -> _BenchmarkItems:
        words = _tokenize_words(table["text"].combine_chunks())
        ids = (
            table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        word_counts = np.diff(words.offsets)
        return cls(
            ids=ids.dictionary,
            vocabulary=words.vocabulary,
            codes=np.insert(words.codes, words.offsets[1:], NOT_FOUND),
            item=np.repeat(ids.indices.to_numpy(), word_counts + 1),
            min_match=np.repeat(
                np.minimum(word_counts, window).astype(np.int32), word_counts + 1
            ),
            longest=int(word_counts.max(initial=1)),
        )

    def spelt_for(self, shard: WordBatch) -> np.ndarray:
        """Re-encode the items using the symbols of a document shard's suffix array."""
        codes = pc.index_in(self.vocabulary, value_set=shard.vocabulary)
        return np.append(pc.add(codes, 1).fill_null(NOT_FOUND).to_numpy(), NOT_FOUND)[
            self.codes
        ]


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Find exact matches between each ``text`` and the items of ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    must span at least ``window`` words, or the entire item if it is shorter. Adds these columns:

    * ``n_words``, and ``n_hit``, the number of words covered by a match;
    * ``matches``: the earliest longest match per item, as ``start`` word offset and ``n_words``;
    * ``item_ids``, as sorted strings, and ``contaminated``.

    Null text has no words. Benchmark rows with the same id form one item; rows with a null id are
    matched but excluded from ``item_ids``. Documents are checked independently, including duplicates.
    A benchmark larger than ``shard_bytes`` is searched in multiple passes over the documents.
    """
    if window < 1:
        raise ValueError("window must be positive")
    empty_results = {
        "spans": F.array().cast(_SPANS_TYPE),
        "matches": F.array().cast(_MATCHES_TYPE),
    }
    df = pack_row_struct(documents.drop(*_OUTPUT_COLUMNS), empty_results)
    for shard_index, benchmark_shard in enumerate(
        _iter_benchmark_shards(benchmark, shard_bytes)
    ):
        # Searching costs as much as sorting once a document shard is no larger than the items.
        search_udf = block_udf(
            partial(_search_shard, _BenchmarkItems.of(benchmark_shard, window)),
            _SCAN_RESULT_SCHEMA,
            max(BLOCK_BYTES, benchmark_shard.nbytes),
        )
        df = with_struct_fields(
            materialize(df) if shard_index else df,
            search_udf(text_or_empty("row.text")),
        )
        df = df.selectExpr(
            "row",
            "n_words",
            "concat(spans, new_spans) AS spans",
            "concat(matches, new_matches) AS matches",
        )
    return df.select(
        "row.*",
        "n_words",
        _covered_length(F.col("spans")).alias("n_hit"),
        F.sort_array("matches").alias("matches"),
        F.sort_array(F.array_compact("matches.item_id")).alias("item_ids"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`mark_contamination` and return the rest unchanged."""
    marked_df = mark_contamination(
        pack_row_struct(documents, {"text": F.col("text")}), benchmark, window
    )
    return marked_df.filter(~F.col("contaminated")).select("row.*")


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    shard_key = F.pmod(F.xxhash64(F.coalesce("item_id", "text")), F.lit(n_shards))
    for shard_index in range(n_shards):
        yield items.filter(shard_key == shard_index).toArrow()


def _covered_length(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        total = acc.total + max_end - F.greatest(acc.reach, span.start)
        return F.struct(max_end.alias("reach"), total.alias("total"))

    initial_value = F.expr("named_struct('reach', 0L, 'total', 0L)")
    return F.aggregate(F.sort_array(spans), initial_value, add_span).total


def _tokenize_words(texts: pa.Array) -> WordBatch:
    lowercased = TextBatch.of(texts).lower_ascii()
    return lowercased.words(lowercased.classify(_WORD_BYTE_TABLE))


def _search_shard(items: _BenchmarkItems, texts: pa.Array) -> tuple:
    words = _tokenize_words(texts)
    symbols = np.insert(words.codes + 1, words.offsets[1:], SEPARATOR)
    offsets = words.offsets + np.arange(len(words.offsets))
    doc_indices = offsets_to_range_ids(offsets)
    suffix_array = SuffixArray(symbols, items.longest)

    match_lengths = np.zeros(len(symbols), np.int64)
    best_matches: dict[tuple[int, int], tuple[int, int]] = {}
    for length, starts, low, high in suffix_array.search(items.spelt_for(words)):
        valid_indices = np.flatnonzero(items.min_match[starts] <= length)
        if not len(valid_indices):
            continue
        # Identical n-grams share a suffix array range; deduplicate to list each occurrence once.
        range_starts, first_indices, ngram_ids = np.unique(
            low[valid_indices], return_index=True, return_inverse=True
        )
        sizes = high[valid_indices][first_indices] - range_starts
        positions = suffix_array.order[concat_ranges(range_starts, sizes)]
        match_lengths[positions] = length
        ngram_items = np.unique(
            np.stack([ngram_ids, items.item[starts[valid_indices]]]), axis=1
        )
        for item, position in _find_first_matches(
            ngram_items,
            offsets_to_range_ids(sizes_to_offsets(sizes)),
            positions,
            doc_indices,
        ):
            best_matches[doc_indices[position], item] = (position, length)

    match_starts = np.flatnonzero(match_lengths)
    starts, ends = merge_spans(match_starts, match_starts + match_lengths[match_starts])
    rows = doc_indices[starts]
    spans = build_struct_lists(
        rows, len(texts), start=starts - offsets[rows], end=ends - offsets[rows]
    )
    match_table = np.array(
        sorted(key + match for key, match in best_matches.items()), np.int64
    ).reshape(-1, 4)
    rows, item, position, length = np.ascontiguousarray(match_table.T)
    ids = items.ids.take(item)
    starts = position - offsets[rows]
    matches = build_struct_lists(
        rows, len(texts), item_id=ids, start=starts, n_words=length
    )
    return np.diff(words.offsets), spans, matches


def _find_first_matches(
    ngram_items: np.ndarray,
    ngram_ids: np.ndarray,
    positions: np.ndarray,
    doc_indices: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Return (item, position) for the first match of each item in each document.

    ``ngram_items`` pairs n-grams with the items containing them; ``ngram_ids`` occur at ``positions``.
    """
    order = np.lexsort((positions, ngram_ids))
    order = order[run_start_mask(ngram_ids[order], doc_indices[positions[order]])]
    ngram_ids = ngram_ids[order]
    positions = positions[order]
    range_starts = np.searchsorted(ngram_ids, ngram_items[0])
    sizes = np.searchsorted(ngram_ids, ngram_items[0], side="right") - range_starts
    items = np.repeat(ngram_items[1], sizes)
    positions = positions[concat_ranges(range_starts, sizes)]
    order = np.lexsort((positions, items))
    order = order[run_start_mask(items[order], doc_indices[positions[order]])]
    return zip(items[order].tolist(), positions[order].tolist())
