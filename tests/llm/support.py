"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "digest",
    "node",
    "data",
    "spans",
    "covered",
    "label",
    "_key_hash",
    "a.b",
)


def make_df(spark, rows, **column_types: pa.DataType) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def make_documents_df(spark, rows) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_labels_df(spark, rows) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def add_conflicting_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    return rows.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMNS, *output_columns)
        ],
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert len(set(rows[0].__fields__)) == len(rows[0])


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi tu re sa né vo"
) -> str:
    """Generate punctuated text from random pseudo-words."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def find_repeated_spans(
    texts: list[bytes], min_length: int, keep_first: bool
) -> list[list[tuple[int, int]]]:
    occurrences_by_hash = defaultdict(list)
    for text_index, data in enumerate(texts):
        for start in range(len(data) - min_length + 1):
            occurrences_by_hash[hash(data[start : start + min_length])].append(
                (text_index, start)
            )
    masks = [bytearray(len(data)) for data in texts]
    for occurrences in occurrences_by_hash.values():
        for text_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            masks[text_index][start : start + min_length] = b"\1" * min_length
    return [[run.span() for run in re.finditer(b"\1+", mask)] for mask in masks]


def without_runs(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(runs):
        data = data[:start] + data[end:]
    return data


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def jaccard_links(
    rows: list[tuple], shingle_size: int, threshold: float
) -> dict[tuple[int, int], float]:
    doc_shingles = sorted(
        (doc_id, shingle_set(text, shingle_size)) for doc_id, text in rows
    )
    exact_threshold = Fraction(str(threshold))
    edges = {}
    for (a, left), (b, right) in combinations(doc_shingles, 2):
        if min(len(left), len(right)) + 1 > threshold * max(len(left), len(right)):
            overlap = len(left & right)
            if overlap and overlap >= exact_threshold * (
                union_size := len(left) + len(right) - overlap
            ):
                edges[a, b] = overlap / union_size
    return edges


def find_components(doc_ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in doc_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def find_benchmark_matches(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, int, set[tuple]]:
    """Return the word count, the matched word count and each item's earliest longest match."""

    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (value or "").encode().lower())

    doc_words = tokenize(text)
    matched_positions = set()
    best_matches = {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for offset in range(-len(item_words), len(doc_words)):
            positions = range(
                max(offset, 0), min(offset + len(item_words), len(doc_words))
            )
            for is_match, run in groupby(
                positions, key=lambda n: doc_words[n] == item_words[n - offset]
            ):
                if is_match and len(run := list(run)) >= min(window, len(item_words)):
                    matched_positions.update(run)
                    best_matches[item_id] = min(
                        best_matches.get(item_id, (0, 0)), (-len(run), run[0])
                    )
    return (
        len(doc_words),
        len(matched_positions),
        {
            (item_id, start, -neg_length)
            for item_id, (neg_length, start) in best_matches.items()
        },
    )
