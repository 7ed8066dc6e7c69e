from __future__ import annotations

import random

import pyarrow as pa
import pytest

from stemline.llm.decontamination import (
    BENCHMARK_SHARD_BYTES,
    drop_contaminated,
    mark_contamination,
)
from tests.llm import support
from tests.llm.support import make_documents_df, generate_text, find_benchmark_matches


def make_benchmark_df(spark, rows):
    return support.make_df(spark, rows, item_id=pa.string(), text=pa.string())


@pytest.mark.parametrize(
    "window, portion_bytes", [(10, BENCHMARK_SHARD_BYTES), (3, 300)]
)
def test_matches_brute_force(spark, window, portion_bytes):
    rng = random.Random(window)
    items = [
        (str(n), generate_text(rng, rng.randint(2, 30), "a b é")) for n in range(8, 20)
    ]
    items += [
        items[0],
        ("9", "a second text"),
        ("x", None),
        ("y", "?!"),
        ("z", "no " * 25),
    ]
    items += [(None, "item without_id"), ("twin", items[1][1])]
    excerpts = [text[rng.randint(0, 9) :] for _, text in items if text] + [
        t for _, t in items if t
    ]
    texts = [
        f" {generate_text(rng, 9, 'a b é')} ".join(rng.choices(excerpts, k=2))
        for _ in range(60)
    ]
    texts += [
        None,
        "",
        "...",
        "NO-" * 200,
        "A Second, Text",
        "a second",
        "text",
        generate_text(rng, 50),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]

    docs_df = support.add_conflicting_columns(
        make_documents_df(spark, rows), "n_words", "matches"
    )
    marked_rows = mark_contamination(
        docs_df, make_benchmark_df(spark, items), window, portion_bytes
    ).collect()
    support.assert_conflicting_columns_preserved(marked_rows)
    assert len(marked_rows) == len(rows)
    for row in marked_rows:
        assert (row.n_words, row.n_hit, set(row.matches)) == find_benchmark_matches(
            row.text, items, window
        )
        assert row.item_ids == sorted(
            match.item_id for match in row.matches if match.item_id
        )
        assert row.contaminated == (row.n_hit > 0)


def test_drops_long_document_ending_in_benchmark_excerpt(spark):
    filler = generate_text(random.Random(0), 500_000)
    item = " ".join("abcdefghijkl")
    docs_df = make_documents_df(
        spark, [(1, f"{filler} {item[:19]}"), (2, f"{item[:17]} {filler}"), (3, None)]
    )
    clean_df = drop_contaminated(
        support.add_conflicting_columns(docs_df, "n_hit"),
        make_benchmark_df(spark, [("1", item)]),
    )
    assert sorted(clean_df.select("doc_id", "n_hit").collect()) == [
        (2, "mine"),
        (3, "mine"),
    ]


def test_handles_empty_inputs(spark):
    assert (
        mark_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [("1", "a")])
        ).collect()
        == []
    )
    marked_df = mark_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert marked_df.collect() == [(1, "a b", 2, 0, [], [], False)]
