from __future__ import annotations

import hashlib
import random

import pytest

from stemline.llm import queries, repeats
from stemline.llm.repeats import (
    WINDOWS_PER_CHUNK,
    deduplicate_substrings,
    remove_duplicate_passages,
)
from tests.llm import support
from tests.llm.support import (
    make_documents_df,
    generate_text,
    find_repeated_spans,
    without_runs,
)


def assert_matches_reference(
    spark, texts: list, min_length: int, keep_first: bool, **options
) -> None:
    deduplicated_df = deduplicate_substrings(
        make_documents_df(spark, enumerate(texts)),
        min_length,
        keep_first=keep_first,
        **options,
    )
    encoded = [(text or "").encode() for text in texts]
    expected = find_repeated_spans(encoded, min_length, keep_first)
    rows = sorted(deduplicated_df.collect(), key=lambda row: row.doc_id)
    assert [list(map(tuple, row.removed_spans)) for row in rows] == expected
    assert [row.kept for row in rows] == list(map(without_runs, encoded, expected))


@pytest.mark.parametrize(
    "length, keep_first", [(1, True), (9, False), (40, True), (40, False)]
)
def test_matches_brute_force(spark, length, keep_first):
    rng = random.Random(length)
    passages = [generate_text(rng, rng.randint(3, 25)) for _ in range(12)]
    texts = [
        generate_text(rng, 4).join(rng.choices(passages, k=rng.randint(1, 3)))
        for _ in range(40)
    ]
    edge_cases = [
        None,
        "",
        "x",
        "a" * 300,
        "ab" * 90 + "c" + "ab" * 50,
        "\0" * 99,
        "é€😀" * 30,
        texts[0],
    ]
    assert_matches_reference(
        spark, texts + edge_cases, length, keep_first, shard_bytes=600
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_shard_size_stays_bounded_under_skew(spark, monkeypatch, keep_first):
    original_search_shard = repeats._search_shard

    def search_with_size_check(search, fragments):
        assert (
            sum(len(fragment.data) for fragment in fragments) <= 2 * search.shard_bytes
        )
        return original_search_shard(search, fragments)

    monkeypatch.setattr(repeats, "_search_shard", search_with_size_check)
    rng = random.Random(1)
    passage = generate_text(rng, 20)
    texts = [
        generate_text(rng, 12) + passage + generate_text(rng, 12) for _ in range(200)
    ]
    assert_matches_reference(spark, texts, 64, keep_first, shard_bytes=1000)


def test_finds_duplicates_across_chunk_boundaries(spark):
    long_text = random.Random(2).randbytes(WINDOWS_PER_CHUNK + 2000).hex()
    texts = [
        long_text,
        long_text[WINDOWS_PER_CHUNK - 300 : WINDOWS_PER_CHUNK + 300],
        long_text[-400:],
        long_text[:399],
    ]
    assert_matches_reference(spark, texts, 400, keep_first=False)


def test_matches_do_not_cross_document_boundaries(spark):
    assert_matches_reference(
        spark, ["0123456789", "abcdefghij", "56789abcde"], 8, keep_first=False
    )


def test_edge_case_rows_preserve_columns_and_multibyte_characters(spark):
    passage = "one two three four five six"
    rows = [
        (None, f"anonymous {passage}"),
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (2, f"ĩ{passage}è"),
        (2, "another text under the same id"),
        (3, None),
    ]
    actual = remove_duplicate_passages(
        support.add_conflicting_columns(make_documents_df(spark, rows), "kept"), 20
    ).collect()
    support.assert_conflicting_columns_preserved(actual)
    assert {row.kept for row in actual} == {"mine"}
    expected = [(None, "anonymous "), *rows[1:3], (2, "ĩè"), *rows[4:]]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)


def test_keeps_duplicate_spans_below_min_words(spark):
    texts = ["a b c d e f|averyveryverylongword", "a b c d e f-averyveryverylongword"]
    deduplicated_df = remove_duplicate_passages(
        make_documents_df(spark, enumerate(texts)), 10, min_words=6
    )
    assert dict(deduplicated_df.collect()) == {0: texts[0], 1: "-averyveryverylongword"}


def test_handles_empty_input(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(*support.table(data_dir, "documents", "doc_id", "text"))
    encoded = [(text or "").encode() for text in texts]
    expected = []
    for doc_id, data, spans in zip(
        doc_ids, encoded, find_repeated_spans(encoded, 400, keep_first=False)
    ):
        deduplicated = without_runs(data, spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert sorted(queries.repeated_bytes(spark, data_dir).collect()) == sorted(expected)
