from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stemline.llm import queries
from stemline.llm.crf import forward_backward
from stemline.llm.language import fit_dictionaries, identify_language
from stemline.llm.quality import fit_quality_model, fit_word_vectors, score_quality
from stemline.llm.toxicity import fit_toxicity_model, infer_spans, score_toxicity
from stemline.llm.training import sample_labelled_documents
from tests.llm import support
from tests.llm.support import make_documents_df, make_labels_df, generate_text


def make_edge_case_documents(spark, suffix: str, *output_columns: str):
    long_text = f"{generate_text(random.Random(9), 400_000)} {suffix}"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "ka lo mi"),
        (4, "ka lo mi"),
        (None, long_text),
    ]
    return support.add_conflicting_columns(
        make_documents_df(spark, rows), *output_columns
    )


def held_out(
    predictions_df, data_dir: str, label_table: str, label_column: str
) -> list[tuple]:
    labels = dict(support.table(data_dir, label_table, "doc_id", label_column))
    rows = predictions_df.collect()
    assert len(rows) == len(support.table(data_dir, "documents", "doc_id"))
    assert all(0 <= row.score <= 1 for row in rows)
    return [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]


def test_sample_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [*((n, "text") for n in range(50)), (1, "again"), (None, "text")]
    )
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (99, 1)]
    )
    assert sample_labelled_documents(docs_df, labels_df, 10).collect() == [
        (1, 1, "again")
    ]
    assert (
        sample_labelled_documents(
            docs_df, make_labels_df(spark, ((n, 0) for n in range(99))), 10
        ).count()
        == 10
    )


def test_word_vectors_do_not_depend_on_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(random.Random(n), 50)) for n in range(40)]
    )
    assert np.array_equal(
        fit_word_vectors(docs_df.coalesce(1)), fit_word_vectors(docs_df.repartition(3))
    )


def test_scores_quality_of_unseen_and_edge_case_texts(spark):
    # Deliberately corrupt every fourth text by repeating a word or inserting symbols.
    def make_text(n: int) -> str:
        text = generate_text(random.Random(n), 80)
        return (
            text
            if n % 4
            else text.replace(" ", " ## ") if n % 8 else f"{text[:4]} " * 80
        )

    docs_df = make_documents_df(spark, [(n, make_text(n)) for n in range(300)])
    model = fit_quality_model(
        docs_df, make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    )
    predictions = score_quality(docs_df.filter("doc_id >= 200"), model).collect()
    assert [row.score > 0.5 for row in predictions] == [
        row.doc_id % 4 > 0 for row in predictions
    ]

    rows = score_quality(make_edge_case_documents(spark, "", "score"), model).collect()
    support.assert_conflicting_columns_preserved(rows)
    scores = [row.score for row in rows]
    assert 0 < scores[0] == scores[1] == scores[2] < 1
    assert scores[3] == scores[4] and scores[5] > 0.5
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_models_handle_missing_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "ka lo")])
    assert (
        score_quality(docs_df, fit_quality_model(empty_df, make_labels_df(spark, [])))
        .first()
        .score
        == 0.5
    )
    assert (
        score_toxicity(docs_df, fit_toxicity_model(empty_df, make_labels_df(spark, [])))
        .first()
        .score
        == 0
    )
    assert (
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, [(1, 1)]))
        )
        .first()
        .score
        > 0.5
    )
    dictionaries = fit_dictionaries(empty_df.selectExpr("*", "'en' AS lang"))
    assert identify_language(docs_df, dictionaries).first()[2:] == ("und", 0, 0, "und")


def test_identifies_language_of_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    other_syllables = "sch ün ber tz ach pf ei ng"
    rows = [(generate_text(rng, 80), "aa") for _ in range(30)] + [
        (None, "cc"),
        ("12", "cc"),
        ("ka", None),
    ]
    rows += [(generate_text(rng, 80, other_syllables), "bb") for _ in range(30)]
    training_df = support.make_df(
        spark, rows, text=pa.string(), lang=pa.string(), doc_id=pa.int64()
    )
    dictionaries = fit_dictionaries(training_df)
    assert list(dictionaries) == ["aa", "bb"]

    rows = identify_language(
        make_edge_case_documents(spark, "", "score"), dictionaries
    ).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert [row.best_lang for row in rows] == ["und"] * 3 + ["aa"] * 3
    texts = [
        generate_text(rng, 40, other_syllables).upper(),
        "42 ?",
        "文",
        generate_text(rng, 900) + generate_text(rng, 3000, other_syllables),
    ]
    predictions = identify_language(
        make_documents_df(spark, enumerate(texts)), dictionaries
    ).collect()
    expected = [("bb", "bb"), ("und", "und"), ("aa", "und"), ("bb", "bb")]
    assert [(row.best_lang, row.language) for row in predictions] == expected
    assert identify_language(make_documents_df(spark, []), dictionaries).collect() == []


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(coupling):
    offsets = np.cumsum([0, 1, 0, 9, 4, 2, 11, 7, 0])
    emissions = np.random.default_rng(0).normal(0, 3, offsets[-1])
    marginals = []
    pair_marginals = []
    log_partition = 0.0
    for seq_emissions in filter(len, np.split(emissions, offsets)):
        tags = np.array(list(product([0, 1], repeat=len(seq_emissions))))
        pairs = tags * np.pad(tags[:, :-1], [(0, 0), (1, 0)])
        weights = np.exp(tags @ seq_emissions + coupling * pairs.sum(axis=1))
        marginals.extend(weights @ tags / weights.sum())
        pair_marginals.extend(weights @ pairs / weights.sum())
        log_partition += np.log(weights.sum())
    actual = forward_backward(emissions, coupling, offsets)
    assert actual == (
        pytest.approx(marginals),
        pytest.approx(pair_marginals),
        pytest.approx(log_partition),
    )


def make_toxicity_rows() -> list[tuple[int, str, int]]:
    """Build labelled rows where every fifth text contains synthetic insults (variants of "grobnik").

    One toxic text also has many near-duplicates.
    """
    rng, rows = random.Random(0), []
    for n in range(400):
        insults = [f"grobnik{rng.choice('aeiou')}" for _ in range(0 if n % 5 else 2)]
        rows.append(
            (
                n,
                " ".join([generate_text(rng, 30), *insults, generate_text(rng, 30)]),
                int(n % 5 == 0),
            )
        )
    return rows + [(1000 + n, f"bystander {rows[0][1]}", 1) for n in range(8)]


def test_inferred_spans_cover_only_toxic_words(spark):
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "label": pa.int32()}
    for row in infer_spans(
        support.make_df(spark, make_toxicity_rows(), **column_types)
    ).collect():
        start = row.text.find("grobnik")
        assert row.spans == ([(start, start + 17)] if row.label else [])


def test_scores_toxicity_of_unseen_and_edge_case_texts(spark):
    rows = make_toxicity_rows()
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        make_labels_df(spark, (row[::2] for row in rows)),
    )
    texts = [
        "né 😀 ka “GROBNIKY grobnika” lo",
        "bystander ka lo",
        generate_text(random.Random(1), 50_000),
    ]
    toxic_row, *clean_rows = score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert [texts[0][span.start : span.end] for span in toxic_row.toxic_spans] == [
        "GROBNIKY grobnika"
    ]
    assert toxic_row.score > 0.8 and all(
        row.score < 0.1 and not row.toxic_spans for row in clean_rows
    )

    rows = score_toxicity(
        make_edge_case_documents(spark, "grobnika grobniko", "score"), model
    ).collect()
    support.assert_conflicting_columns_preserved(rows)
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[3] == rows[4]
    assert [span.end for span in rows[5].toxic_spans] == [len(rows[5].text)]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_tagger_learns_from_annotated_spans(spark):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    rows = [
        (f"né vile thing {generate_text(random.Random(n), 20)}", [(3, 13)])
        for n in range(20)
    ]
    rows += [*((f"another thing {n}", None) for n in range(20)), (None, [(0, 5)])]
    annotated_df = support.make_df(spark, rows, text=pa.string(), spans=spans_type)
    docs_df = make_documents_df(spark, [(1, "ka vile thing"), (2, "ka thing")])
    model = fit_toxicity_model(
        docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), annotated_df
    )
    predicted_spans = [
        row.toxic_spans for row in score_toxicity(docs_df, model).collect()
    ]
    assert [[span[:2] for span in spans] for spans in predicted_spans] == [
        [(3, 13)],
        [],
    ]


def test_held_out_quality_accuracy(spark, data_dir):
    rows = held_out(
        queries.quality_scores(spark, data_dir), data_dir, "labels", "quality"
    )
    assert np.mean([row.predicted == label for row, label in rows]) >= 0.97


def test_held_out_language_accuracy(spark, data_dir):
    rows = held_out(
        queries.document_languages(spark, data_dir), data_dir, "documents", "lang"
    )
    assert np.mean([row.lang_pred == lang for row, lang in rows]) >= 0.95


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_dir):
    rows = held_out(
        queries.toxicity_scores(spark, data_dir), data_dir, "labels", "toxic"
    )
    assert np.mean([row.predicted for row, label in rows if label]) >= 0.7
    assert np.mean([row.predicted for row, label in rows if not label]) <= 0.03
