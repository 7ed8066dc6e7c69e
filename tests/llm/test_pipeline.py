from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stemline.runtime.scratch import materialize
from tests.llm import support
from tests.llm.support import make_documents_df, generate_text
from tests.support.compare import get_executed_plan

_rng = random.Random(0)
CLEAN_DOCS = {n: generate_text(_rng, 200) for n in range(100)}
# Simulate low-quality text by inserting symbols between words.
LOW_QUALITY_DOCS = {
    n: generate_text(_rng, 200).replace(" ", " $$ ") for n in range(100, 130)
}
PASSAGE = generate_text(_rng, 52)
LINE = generate_text(_rng, 40)
ITEM = generate_text(_rng, 25)
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2] + " one more line",
    202: f"{generate_text(_rng, 90)}\n{PASSAGE}\n{generate_text(_rng, 90)}\n{LINE}",
    203: f"{LINE}|{generate_text(_rng, 90)}|{PASSAGE}|{generate_text(_rng, 90)}",
    204: f"{generate_text(_rng, 90)} {ITEM} {generate_text(_rng, 90)}",
    205: None,
    206: "",
    None: generate_text(_rng, 100_000),
}


@pytest.fixture
def tables(spark, tmp_path) -> str:
    labels = [(n, int(n in CLEAN_DOCS)) for n in range(120)]
    support.make_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(spark, [(1, ITEM)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, tables):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    docs_df = make_documents_df(spark, [*texts.items(), (3, CLEAN_DOCS[3])])
    docs_df = support.add_conflicting_columns(
        docs_df, "score", "kept", "contaminated", "token_ids"
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    expected_changes = [
        (LOW_QUALITY_DOCS, {}),
        ([200, 201], {}),
        ([], {203: texts[203].replace(PASSAGE, "")}),
        ([204], {}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        output_df = materialize(stage(spark, docs_df, tables))
        texts = {
            n: text for n, text in texts.items() if n not in dropped_ids
        } | updated_texts
        rows = output_df.collect()
        assert (
            output_df.dtypes == docs_df.dtypes
            and {row.doc_id: row.text for row in rows} == texts
        )
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
        support.assert_conflicting_columns_preserved(rows)
        docs_df = output_df

    encoded_rows = corpus_pipeline.tokenize(spark, docs_df, tables).collect()
    assert len(encoded_rows) == len(texts)
    assert {row.doc_id for row in encoded_rows if not row.token_ids} == {205, 206}


def test_pipeline_handles_empty_corpus(spark, tables):
    make_documents_df(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []


def test_tokenize_uses_at_most_one_python_worker_per_task(spark, tables, writes):
    encoded_df = corpus_pipeline.tokenize(
        spark, make_documents_df(spark, CLEAN_DOCS.items()), tables
    )
    worker_counts = [
        plan.count("ArrowEvalPython")
        for plan in (*writes.plans, get_executed_plan(encoded_df))
    ]
    assert max(worker_counts) == 1 and sum(worker_counts) == 2
