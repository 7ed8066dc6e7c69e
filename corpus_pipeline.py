"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns. See the operator that each stage calls for how
it handles nulls, empty text and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.llm import bpe
from stemline.llm.columns import pack_row_struct
from stemline.llm.decontamination import drop_contaminated
from stemline.llm.jaccard import SimilarityConfig, drop_near_duplicates
from stemline.llm.quality import fit_quality_model, score_quality
from stemline.llm.queries import (
    MIN_SCORE,
    is_in_fold,
    load_tokenizer,
    read_table,
    read_training_labels,
)
from stemline.llm.repeats import remove_duplicate_passages
from stemline.runtime.parallel import ensure_min_partitions
from stemline.runtime.scratch import materialize
from stemline.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels.quality``."""
    docs = ensure_min_partitions(docs)
    model = fit_quality_model(
        docs, read_training_labels(spark, sf_dir, "quality", is_in_fold(0, 5))
    )
    scored = score_quality(pack_row_struct(docs, {"text": F.col("text")}), model)
    return scored.filter(F.col("score") >= MIN_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 50 words and 200 bytes, keeping the first occurrence."""
    docs = remove_duplicate_passages(
        ensure_min_partitions(docs), min_bytes=200, min_words=50
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any ``benchmark`` item."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark"), window=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text for each document."""
    tokenizer = load_tokenizer()
    # Encoding and decoding in one task would start two long-lived Python workers per core.
    encoded = materialize(
        bpe.encode(ensure_min_partitions(docs), tokenizer).select("doc_id", "token_ids")
    )
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="holds documents, labels and benchmark as Parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
