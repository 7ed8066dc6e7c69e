"""Table-level queries built on the operators. Each takes a SparkSession and the data directory.

Input tables: ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemline.llm import bpe
from stemline.llm.columns import block_udf, text_or_empty
from stemline.llm.decontamination import mark_contamination
from stemline.llm.html_extraction import extract_main_text
from stemline.llm.jaccard import SimilarityConfig, group_near_duplicates
from stemline.llm.language import fit_dictionaries, identify_language
from stemline.llm.quality import fit_quality_model, score_quality
from stemline.llm.repeats import deduplicate_substrings
from stemline.llm.toxicity import fit_toxicity_model, score_toxicity
from stemline.llm.urls import extract_alias_links, apply_url_rules
from stemline.runtime.parallel import ensure_min_partitions

TOKENIZER_FILE = "word_bpe_49k.json"
# Classification threshold: scores at or above this value are predicted as 1.
MIN_SCORE = 0.3
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the word-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.Tokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``; null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = extract_main_text(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of the token ids and decoded text."""
    tokenizer = load_tokenizer()
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    digest_udf = block_udf(_hash_token_ids, "sha256 string", bpe.DECODE_TOKENS)
    return bpe.encode(documents, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        digest_udf(F.col("token_ids")).sha256.alias("ids_sha256"),
        F.sha2(bpe.decode_tokens(F.col("token_ids"), tokenizer), 256).alias(
            "decoded_sha256"
        ),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing every occurrence of duplicate 400-byte substrings."""
    deduplicated = deduplicate_substrings(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        400,
        keep_first=False,
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with one of five folds held out, then score every document."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    held_out = is_in_fold(0, 5)
    model = fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality", held_out)
    )
    return score_quality(documents, model).select(*_prediction_columns(held_out))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )
    return groups.select("doc_id", "n_shingles", "component_id", "class_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return mark_contamination(
        documents, read_table(spark, data_dir, "benchmark"), 10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(array_max(matches.n_words), 0) AS longest_match",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its margin, after training on four of five folds."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    held_out = is_in_fold(0, 5)
    return identify_language(
        documents, fit_dictionaries(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        F.col("language").alias("lang_accepted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against URL_RULES, accounting for aliases declared by the pages."""
    pages = read_table(spark, data_dir, "pages")
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("verdict", "host", "path")
    )
    verdicts = apply_url_rules(pages, rules, extract_alias_links(pages))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_by")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one of four folds held out, then score every document."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    held_out = is_in_fold(2, 4)
    model = fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return score_toxicity(documents, model).select(
        *_prediction_columns(held_out), "toxic_spans"
    )


def _prediction_columns(held_out: Column) -> list[Column]:
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def _hash_token_ids(lists: pa.Array) -> tuple[list[str]]:
    """Return the SHA-256 of each token id list, serialised as little-endian uint32 values."""
    return (
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
    )
