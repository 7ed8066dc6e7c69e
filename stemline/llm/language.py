"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample text. A document compresses
best with the dictionary of its own language. The dictionaries are small and of fixed size, so they
are shipped to the tasks that scan the documents and no shuffle is needed.
"""

from __future__ import annotations

from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.llm.blocks import TextBatch
from stemline.llm.columns import block_udf, valid_utf8_text, with_struct_fields
from stemline.operators.ordering import top_n_per_group

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 128
EXCERPT_CHARS = 512
MAX_LANGUAGES = 500
# Lower levels miss too many of the short matches that distinguish languages.
COMPRESSION_LEVEL = 6
# Texts are compressed in chunks so that the end carries as much weight as the start.
CHUNK_BYTES = 4096

_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    b if b >= 0x80 or bytes([b]).isalpha() else _SPACE for b in range(256)
)


def fit_dictionaries(
    documents: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from at most ``examples_per_language`` mid-text excerpts.

    Excerpts are sampled by row hash and deduplicated. Rows with a null language or no letters are
    ignored. Raises ValueError if there are more than MAX_LANGUAGES languages.
    """
    start_expr = f"greatest(length(text) - {EXCERPT_CHARS}, 0) div 2 + 1"
    excerpts = (
        documents.select(
            "doc_id", F.col("lang").cast("string"), valid_utf8_text().alias("text")
        )
        .filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .selectExpr(
            "doc_id",
            "lang",
            f"substring(text, {start_expr}, {EXCERPT_CHARS}) AS excerpt",
        )
    )
    counts = dict(excerpts.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return {}

    # Prefilter to a few times the sample size so even the most common language is a small group.
    lang_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    sample_key = F.pmod(F.xxhash64("doc_id", "excerpt"), lang_count)
    sampled = excerpts.withColumn("lot", sample_key).filter(
        F.col("lot") < 4 * examples_per_language
    )
    distinct = sampled.groupBy("lang", "excerpt").agg(F.min("lot").alias("lot"))
    rows = top_n_per_group(
        distinct, ["lang"], ["lot", "excerpt"], examples_per_language
    ).collect()
    return {
        lang: _normalize_texts(
            pa.array([" ".join(row.excerpt for row in lang_rows)])
        ).data
        for lang, lang_rows in groupby(sorted(rows), key=lambda row: row.lang)
    }


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Compress each full ``text`` with every dictionary and add these columns:

    * ``best_lang``: the language with the smallest compressed size, with ties broken by name;
    * ``margin``: the relative reduction in compressed size compared with the second-best language;
    * ``score``: the confidence in ``best_lang``, from 0 to 1;
    * ``language``: ``best_lang``, or "und" if the margin is below ``min_margin``.

    Null texts and texts without letters get "und" in both language columns with margin and score 0,
    as do all texts if there are no dictionaries. Rows, even duplicates, are scored independently.
    """
    classifier = block_udf(
        partial(_classify_block, dict(sorted(dictionaries.items())), min_margin),
        "best_lang string, margin double, score double, language string",
    )
    return with_struct_fields(documents, classifier(valid_utf8_text()))


def _normalize_texts(texts: pa.Array) -> TextBatch:
    """Lowercase texts and replace runs of ASCII non-letters with a single space.

    Case, digits and punctuation reflect a text's genre more than its language.
    """
    lowercased = TextBatch.of(pc.utf8_lower(texts))
    data = lowercased.classify(_LETTERS_ONLY_TABLE)
    # Keep a space only if it follows a letter in the same text.
    after_letter = np.append(False, data != _SPACE)
    after_letter[lowercased.offsets] = False
    keep_indices = np.flatnonzero((data != _SPACE) | after_letter[:-1])
    return TextBatch(
        data[keep_indices].tobytes(), np.searchsorted(keep_indices, lowercased.offsets)
    )


def _compressed_sizes(dictionary: bytes, texts: TextBatch) -> list[int]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=COMPRESSION_LEVEL)
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict
    ).compress
    data = memoryview(texts.data)
    return [
        sum(
            len(compress(data[chunk_start : min(chunk_start + CHUNK_BYTES, end)]))
            for chunk_start in range(start, end, CHUNK_BYTES)
        )
        for start, end in pairwise(texts.offsets.tolist())
    ]


def _classify_block(
    dictionaries: dict[str, bytes], min_margin: float, texts: pa.Array
) -> tuple:
    langs = np.array([*dictionaries, UNDETERMINED], object)
    best_idx = np.full(len(texts), len(dictionaries))
    margins = np.zeros(len(texts))
    scores = np.zeros(len(texts))
    valid_rows = np.flatnonzero(
        pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    )
    if dictionaries and len(valid_rows):
        normalized = _normalize_texts(texts.take(valid_rows))
        sizes = np.array(
            [
                _compressed_sizes(dictionary, normalized)
                for dictionary in dictionaries.values()
            ],
            float,
        )
        sorted_sizes = np.sort(
            np.vstack([sizes, np.full(len(valid_rows), np.inf)]), axis=0
        )
        best_idx[valid_rows] = sizes.argmin(axis=0)
        margins[valid_rows] = 1 - sorted_sizes[0] / sorted_sizes[1]
        # The compressor is a coarse model, so a byte saved is one bit of evidence, not eight.
        scores[valid_rows] = 1 / np.exp2(sorted_sizes[0] - sizes).sum(axis=0)
    return (
        langs[best_idx],
        margins,
        scores,
        langs[np.where(margins >= min_margin, best_idx, -1)],
    )
