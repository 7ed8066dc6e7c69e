"""Scaled MinHash (FracMinHash) text sketches, using only built-in Spark functions.

A sketch keeps every shingle hash within a fixed fraction of the hash range. Its size scales with
the text length, and all sketches sample the same shingles. Sketches can therefore be merged into
the sketch of their union, and can estimate the containment of a short text in a much longer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemline.llm.columns import text_or_empty, with_struct_fields

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8


def sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted, distinct word-shingle hashes in the lowest ``fraction`` of the hash range.

    Text is lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a single
    shingle. If no hash is below the threshold, the smallest is kept so that unrelated short texts
    do not appear similar. The sketch is empty only if the text is null or has no words.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ValueError("fraction must be in (0, 1] and shingle_words positive")

    def build_sketch(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(
                    *[F.get(words, start + offset) for offset in range(shingle_words)]
                ),
                1,
            ),
        )
        sampled_hashes = _sample_hashes(hashes, fraction)
        return F.when(F.size(words) > 0, sampled_hashes).otherwise(
            F.array().cast("array<long>")
        )

    return _evaluate_once(
        F.array_remove(F.split(F.lower(text), r"\s"), ""), build_sketch
    )


def fingerprint(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of query shingles present in the reference, given their sketches.

    An empty query has containment 1 if the reference is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def merge_sketches(*sketches: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return the sketch of the shingle union. Inputs must be sampled at ``fraction`` or higher."""
    return _sample_hashes(F.concat(*sketches), fraction)


def add_fingerprints(
    df: DataFrame,
    column: str = "text",
    prefix: str = "",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the :func:`sketch` and :func:`fingerprint` of a column, prefixing names with ``prefix``.

    Identical texts, including duplicate rows, get the same fingerprint. Null is treated as empty.
    """
    result_struct = _evaluate_once(
        sketch(text_or_empty(column), fraction, shingle_words),
        lambda hashes: F.struct(
            hashes.alias(f"{prefix}sketch"),
            fingerprint(hashes).alias(f"{prefix}fingerprint"),
        ),
    )
    return with_struct_fields(df, result_struct)


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    """Return sorted, distinct hashes below the ``fraction`` threshold, or the smallest if none are."""
    max_hash = F.lit(int(fraction * 2**63) - 1)

    def filter_by_threshold(all_hashes: Column) -> Column:
        return _evaluate_once(
            F.greatest(F.array_min(all_hashes), max_hash),
            lambda threshold: F.filter(all_hashes, lambda value: value <= threshold),
        )

    return F.sort_array(F.array_distinct(_evaluate_once(hashes, filter_by_threshold)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
