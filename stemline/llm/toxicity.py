"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or non-toxic. Its features (``cues``) are the lower-cased word and
its prefixes, so inflected forms share weights. Training requires token-level labels. When only
document-level labels are available, :func:`infer_spans` derives token labels from them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.llm.blocks import (
    TextBatch,
    WordBatch,
    hash_values,
    split_batches,
    sizes_to_offsets,
    offsets_to_range_ids,
    range_sums,
    concat_ranges,
    run_start_mask,
    build_struct_lists,
)
from stemline.llm.columns import block_udf, valid_utf8_text, with_struct_fields
from stemline.llm.crf import forward_backward
from stemline.llm.training import (
    sample_labelled_documents,
    log_loss,
    minimise,
    sigmoid,
    smooth_labels,
)

MAX_EXAMPLES = 20_000
MAX_SEGMENTS = 20_000
MAX_FEATURES = 100_000
SEGMENT_WORDS = 16
PREFIX_BYTES = range(3, 9)
WEIGHT_DECAY = 0.3
CALIBRATION_DECAY = 0.03

# Expected fraction of a predictive feature's occurrences that are in toxic documents.
FEATURE_PRECISION = 0.9
# Minimum log-likelihood ratio for a feature: absolute, and relative to its document's maximum.
MIN_EVIDENCE = 8.0
MIN_EVIDENCE_SHARE = 0.15

_NO_FEATURE = 0
_WORD_BYTES = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
# UTF-8 sequence length by lead byte for Latin-1 signs, general punctuation and symbols, and emoji.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3, 0xF0: 4}
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_TAGGED_SPANS_TYPE = "array<struct<start: long, end: long, probability: double>>"


@dataclass(frozen=True)
class FeatureTable:
    """Lookup table from sorted feature ids (``cues``) to values. Unknown features map to 0."""

    cues: np.ndarray
    values: np.ndarray

    def places(self, features: np.ndarray) -> np.ndarray:
        """Return each feature's index in the table, or the table length if it is missing."""
        indices = np.searchsorted(self.cues, features)
        found = np.append(self.cues, _NO_FEATURE)[indices] == features
        return np.where(found, indices, len(self.cues))

    def look_up(self, features: np.ndarray) -> np.ndarray:
        return np.append(self.values, 0.0)[self.places(features)]


@dataclass(frozen=True)
class SpanTagger:
    weights: FeatureTable
    bias: float
    coupling: float

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return the marginal probability that each word is toxic."""
        emissions = (
            self.weights.look_up(_extract_features(words)).sum(axis=1) + self.bias
        )
        return forward_backward(
            emissions[words.codes], self.coupling, words.offsets
        ).inside


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that score a document's marginals."""

    tagger: SpanTagger
    calibration: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    annotated: DataFrame | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_segments: int = MAX_SEGMENTS,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents that have a row in ``labels`` (doc_id, label).

    The tagger is trained on ``annotated`` (text, spans) if given, otherwise on inferred spans. See
    :func:`sample_labelled_documents` for label edge cases. With no labels, every text scores 0.
    """
    sample = sample_labelled_documents(documents, labels, max_examples)
    tagger = fit_tagger(
        infer_spans(sample) if annotated is None else annotated, max_segments
    )
    features_udf = block_udf(
        partial(_compute_document_features, tagger), "summary array<double>"
    )
    table = (
        with_struct_fields(sample, features_udf(F.col("text")))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    if not pc.sum(table["label"]).as_py():
        return ToxicityModel(tagger, np.array([0, 0, 0, -np.inf]))
    features = (
        table["summary"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    targets = smooth_labels(table["label"].to_numpy())

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_gradients = log_loss(features @ weights, targets)
        decay = CALIBRATION_DECAY * weights
        return loss + float(decay @ weights) / 2, logit_gradients @ features + decay

    return ToxicityModel(tagger, minimise(objective, np.zeros(features.shape[1])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``toxic_spans``.

    A span is a run of words with marginal probability above 0.5, given as half-open code point
    offsets and its maximum marginal. Null texts and texts without words score 0 and have no spans.
    Each row is scored independently, including duplicates.
    """
    score_udf = block_udf(
        partial(_score_block, model), f"score double, toxic_spans {_TAGGED_SPANS_TYPE}"
    )
    return with_struct_fields(documents, score_udf(valid_utf8_text()))


def infer_spans(labelled: DataFrame) -> DataFrame:
    """Add weakly supervised toxic ``spans`` to documents (text, label) with a label of 1.

    A word is marked if it has a feature concentrated in toxic documents, unless the same document
    has a much stronger one. This avoids marking ordinary words in a heavily duplicated toxic text.
    """
    toxic_rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    precision = max(FEATURE_PRECISION, (1 + toxic_rate) / 2)
    evidence = FeatureTable(np.zeros(0, np.int64), np.zeros(0))
    if 0 < toxic_rate < 1:
        gains = np.log([(1 - precision) / (1 - toxic_rate), precision / toxic_rate])
        table = (
            labelled.select(valid_utf8_text().alias("text"), "label")
            .distinct()
            .mapInArrow(partial(_sum_feature_gains, gains), "cue long, evidence double")
            .groupBy("cue")
            .agg(F.round(F.sum("evidence"), 6).alias("evidence"))
            .filter(F.col("evidence") >= MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), "cue")
            .limit(MAX_FEATURES)
            .toArrow()
            .sort_by("cue")
        )
        evidence = FeatureTable(table["cue"].to_numpy(), table["evidence"].to_numpy())
    infer_spans_udf = block_udf(
        partial(_infer_block_spans, evidence), f"spans {_SPANS_TYPE}"
    )
    return with_struct_fields(
        labelled, infer_spans_udf(F.when(F.col("label") == 1, valid_utf8_text()))
    )


def fit_tagger(annotated: DataFrame, max_segments: int = MAX_SEGMENTS) -> SpanTagger:
    """Train the CRF on each ``text`` and its toxic ``spans`` (half-open code point offsets).

    Texts are split into segments of SEGMENT_WORDS words. Up to ``max_segments`` distinct segments
    with a toxic word, and up to as many without, are sampled by hash. Null spans count as empty.
    """
    segments = (
        annotated.select(
            valid_utf8_text().alias("text"), F.col("spans").cast(_SPANS_TYPE)
        )
        .mapInArrow(_split_into_segments, "segment string, tags long")
        .distinct()
    )
    table = pa.concat_tables(
        segments.filter(predicate)
        .orderBy(F.xxhash64("segment"), "tags")
        .limit(max_segments)
        .toArrow()
        for predicate in ("tags != 0", "tags = 0")
    )
    return _maximise_likelihood(table)


def _maximise_likelihood(table: pa.Table) -> SpanTagger:
    words = _split_words(TextBatch.of(table["segment"].combine_chunks()))
    rows = offsets_to_range_ids(words.offsets)
    position_in_row = np.arange(len(rows)) - words.offsets[rows]
    is_toxic = (table["tags"].to_numpy()[rows] >> position_in_row & 1).astype(bool)
    if not is_toxic.any():
        return SpanTagger(
            FeatureTable(np.zeros(0, np.int64), np.zeros(0)), -np.inf, 0.0
        )
    n_adjacent = np.sum(is_toxic[1:] & is_toxic[:-1] & (position_in_row[1:] > 0))

    # Learn weights only for features that occur in toxic words.
    word_features = _extract_features(words)
    toxic_features = np.setdiff1d(word_features[words.codes[is_toxic]], [_NO_FEATURE])
    table_indices = FeatureTable(toxic_features, np.zeros(len(toxic_features))).places(
        word_features
    )
    word_indices, columns = np.nonzero(table_indices < len(toxic_features))
    feature_indices = table_indices[word_indices, columns]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        emissions = (
            np.bincount(word_indices, weights[feature_indices], len(word_features))
            + bias
        )[words.codes]
        posterior = forward_backward(emissions, coupling, words.offsets)
        loss = (
            posterior.log_partition - emissions[is_toxic].sum() - coupling * n_adjacent
        )
        residuals = np.bincount(
            words.codes, posterior.inside - is_toxic, len(word_features)
        )
        gradient = np.append(
            np.bincount(feature_indices, residuals[word_indices], len(toxic_features)),
            [residuals.sum(), posterior.both_inside.sum() - n_adjacent],
        )
        decay = WEIGHT_DECAY * params
        return float(loss + decay @ params / 2), gradient + decay

    initial_params = np.append(
        np.zeros(len(toxic_features)), [math.log(is_toxic.mean()), 0]
    )
    params = minimise(objective, initial_params, max_steps=40)
    return SpanTagger(
        FeatureTable(toxic_features, params[:-2]), float(params[-2]), float(params[-1])
    )


def _split_words(texts: TextBatch) -> WordBatch:
    in_word = texts.classify(_WORD_BYTES).copy()
    data = np.frombuffer(texts.data, np.uint8)
    for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = 0
    return texts.words(in_word)


def _extract_features(words: WordBatch) -> np.ndarray:
    """Return one feature row per distinct word: its hash and its prefixes encoded as integers."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.large_string())).cast(
        pa.large_binary()
    )
    vocabulary = TextBatch.of(lowercased)
    leading_bytes = np.ndarray(
        len(vocabulary.data), "<u8", vocabulary.data + bytes(8), strides=(1,)
    )
    leading_bytes, sizes = leading_bytes[vocabulary.offsets[:-1]], np.diff(
        vocabulary.offsets
    )
    prefixes = [
        (leading_bytes & np.uint64(256**n - 1)) * (sizes >= n) for n in PREFIX_BYTES
    ]
    return np.stack([hash_values(lowercased), *prefixes], axis=1).view(np.int64)


def _sum_feature_gains(
    gains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum ``gains[label]`` per feature, once for each distinct word with it in each document."""
    for block in split_batches(batches, "text"):
        words = _split_words(TextBatch.of(block["text"]))
        doc_word_keys = np.sort(offsets_to_range_ids(words.offsets) << 32 | words.codes)
        doc_word_keys = doc_word_keys[run_start_mask(doc_word_keys)]
        labels = block["label"].to_numpy()[doc_word_keys >> 32]
        word_gains = np.bincount(
            doc_word_keys & 0xFFFFFFFF, gains[labels], len(words.vocabulary)
        )
        features, feature_indices = np.unique(
            _extract_features(words), return_inverse=True
        )
        evidence = np.zeros(len(features))
        np.add.at(evidence, feature_indices, word_gains[:, None])
        is_valid = features != _NO_FEATURE
        yield pa.RecordBatch.from_pydict(
            {"cue": features[is_valid], "evidence": evidence[is_valid]}
        )


def _row_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(np.append(values, 0), offsets[:-1]) * (
        np.diff(offsets) > 0
    )


def _build_spans(
    texts: TextBatch, words: WordBatch, mask: np.ndarray, **word_values: np.ndarray
) -> pa.ListArray:
    """Merge runs of selected words into spans per text, with the max of each of ``word_values``."""
    word_indices = np.flatnonzero(mask)
    rows = np.searchsorted(words.offsets, word_indices, side="right") - 1
    is_run_start = run_start_mask(word_indices - np.arange(len(word_indices)), rows)
    text_starts = texts.code_points_before(texts.offsets)[rows[is_run_start]]
    run_offsets = np.append(np.flatnonzero(is_run_start), len(word_indices))
    return build_struct_lists(
        rows[is_run_start],
        len(texts),
        start=texts.code_points_before(words.starts[word_indices[is_run_start]])
        - text_starts,
        end=texts.code_points_before(
            words.ends[word_indices[np.roll(is_run_start, -1)]]
        )
        - text_starts,
        **{
            name: _row_maxima(values[word_indices], run_offsets)
            for name, values in word_values.items()
        },
    )


def _infer_block_spans(evidence: FeatureTable, values: pa.Array) -> tuple[pa.Array]:
    texts = TextBatch.of(values)
    words = _split_words(texts)
    word_evidence = evidence.look_up(_extract_features(words)).max(axis=1)[words.codes]
    thresholds = (
        MIN_EVIDENCE_SHARE
        * _row_maxima(word_evidence, words.offsets)[offsets_to_range_ids(words.offsets)]
    )
    return (_build_spans(texts, words, word_evidence > thresholds),)


def _split_into_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each segment's text and ``tags`` bitmask; bit i is set if word i overlaps a span."""
    for block in split_batches(batches, "text"):
        texts = TextBatch.of(block["text"])
        words = _split_words(texts)
        bounds = texts.code_points_before(texts.offsets)
        rows = offsets_to_range_ids(
            sizes_to_offsets(block["spans"].value_lengths().fill_null(0).to_numpy())
        )
        starts, ends = (
            np.clip(
                bounds[rows] + offsets.fill_null(0).to_numpy(),
                bounds[rows],
                bounds[rows + 1],
            )
            for offsets in block["spans"].flatten().flatten()
        )
        start_words = np.searchsorted(
            texts.code_points_before(words.ends), starts, side="right"
        )
        end_words = np.searchsorted(texts.code_points_before(words.starts), ends)
        is_toxic = np.zeros(len(words.codes), np.int64)
        is_toxic[concat_ranges(start_words, np.maximum(end_words - start_words, 0))] = 1

        positions = (
            np.arange(len(is_toxic))
            - words.offsets[offsets_to_range_ids(words.offsets)]
        ) % SEGMENT_WORDS
        is_segment_start = positions == 0
        byte_ranges = zip(
            words.starts[is_segment_start].tolist(),
            words.ends[np.roll(is_segment_start, -1)].tolist(),
        )
        yield pa.RecordBatch.from_pydict(
            {
                "segment": pa.array(
                    [texts.data[start:end] for start, end in byte_ranges], pa.string()
                ),
                "tags": np.add.reduceat(
                    is_toxic << positions, np.flatnonzero(is_segment_start)
                ),
            }
        )


def _pool_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pool word marginals into per-text features: maximum, total, density and an intercept term.

    Marginals are squared so that thousands of low-probability words do not add up to a high score.
    """
    mass = range_sums(marginals**2, offsets)
    density = 100 * mass / (np.diff(offsets) + 100)
    columns = [
        _row_maxima(marginals, offsets),
        np.log1p(mass),
        np.tanh(density),
        np.ones(len(mass)),
    ]
    # Round away floating-point noise that depends on the text's position in the block.
    return np.stack(columns, axis=1).round(9)


def _compute_document_features(
    tagger: SpanTagger, values: pa.Array
) -> tuple[list[np.ndarray]]:
    words = _split_words(TextBatch.of(values))
    return (list(_pool_marginals(tagger.marginals(words), words.offsets)),)


def _score_block(model: ToxicityModel, values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    texts = TextBatch.of(values)
    words = _split_words(texts)
    marginals = model.tagger.marginals(words)
    scores = sigmoid(
        (_pool_marginals(marginals, words.offsets) * model.calibration).sum(axis=1)
    )
    spans = _build_spans(texts, words, marginals > 0.5, probability=marginals.round(9))
    return scores * (np.diff(words.offsets) > 0), spans
