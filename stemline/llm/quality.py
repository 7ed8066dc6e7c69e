"""Text quality classifier based on random-indexing word vectors.

Every word has a fixed, sparse, random *index vector*. Its *word vector* is the sum of the index
vectors of its neighbours over the whole corpus, so words used in similar contexts get similar
vectors. A document's vectors are pooled, and a two-layer network maps the result to a probability.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.llm.blocks import TextBatch, split_batches
from stemline.llm.columns import (
    block_udf,
    limit_arrow_batch_size,
    valid_utf8_text,
    with_struct_fields,
)
from stemline.llm.training import (
    sample_labelled_documents,
    log_loss,
    minimise,
    sigmoid,
    smooth_labels,
)

# Words are hashed into a fixed-size table, which bounds the data shuffled and shipped to tasks.
NUM_HASH_SLOTS = 1 << 15
EMBEDDING_DIM = 64
INDEX_VECTOR_NON_ZEROS = 4
# Maximum distance between compared words; punctuation may separate a word from its repetition.
MAX_LAG = 2
HIDDEN_UNITS = 24
WEIGHT_DECAY = 0.3
# Pseudo-count of average words added when pooling, which shrinks very short texts to the mean.
PRIOR_WORDS = 10
MAX_EXAMPLES = 20_000

_NUM_STRIPES = 128
_TASKS_PER_SUM = 256
_POOLING_CHUNK_WORDS = 1 << 14
# Alphanumeric runs and runs of punctuation or symbols are both tokenized as words.
_BYTE_CLASS_TABLE = bytes(
    (
        0
        if bytes([byte]).isspace()
        else 1 if byte >= 0x80 or bytes([byte]).isalnum() else 2
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Network:
    """A network with one ReLU hidden layer and one output. Each layer's last row is its bias."""

    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def activations(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden[:-1] + self.hidden[-1], 0)

    def logits(self, activations: np.ndarray) -> np.ndarray:
        return (activations @ self.output[:-1] + self.output[-1]) / self.temperature


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit word vectors on all ``documents`` and train the network on ``labels`` (doc_id, label).

    Training uses at most ``max_examples`` labelled documents; see :func:`sample_labelled_documents`
    for label edge cases. With no labelled documents, the model scores every text 0.5.
    """
    vectors = fit_word_vectors(documents)
    pooling_udf = block_udf(
        partial(_pool_feature_lists, vectors), "features array<float>"
    )
    sample = with_struct_fields(
        sample_labelled_documents(documents, labels, max_examples),
        pooling_udf(F.col("text")),
    )
    table = (
        sample.drop("text")
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    features = table["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, EMBEDDING_DIM + 1 + MAX_LAG)
    return QualityModel(vectors, _fit_calibrated(features, table["label"].to_numpy()))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability that the full ``text`` has label 1.

    Null texts and texts without words are scored as the corpus average. The score depends only on
    the text, so duplicate rows get the same score.
    """
    scorer = block_udf(partial(_score_block, model), "score double")
    return with_struct_fields(documents, scorer(valid_utf8_text()))


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Fit one corpus-centred, length-normalized vector per hash slot; unused slots are zero."""
    limit_arrow_batch_size(documents.sparkSession)
    schema = "batch int, stripe int, sums binary"
    sums = documents.select(valid_utf8_text().alias("text")).mapInArrow(
        _sum_context_vectors, schema
    )
    # Two-stage aggregation bounds each task's input, regardless of how many tasks scan the corpus.
    for batch_key in (
        F.floor(F.spark_partition_id() / _TASKS_PER_SUM).cast("int"),
        F.lit(0),
    ):
        sums = sums.withColumn("batch", batch_key).repartition("batch", "stripe")
        sums = sums.mapInArrow(_sum_stripes, schema)
    table = np.zeros((NUM_HASH_SLOTS, EMBEDDING_DIM + 1), np.float32)
    for row in sums.collect():
        table.reshape(_NUM_STRIPES, -1)[row.stripe] = np.frombuffer(row.sums, np.int64)

    contexts, counts = table[:, :-1], table[:, -1:]
    frequencies = counts / max(counts.sum(), 1)
    vectors = contexts - frequencies * contexts.sum(axis=0)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors -= (frequencies * vectors).sum(axis=0)
    vectors /= np.sqrt((frequencies * vectors**2).sum(axis=0) + 1e-6)
    vectors /= np.sqrt((vectors**2).mean(axis=1, keepdims=True) + 1e-9)
    return vectors * (counts > 0)


def _hash_words_to_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    batch = TextBatch.of(texts)
    words = batch.words(batch.classify(_BYTE_CLASS_TABLE))
    return (words.hashes() & (NUM_HASH_SLOTS - 1)).astype(np.int64), words.offsets


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the index vectors of each slot's left and right neighbours, and append its count."""
    rng = np.random.RandomState(0)
    nonzero_dims = rng.randint(
        EMBEDDING_DIM, size=(2, INDEX_VECTOR_NON_ZEROS, NUM_HASH_SLOTS)
    ).astype(np.uint8)
    table = np.zeros(NUM_HASH_SLOTS * (EMBEDDING_DIM + 1), np.int64)
    for block in split_batches(batches, "text"):
        slots, offsets = _hash_words_to_slots(block["text"])
        table[EMBEDDING_DIM :: EMBEDDING_DIM + 1] += np.bincount(
            slots, minlength=NUM_HASH_SLOTS
        )
        has_previous = np.ones(len(slots) + 1, bool)
        has_previous[offsets] = False
        left = slots[has_previous[1:]]
        right = slots[has_previous[:-1]]
        for side, words, neighbours in ((0, left, right), (1, right, left)):
            row_offsets = words * (EMBEDDING_DIM + 1)
            for i, dims in enumerate(nonzero_dims[side]):
                np.add.at(table, row_offsets + dims[neighbours], 1 if i % 2 else -1)
    stripes = {
        (0, n): sums
        for n, sums in enumerate(table.reshape(_NUM_STRIPES, -1))
        if sums.any()
    }
    yield _stripes_to_batch(stripes)


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for batch_id, stripe, sums in zip(*batch.columns):
            totals[batch_id.as_py(), stripe.as_py()] += np.frombuffer(
                sums.as_buffer(), np.int64
            )
    yield _stripes_to_batch(totals)


def _stripes_to_batch(stripes: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {
            "batch": pa.array([batch_id for batch_id, _ in stripes], pa.int32()),
            "stripe": pa.array([stripe for _, stripe in stripes], pa.int32()),
            "sums": pa.array(
                [sums.tobytes() for sums in stripes.values()], pa.binary()
            ),
        }
    )


def _pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute each text's mean word vector, its norm, and the mean similarity of nearby words.

    These features capture the text's vocabulary, how homogeneous it is, and local repetition.
    """
    slots, offsets = _hash_words_to_slots(texts)
    sums = np.zeros((len(texts), EMBEDDING_DIM))
    similarities = np.zeros((len(texts), MAX_LAG))
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for chunk_start in range(start, end, _POOLING_CHUNK_WORDS):
            chunk = vectors.take(
                slots[
                    chunk_start : min(chunk_start + _POOLING_CHUNK_WORDS + MAX_LAG, end)
                ],
                axis=0,
            )
            sums[row] += np.einsum("ij->j", chunk[:_POOLING_CHUNK_WORDS])
            for lag in range(1, MAX_LAG + 1):
                shifted = chunk[lag : lag + _POOLING_CHUNK_WORDS]
                similarities[row, lag - 1] += np.einsum(
                    "ij,ij", chunk[: len(shifted)], shifted
                )
    pooled = np.column_stack(
        [sums, np.linalg.norm(sums, axis=1), similarities / EMBEDDING_DIM**0.5]
    )
    return pooled / (np.diff(offsets)[:, None] + PRIOR_WORDS)


def _pool_feature_lists(
    vectors: np.ndarray, texts: pa.Array
) -> tuple[list[np.ndarray]]:
    return (list(_pool_features(vectors, texts).astype(np.float32)),)


def _score_block(model: QualityModel, texts: pa.Array) -> tuple[np.ndarray]:
    activations = model.network.activations(_pool_features(model.word_vectors, texts))
    # Round off floating-point noise, which depends on a row's position in the matrix product.
    return (sigmoid(model.network.logits(activations).round(9)),)


def _fit_calibrated(features: np.ndarray, labels: np.ndarray) -> Network:
    """Calibrate the temperature on a holdout of every fifth example, then refit on all examples."""
    holdout = np.arange(len(labels)) % 5 == 4
    network = _fit_network(features[~holdout], labels[~holdout])
    logits = network.logits(network.activations(features[holdout]))
    targets = smooth_labels(labels[holdout])

    def calibration_loss(log_temperature: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(-log_temperature)
        loss, logit_grads = log_loss(scaled_logits, targets)
        penalty = float(log_temperature @ log_temperature)
        return loss + penalty, 2 * log_temperature - logit_grads @ scaled_logits

    temperature = float(np.exp(minimise(calibration_loss, np.zeros(1))[0]))
    return replace(_fit_network(features, labels), temperature=temperature)


def _fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    shape = (features.shape[1] + 1, HIDDEN_UNITS)

    def unpack_weights(weights: np.ndarray) -> Network:
        hidden, output = np.split(weights.astype(np.float32), [shape[0] * shape[1]])
        return Network(hidden.reshape(shape), output)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        network = unpack_weights(weights)
        activations = network.activations(features)
        loss, logit_grads = log_loss(
            network.logits(activations).astype(np.float64), labels
        )
        logit_grads = logit_grads.astype(np.float32)
        hidden_grads = np.outer(logit_grads, network.output[:-1]) * (activations > 0)
        gradient = [
            (features.T @ hidden_grads).ravel(),
            hidden_grads.sum(axis=0),
            logit_grads @ activations,
            [logit_grads.sum()],
        ]
        decay = WEIGHT_DECAY * weights
        return loss + float(decay @ weights) / 2, np.concatenate(gradient) + decay

    init_weights = np.random.RandomState(0).normal(
        0, 0.1, shape[0] * shape[1] + HIDDEN_UNITS + 1
    )
    return unpack_weights(
        minimise(objective, init_weights) if len(labels) else 0 * init_weights
    )
