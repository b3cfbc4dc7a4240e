"""A quality classifier based on random-indexing word vectors (Kanerva et al. 2000).

Every word has a sparse random index vector, and its context vector is the sum of its neighbours' index vectors across
the corpus. Documents are represented by mean-pooling their word vectors. A two-layer network is trained on these
features and calibrated by temperature scaling on held-out labelled rows. Scores depend only on the text. Words are
hashed into a fixed number of slots, so model size and per-task memory do not grow with the corpus.

Null text is scored as an empty string, and long texts are not truncated. Labels that are null, not 0 or 1, or have no
matching document are ignored, and a text counts once per distinct label. With no labels, every score is 0.5.
Identical texts get identical scores, duplicate rows are preserved, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.llm.batches import (
    chunk_slices,
    to_binary_array,
    to_bytes_and_offsets,
    map_chunks,
    mix64,
    tokenize,
)
from riskloom.llm.text import document_key, text_or_empty

# Maximum number of labelled texts used to train the network. Word vectors are always fitted on the full corpus.
MAX_TRAINING_ROWS = 30_000

DIMENSIONS = 48
INDEX_NONZEROS = 4
HIDDEN_UNITS = 32
# Words are grouped by the character types (shapes) of their first and last bytes, then hashed within each group.
N_SHAPES, SLOTS_PER_SHAPE = 4, 1024
N_SLOTS = N_SHAPES * N_SHAPES * SLOTS_PER_SHAPE
N_FEATURES = 2 * DIMENSIONS + 4
# Number of slot blocks used to aggregate context vectors across tasks.
N_BLOCKS = 256


def _char_type(byte: int) -> int:
    """Classify a byte: 0 for lowercase or non-ASCII, 1 for uppercase, 2 for a digit, 3 otherwise."""
    char = chr(byte)
    return (
        0
        if byte > 127 or char.islower()
        else 1 if char.isupper() else 2 if char.isdigit() else 3
    )


CHAR_TYPES = np.array([_char_type(byte) for byte in range(256)])
# Runs of punctuation and symbols are tokenized as separate words.
BYTE_CLASSES = bytes(
    0 if byte <= 32 else 2 if _char_type(byte) == 3 else 1 for byte in range(256)
)


def _word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash slot and the word offsets that delimit each text."""
    data, offsets = to_bytes_and_offsets(texts)
    tokens = tokenize(data, offsets, BYTE_CLASSES)
    raw = np.frombuffer(data, np.uint8)
    shapes = (
        CHAR_TYPES[raw[tokens.starts]] * N_SHAPES + CHAR_TYPES[raw[tokens.ends - 1]]
    )
    return (tokens.hashes % SLOTS_PER_SHAPE).astype(
        np.int64
    ) * N_SHAPES**2 + shapes, tokens.bounds


def _index_vector_dimensions() -> np.ndarray:
    """Return the nonzero dimensions of each slot's index vector. Their values alternate between +1 and -1."""
    hashes = mix64(np.arange(N_SLOTS * DIMENSIONS, dtype=np.uint64)).reshape(
        N_SLOTS, DIMENSIONS
    )
    return np.argsort(hashes, axis=1)[:, :INDEX_NONZEROS].T.copy()


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial context vectors. Integer sums make the aggregation order-independent."""
    nonzero_dims = _index_vector_dimensions()
    sums = np.zeros(N_SLOTS * DIMENSIONS, np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            slots, bounds = _word_slots(batch["text"][chunk])
            has_left = np.ones(len(slots) + 1, bool)
            has_left[bounds] = False
            right = np.flatnonzero(has_left)
            for word, neighbour in (
                (slots[right], slots[right - 1]),
                (slots[right - 1], slots[right]),
            ):
                for i, dims in enumerate(nonzero_dims):
                    np.add.at(sums, word * DIMENSIONS + dims[neighbour], (-1) ** i)
    if sums.any():
        blocks = to_binary_array(
            sums, np.arange(N_BLOCKS + 1) * (len(sums) // N_BLOCKS)
        )
        yield pa.record_batch({"block": np.arange(N_BLOCKS), "sums": blocks})


def _merge_block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for block, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block] = totals.get(block, 0) + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    if totals:
        yield pa.record_batch(
            {
                "block": list(totals),
                "sums": [sums.tobytes() for sums in totals.values()],
            }
        )


def fit_word_vectors(documents: DataFrame) -> np.ndarray:
    """Return each slot's corpus-wide context vector concatenated with its index vector, each L2-normalised."""
    schema = "block long, sums binary"
    partial_sums = documents.select(text_or_empty("text").alias("text")).mapInArrow(
        _sum_context_vectors, schema
    )
    context_vectors = np.zeros((N_BLOCKS, N_SLOTS * DIMENSIONS // N_BLOCKS))
    for block, sums in (
        partial_sums.repartition("block")
        .mapInArrow(_merge_block_sums, schema)
        .collect()
    ):
        context_vectors[block] = np.frombuffer(sums, np.int64)
    index_vectors = np.zeros((N_SLOTS, DIMENSIONS))
    for i, dims in enumerate(_index_vector_dimensions()):
        index_vectors[np.arange(N_SLOTS), dims] = (-1) ** i
    parts = (context_vectors.reshape(N_SLOTS, DIMENSIONS), index_vectors)
    return np.hstack(
        [part / np.linalg.norm(part, axis=1, keepdims=True).clip(1) for part in parts],
        dtype=np.float32,
    )


def _pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, its context and index norms, and log total and distinct word counts."""
    slots, bounds = _word_slots(texts)
    means = np.zeros((len(texts), 2 * DIMENSIONS))
    word_counts = np.zeros((len(texts), 2))
    for row, (start, stop) in enumerate(pairwise(bounds)):
        unique_slots, counts = np.unique(slots[start:stop], return_counts=True)
        means[row] = np.einsum(
            "w,wd->d", counts.astype(np.float32), vectors[unique_slots]
        ) / max(1, stop - start)
        word_counts[row] = stop - start, len(unique_slots)
    return np.hstack(
        [
            means,
            np.linalg.norm(means.reshape(-1, 2, DIMENSIONS), axis=2),
            np.log1p(word_counts),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Use einsum instead of matmul so floating-point rounding does not depend on a row's position in the batch.
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        hidden = (
            np.einsum(
                "nf,fh->nh", (features - self.centre) / self.scale, hidden_weights
            )
            + hidden_bias
        )
        return (np.maximum(hidden, 0) * output_weights).sum(axis=1) + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the gradient of the mean log loss with respect to each weight array."""
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    error = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return (
        inputs.T @ hidden_error,
        hidden_error.sum(axis=0),
        hidden.T @ error,
        error.sum(keepdims=True),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature minimising log loss. Platt's target smoothing prevents collapse to 0 on separable data."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    candidates = np.geomspace(0.2, 20, 201)
    losses = [
        np.mean(np.logaddexp(0, logits / temp) - targets * logits / temp)
        for temp in candidates
    ]
    return float(candidates[np.argmin(losses)])


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    steps: int = 2000,
    lr: float = 0.01,
    weight_decay: float = 0.003,
) -> Network:
    """Train the network with Adam, holding out every tenth row for temperature calibration."""
    rng = np.random.default_rng(0)
    hidden_weights = rng.normal(0, N_FEATURES**-0.5, (N_FEATURES, HIDDEN_UNITS))
    weights = (
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights)

    held_out = np.arange(len(labels)) % 10 == 9
    network = Network(
        features[~held_out].mean(axis=0),
        features[~held_out].std(axis=0) + 1e-3,
        weights,
    )
    inputs = (features[~held_out] - network.centre) / network.scale
    targets = labels[~held_out]
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        batch = rng.integers(len(targets), size=128)
        step_size = lr * (1 - step / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for weight, grad, (m, v) in zip(
            weights, _gradients(weights, inputs[batch], targets[batch]), moments
        ):
            grad = grad + weight_decay * weight
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    if not held_out.any():
        return network
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[held_out]), labels[held_out]
        ),
    )


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability that the text has quality label 1."""

        def score_chunk(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.network.probabilities(_pool_features(texts, self.vectors))
            )

        return map_chunks(text_or_empty(text), lambda: score_chunk, "double")


def _training_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct labelled texts by hash. Sampling shuffles only the keys, not the text."""
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled_keys = (
        documents.select("doc_id", document_key())
        .join(valid_labels, "doc_id")
        .groupBy("key.text_hash", "quality")
        .agg(F.min("key").alias("key"))
        .orderBy("text_hash", "quality")
        .limit(max_rows)
    )
    return documents.select(document_key(), "text").join(broadcast(sampled_keys), "key")


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit word vectors on all documents, then train on up to `max_rows` texts with `labels(doc_id, quality)`."""
    vectors = fit_word_vectors(documents)

    def pool_chunk(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            _pool_features(texts, vectors).astype(np.float32).ravel(),
            np.arange(len(texts) + 1) * N_FEATURES,
        )

    pooled = map_chunks(text_or_empty("text"), lambda: pool_chunk, "binary")
    sample = _training_sample(documents, labels, max_rows).select(
        "text_hash", "quality", pooled.alias("features")
    )
    rows = sorted(sample.distinct().collect())
    features = np.frombuffer(
        b"".join(row.features for row in rows), np.float32
    ).reshape(-1, N_FEATURES)
    return QualityModel(
        vectors,
        fit_network(
            features.astype(float), np.array([row.quality for row in rows], float)
        ),
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    return documents.filter(model.score("text") >= min_score)
