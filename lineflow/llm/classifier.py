"""A k-nearest-neighbour (kNN) classifier for document quality.

Each text is represented as a bag of hashed words and word shapes, which latent semantic analysis
(LSA; Deerwester et al., 1990) reduces to a low-dimensional unit vector. The vectors of a bounded
training set are broadcast, and neighbours are found by exact search using matrix multiplication.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.arrays import from_binary_array, iter_slices, to_binary_array
from lineflow.llm.words import Words
from lineflow.session import materialize

# Byte classes for word-shape features. Class 0 is the rest, such as lowercase and non-ASCII bytes.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]-",
    b"#$%&*+/<=>@\\^_`{|}~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id * (byte in chars)
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        )
        for byte in range(256)
    ]
)
_NUM_WORD_BUCKETS = 512
_NUM_FEATURES = _NUM_WORD_BUCKETS + _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES * 2 * 2
_MAX_PRODUCTS_PER_BATCH = 1 << 19


class KnnModel(NamedTuple):
    """IDF term weights, LSA axes, and the unit vectors and labels of the training examples."""

    term_weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_knn_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 48,
) -> KnnModel:
    """Fit a model on the ``text`` of the documents listed in ``labels`` (``doc_id``, ``label``).

    At most ``max_examples`` documents are sampled by id hash. This bounds both the model size and
    the data collected to the driver, at 3 kB per example. Labels range from 0 to 1. Null ids and
    labels are ignored. For duplicate ids, labels are averaged and the minimum text is used.
    """
    sampled_labels = materialize(
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    @F.arrow_udf("binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        features = np.vstack([_vectorize_texts(chunk) for chunk in iter_slices(texts)])
        return to_binary_array(
            features.ravel(), np.arange(len(features) + 1) * _NUM_FEATURES
        )

    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(F.col("doc_id").alias("id"), "label", vectorize("text").alias("bag"))
        .toArrow()
        .sort_by("id")
    )
    features = (
        from_binary_array(examples["bag"], np.float32)[0]
        .reshape(-1, _NUM_FEATURES)
        .copy()
    )
    train_labels = examples["label"].to_numpy().copy()
    # Arrow would otherwise hold the memory of the collected examples for the rest of the job.
    del examples
    pa.default_memory_pool().release_unused()

    doc_freqs = np.count_nonzero(features, axis=0)
    idf = (1 + np.log((1 + len(features)) / (1 + doc_freqs))).astype(np.float32)
    features = _l2_normalize(features * idf)
    axes = np.linalg.eigh((features.T @ features).astype(np.float64)).eigenvectors[
        :, -dimensions:
    ]
    axes = axes.astype(np.float32)
    return KnnModel(idf, axes, _l2_normalize(features @ axes), train_labels)


def score_with_knn(
    documents: DataFrame, model: KnnModel, neighbours: int = 15, threshold: float = 0.3
) -> DataFrame:
    """Add a kNN ``score`` for each ``text``, and ``predicted`` (1 if ``score >= threshold``).

    The score is the mean label of the nearest examples, weighted by cosine similarity. Ties for
    the k-th neighbour are all included. A text with no similar examples, such as a null text or
    one without words, gets the mean training label, or 0.5 if the model has no examples.

    Each row is scored independently, using only its full text, so other columns may be null.
    Existing columns with the output names are replaced. Empty input produces empty output.
    """
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = KnnModel(*broadcast_model.value)
        for texts in batches:
            tfidf_chunks = (
                _vectorize_texts(chunk) * local_model.term_weights
                for chunk in iter_slices(texts)
            )
            vectors = _l2_normalize(
                np.vstack([tfidf @ local_model.axes for tfidf in tfidf_chunks])
            )
            num_blocks = (
                len(vectors) * len(local_model.labels) // _MAX_PRODUCTS_PER_BATCH + 1
            )
            scores = [
                _compute_knn_scores(block, local_model, neighbours)
                for block in np.array_split(vectors, num_blocks)
            ]
            yield pa.array(np.concatenate(scores))

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on `predicted`.
    scored = documents.withColumn("score", score.asNondeterministic()("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _vectorize_texts(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the term counts, with one row per text.

    Each word contributes to its hash bucket and to its shape feature. The shape encodes the classes
    of its first and last bytes, whether it is short, and whether it is part of a repeated trigram.
    """
    words = Words(texts)
    first_class, last_class = (
        _BYTE_TO_CLASS[words.data[offsets]]
        for offsets in (words.starts, words.ends - 1)
    )
    shapes = (
        (first_class * _NUM_BYTE_CLASSES + last_class) * 2
        + (words.ends - words.starts < 5)
    ) * 2 + words.repeated(3)
    buckets = (words.hashes % _NUM_WORD_BUCKETS).view(np.int64)
    flat_indices = words.owners * _NUM_FEATURES + np.stack(
        [buckets, _NUM_WORD_BUCKETS + shapes]
    )
    counts = np.bincount(flat_indices.ravel(), minlength=len(texts) * _NUM_FEATURES)
    return np.sqrt(counts, dtype=np.float32).reshape(-1, _NUM_FEATURES)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _compute_knn_scores(
    vectors: np.ndarray, model: KnnModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.vectors.T
    kth = max(len(model.labels) - neighbours, 0)
    min_similarity = np.maximum(
        np.partition(similarities, kth, axis=1)[:, kth, None], 1e-6
    )
    row_indices, neighbour_indices = np.divmod(
        np.flatnonzero(similarities >= min_similarity), len(model.labels)
    )
    weights = similarities[row_indices, neighbour_indices].astype(np.float64)
    weight_sums = np.bincount(row_indices, weights, len(vectors))
    weighted_label_sums = np.bincount(
        row_indices, weights * model.labels[neighbour_indices], len(vectors)
    )
    return np.divide(
        weighted_label_sums,
        weight_sums,
        np.full(len(vectors), model.labels.mean()),
        where=weight_sums > 0,
    )
