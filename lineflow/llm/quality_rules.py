"""Rule-based document filtering using text statistics and a likelihood ratio.

The ratio follows Xie et al. (2023). Word unigrams and bigrams are hashed into buckets. One
multinomial over the buckets is fitted to trusted documents and another to the raw corpus. A
document's score is the mean log ratio of trusted to raw probability over its n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.llm.arrays import from_binary_array, iter_slices, sum_rows
from lineflow.llm.frames import expand_struct
from lineflow.llm.words import Words

# Characters typical of leftover markup and spam.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter.

    Text that is equally likely in the raw and trusted corpora scores about 0. The default
    ``min_log_ratio`` allows for noise below that: it rejects documents whose n-grams are on average
    about a seventh less likely in the trusted corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.15


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 16, smoothing: float = 4.0
) -> np.ndarray:
    """Fit the per-bucket log ratio of trusted to raw probability on every ``text`` of both inputs.

    Both multinomials are smoothed with the same weight of a uniform prior, equal to ``smoothing``
    trusted n-grams per bucket, so sparse buckets score near 0. If either input has no words, all
    log ratios are 0.
    """
    trusted_counts = _count_ngrams(trusted, buckets)
    raw_counts = _count_ngrams(raw, buckets)
    if not raw_counts.any():
        return np.zeros(buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def apply_quality_rules(
    documents: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics for each full ``text``, and the flags ``base_failed`` and ``kept``.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``log_ratio``: the mean of ``log_ratios`` over unigrams and bigrams.

    ``base_failed`` flags too few words or too many repeated words. ``kept`` also requires the
    minimum log ratio; values exactly at a threshold pass. All metrics are 0 for null or blank text.
    Rows are evaluated independently, so duplicates get the same result and empty input produces
    empty output. Other columns may be null, and existing output columns are overwritten.
    """

    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_metrics(chunk, log_ratios) for chunk in iter_slices(texts)]
        )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on the flags.
    return expand_struct(
        documents, compute_metrics.asNondeterministic()("text")
    ).withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= thresholds.min_log_ratio),
        }
    )


def _hash_ngrams(words: Words, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for width in (1, 2):
        hashes, offsets = words.ngrams(width)
        yield ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64), offsets


def _count_ngrams(documents: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for texts in (chunk for batch in batches for chunk in iter_slices(batch[0])):
            for bucket_ids, _ in _hash_ngrams(Words(texts), buckets):
                counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def _compute_text_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    texts = texts.fill_null("")
    words = Words(texts)
    n_words = np.diff(words.bounds)
    # Whitespace is ASCII, so its byte count equals its code point count.
    word_bytes = sum_rows(words.ends - words.starts, words.bounds)
    n_whitespace = np.diff(from_binary_array(texts, np.uint8)[1]) - word_bytes
    ngrams = _hash_ngrams(words, len(log_ratios))
    log_ratio_sum = sum(
        sum_rows(log_ratios[bucket_ids], offsets) for bucket_ids, offsets in ngrams
    )
    byte_texts = texts.cast(pa.large_binary()).to_pylist()
    columns = {
        "n_words": n_words,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": np.fromiter(
            (len(t) - len(t.translate(None, SYMBOLS)) for t in byte_texts), np.int64
        ),
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, byte_texts), np.int64),
        "n_repeat_words": sum_rows(words.repeated(3), words.bounds),
        "log_ratio": log_ratio_sum / np.maximum(2 * n_words - 1, 1),
    }
    return pa.record_batch(columns).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))
