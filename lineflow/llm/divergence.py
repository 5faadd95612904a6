"""Measure vocabulary divergence between the sources of a language and find distinctive terms.

A term's share (relative frequency) in a source depends only on its count there, so each source's
terms are stored as one bitmap per count, split into 64-bit words. The popcounts of the bitwise AND
of two sources' bitmaps form a contingency table of term counts, and each cell contributes its
number of terms times the per-term divergence. Terms absent from a source are never enumerated;
their cells are derived from the marginal totals. All calculations use integer arithmetic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs
from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    offsets_to_row_indices,
    to_binary_array,
)
from lineflow.llm.frames import broadcast_if_small, scratch_tables
from lineflow.operators.joins import lookup
from lineflow.session import materialize

# Shares are fixed-point integers at this scale. Their squares, and sums of those, fit in 64 bits.
FIXED_POINT_SCALE = 1_000_000_000

_GROUP_KEYS = ("lang", "source")
# Lowercases ASCII letters, maps other ASCII bytes to 0, and leaves non-ASCII bytes unchanged.
_TERM_BYTE_MAP = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalpha()
        for byte in range(256)
    ],
    np.uint8,
)


def compute_source_divergence(
    documents: DataFrame, min_documents: int = 3, top: int = 200
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its own terms by divergence.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary
    contains the terms found in at least ``min_documents`` of its documents. A term's share of a
    source or language uses add-one smoothing, and the divergence of shares p and q is
    (p - q)^2 / q, rounded down. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``, which orders by value descending and then by item:

    - part ``pair``: each other source of the language, with the divergence summed over all terms;
    - part ``term``: the ``top`` terms whose share exceeds the language's, with that divergence.

    A null text, language or source is treated as an empty string, and a source with no terms still
    gets ``pair`` rows. Texts are not truncated and rows are not deduplicated. No other columns are
    read. Empty input produces empty output.
    """
    texts = documents.selectExpr(
        *(f"nvl({name}, '') AS {name}" for name in (*_GROUP_KEYS, "text"))
    )
    with scratch_tables(documents.sparkSession, "divergence") as store:
        counts = store(compute_term_counts(texts))
        vocabulary = store(_build_vocabulary(counts, min_documents))
        vocab_counts = store(
            lookup(counts.drop("documents"), vocabulary, ["lang", "term"], "inner")
        )
        group_totals = store(
            _compute_group_totals(
                texts.select(*_GROUP_KEYS).distinct(), vocab_counts, vocabulary
            )
        )
        totals_lookup = broadcast_if_small(
            group_totals, F.octet_length(F.concat(*_GROUP_KEYS))
        )
        bitmaps = store(
            _add_shares(
                lookup(build_count_bitmaps(vocab_counts), totals_lookup, _GROUP_KEYS)
            )
        )
        pair_divergences = _compute_pair_divergences(
            bitmaps, group_totals, totals_lookup
        )
        term_divergences = _compute_term_divergences(
            _add_shares(lookup(vocab_counts, totals_lookup, _GROUP_KEYS))
        )
        top_terms = _rank_items(term_divergences, "term").filter(F.col("rank") <= top)
        return materialize(_rank_items(pair_divergences, "pair").unionByName(top_terms))


def compute_term_counts(texts: DataFrame) -> DataFrame:
    """Count occurrences (``count``) and ``documents`` per ``lang``, ``source`` and ``term``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_count_batch_terms, batches)

    schema = "lang string, source string, term string, count long, documents long"
    grouped = (
        texts.select(*_GROUP_KEYS, "text")
        .mapInArrow(count_partition, schema)
        .groupBy(*_GROUP_KEYS, "term")
    )
    return grouped.agg(
        *parse_exprs("sum(count) AS count", "sum(documents) AS documents")
    )


def build_count_bitmaps(counts: DataFrame) -> DataFrame:
    """Build a ``term_id`` bitmap per group and ``count``, as ``bits`` for each nonzero ``word``."""
    word_index = F.shiftright("term_id", 6).alias("word")
    bits = F.expr("bit_or(shiftleft(1L, int(term_id & 63))) AS bits")
    return counts.groupBy(*_GROUP_KEYS, "count", word_index).agg(bits)


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    padded_texts = pc.binary_join_element_wise(batch["text"].cast(pa.string()), " ", "")
    data, text_offsets = from_binary_array(padded_texts, np.uint8)
    data = _TERM_BYTE_MAP[data]
    boundaries = np.flatnonzero(np.diff(data > 0, prepend=False))
    terms = to_binary_array(
        data[data > 0], sizes_to_offsets(boundaries[1::2] - boundaries[::2])
    ).dictionary_encode()
    doc_indices = offsets_to_row_indices(np.searchsorted(boundaries[::2], text_offsets))
    doc_term_keys, counts = np.unique(
        doc_indices << 32 | terms.indices.to_numpy(), return_counts=True
    )

    # Identify each group by the index of its first row in the batch.
    group_keys = zip(*(batch[name].to_pylist() for name in _GROUP_KEYS))
    first_row_by_key = {}
    group_ids = np.array(
        [first_row_by_key.setdefault(key, row) for row, key in enumerate(group_keys)],
        np.int64,
    )
    group_term_keys = pa.array(
        group_ids[doc_term_keys >> 32] << 32 | doc_term_keys % 2**32
    ).dictionary_encode()
    key_indices, (group_rows, term_ids) = group_term_keys.indices.to_numpy(), np.divmod(
        group_term_keys.dictionary.to_numpy(), 2**32
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(group_rows) for name in _GROUP_KEYS},
            "term": terms.dictionary.cast(pa.string()).take(term_ids),
            "count": np.bincount(key_indices, counts).astype(np.int64),
            "documents": np.bincount(key_indices),
        }
    )


def _build_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Filter terms by document frequency and assign each a ``term_id``.

    Adjacent ids have similar frequencies, so each bitmap word spans few distinct counts.
    """
    return (
        counts.groupBy("lang", "term")
        .agg(*parse_exprs("sum(count) AS lang_count", "sum(documents) AS documents"))
        .filter(F.col("documents") >= min_documents)
        .sortWithinPartitions("lang", "lang_count", "term")
        .select(
            "lang",
            "term",
            "lang_count",
            F.monotonically_increasing_id().alias("term_id"),
        )
    )


def _compute_group_totals(
    groups: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each group's ``absent`` term count and its smoothed group and language totals."""
    group_stats = vocab_counts.groupBy(*_GROUP_KEYS).agg(
        *parse_exprs("count(*) AS present", "sum(count) AS uses")
    )
    lang_stats = vocabulary.groupBy("lang").agg(
        *parse_exprs("count(*) AS size", "sum(lang_count) AS every")
    )
    joined = lookup(
        lookup(groups, group_stats, _GROUP_KEYS), lang_stats, ["lang"]
    ).fillna(0)
    return joined.selectExpr(
        *_GROUP_KEYS,
        "size - present AS absent",
        "greatest(uses + size, 1) AS total",
        "every + size AS lang_total",
    )


def _add_shares(df: DataFrame) -> DataFrame:
    """Add the smoothed in-group shares of the count (``share``) and an absent term (``least``)."""
    share_exprs = {
        "share": _share_sql("count", "total"),
        "least": _share_sql("0L", "total"),
    }
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in share_exprs.items())
    )


def _compute_pair_divergences(
    bitmaps: DataFrame, group_totals: DataFrame, totals_lookup: DataFrame
) -> DataFrame:
    """Compute each pair's divergence assuming disjoint terms, then correct for shared terms."""

    def delta_from_absent_sql(share: str, other_alias: str) -> str:
        return f"({_divergence_sql(share, f'{other_alias}.share')} - {_divergence_sql(share, f'{other_alias}.least')})"

    overlap_condition = "a.lang = b.lang AND a.word = b.word AND a.bits & b.bits != 0"
    correction_sql = f"{delta_from_absent_sql('a.share', 'b')} - {delta_from_absent_sql('a.least', 'b')}"
    corrections = (
        bitmaps.alias("a")
        .join(
            bitmaps.hint("merge").alias("b"),
            F.expr(f"{overlap_condition} AND a.source != b.source"),
        )
        .selectExpr(
            "a.lang",
            "a.source",
            "b.source",
            f"bit_count(a.bits & b.bits) * ({correction_sql})",
        )
    )

    share_keys = [*_GROUP_KEYS, "share", "least"]
    present_counts = bitmaps.groupBy(*share_keys).agg(
        F.expr("sum(bit_count(bits)) AS terms")
    )
    absent_counts = _add_shares(group_totals.selectExpr("*", "0L AS count")).select(
        *share_keys, "absent"
    )
    other_sources = totals_lookup.selectExpr(
        *_GROUP_KEYS, f"{_share_sql('0L', 'total')} AS least"
    )
    forward_sql = (
        f"array(a.source, b.source), terms * {_divergence_sql('a.share', 'b.least')}"
    )
    reverse_sql = (
        f"array(b.source, a.source), terms * {delta_from_absent_sql('b.least', 'a')}"
    )
    marginals = (
        present_counts.union(absent_counts)
        .alias("a")
        .join(
            other_sources.alias("b"), F.expr("a.lang = b.lang AND a.source != b.source")
        )
        .selectExpr(
            "a.lang", f"stack(2, {forward_sql}, {reverse_sql}) AS (pair, value)"
        )
        .selectExpr("lang", "pair[0] AS source", "pair[1] AS item", "value")
    )
    return (
        marginals.union(corrections)
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _compute_term_divergences(term_shares: DataFrame) -> DataFrame:
    return (
        term_shares.withColumn("usual", F.expr(_share_sql("lang_count", "lang_total")))
        .filter("share > usual")
        .selectExpr(
            *_GROUP_KEYS,
            "term AS item",
            f"{_divergence_sql('share', 'usual')} AS value",
        )
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _share_sql(count: str, total: str) -> str:
    """Return SQL for a smoothed share. Decimals are slow, so use them only if a long overflows."""
    long_sql, decimal_sql = (
        f"({count} + 1) * {FIXED_POINT_SCALE}{suffix} DIV {total}"
        for suffix in ("L", "BD")
    )
    return f"(1 + IF({count} < {2**63 // FIXED_POINT_SCALE - 1}, {long_sql}, {decimal_sql}))"


def _divergence_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"
