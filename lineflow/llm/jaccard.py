"""Near-duplicate detection using an exact Jaccard self-join on word n-grams.

Uses the filters of Xiao, Wang, Lin and Yu (2008). With all n-grams ordered by ascending frequency,
two similar sets must share an n-gram in their prefixes, so only the prefixes are joined. Length,
positional and suffix filters prune most candidate pairs before their overlap is computed. Texts
generated from the same template share prefixes without being similar; a bitmap filter (Sandes,
Teodoro and Melo, 2020) prunes those pairs inside the join.
"""

from bisect import bisect_left
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.llm.arrays import (
    sizes_to_offsets,
    mix,
    offsets_to_row_indices,
    find_run_starts,
    sum_rows,
    to_list_array,
)
from lineflow.llm.counting import FrequencyLookup, map_with_frequencies
from lineflow.llm.frames import (
    Materializer,
    broadcast_if_small,
    document_key,
    alias_columns,
    scratch_tables,
    join_lookup,
)
from lineflow.llm.grouping import PairPrefilter, cluster_similar_nodes, join_pair_items
from lineflow.llm.words import Words
from lineflow.operators.joins import lookup
from lineflow.session import materialize

_SUFFIX_FILTER_DEPTH = 2
_BITMAP_WORDS = 8


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to every row.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lower-cased; a shorter text is a single shingle. Two documents are connected if their shingle
    sets have a Jaccard similarity of at least ``min_similarity``. ``component_id`` is the smallest
    ``doc_id`` in the row's connected component, and ``component_size`` is its row count.

    A null or wordless text has no shingles and matches nothing. Texts are never truncated.
    Duplicate rows get the same result. Rows with a null ``doc_id`` are matched normally, but
    ``component_id`` is null only if the component has no other id. Existing columns with the
    output names are replaced, and empty input gives empty output.
    """
    groups = _compute_document_groups(documents, shingle_words, min_similarity)
    output_columns = ("n_shingles", "component_id", "component_size")
    return join_lookup(
        documents,
        broadcast_if_small(groups.select(*document_key(), *output_columns)),
        document_key(),
        lambda match: F.struct(
            *alias_columns({name: match[name] for name in output_columns})
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    The schema is unchanged. Duplicate rows are reduced to one, and each distinct wordless document
    is kept.
    """
    key = document_key()
    representatives = _compute_document_groups(
        documents, shingle_words, min_similarity
    ).filter("is_first")
    retained = documents.select(F.struct("*").alias("row"), *alias_columns(key)).join(
        broadcast_if_small(representatives.select(*key, "repeats")), [*key]
    )
    deduplicated = retained.filter("repeats > 1").dropDuplicates([*key])
    return retained.filter("repeats = 1").unionByName(deduplicated).select("row.*")


def _compute_document_groups(
    documents: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return one row per document key, with its shingle count and component metadata."""
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and a similarity above 0 and up to 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    key = document_key()
    with scratch_tables(documents.sparkSession, "jaccard") as store:
        sets = _build_ordered_sets(documents, shingle_words, threshold, store)
        candidates = sets.filter("size(tokens) > 0").select("node", "size", "tokens")
        components = cluster_similar_nodes(
            _explode_prefixes(candidates, threshold),
            lambda left, right: _passes_length_and_position_filters(
                left, right, threshold
            ),
            lambda pairs: _verified(
                join_pair_items(pairs, candidates, store), threshold
            ),
            store,
            PairPrefilter(
                candidates,
                _token_bitmap(),
                lambda left, right: _passes_bitmap_filter(left, right, threshold),
            ),
        )
        text_components = sets.drop("tokens").join(
            broadcast_if_small(components), "node", "left"
        )
        rows = documents.groupBy(
            *alias_columns(key), "doc_id", _text_digest().alias("digest")
        ).count()
        rows = store(
            lookup(rows, text_components, ["digest"]).select(
                *key,
                "doc_id",
                F.col("count").alias("repeats"),
                F.coalesce("size", F.lit(0)).alias("n_shingles"),
                F.when(F.col("size") > 0, F.array(F.coalesce("component", "node")))
                .otherwise(F.array(*key))
                .alias("group"),
            )
        )
        group_stats = rows.groupBy("group").agg(
            F.min(F.struct(*key)).alias("first"),
            F.min("doc_id").alias("component_id"),
            F.sum("repeats").alias("component_size"),
        )
        rows = lookup(rows, group_stats, ["group"], "inner")
        is_first = F.struct(*key) == F.col("first")
        return materialize(
            rows.withColumn("is_first", is_first).drop("doc_id", "group", "first")
        )


def _text_digest() -> Column:
    return F.array(F.xxhash64(F.lit(1), "text"), F.xxhash64(F.lit(2), "text"))


def _compute_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with row offsets."""
    words = Words(pc.ascii_lower(texts))
    shingles, offsets = words.ngrams(shingle_words)
    word_counts = np.diff(words.bounds)
    is_short = (word_counts > 0) & (word_counts < shingle_words)
    short_hashes = word_counts[is_short].astype(np.uint64)
    for position in range(shingle_words - 1):
        word_indices = words.bounds[:-1][is_short] + np.minimum(
            position, word_counts[is_short] - 1
        )
        short_hashes = mix(short_hashes, words.hashes[word_indices])
    shingles = np.insert(shingles, offsets[:-1][is_short], short_hashes)
    offsets = offsets + sizes_to_offsets(is_short)
    _sort_rows(shingles, offsets)
    distinct_indices = find_run_starts(shingles, offsets_to_row_indices(offsets))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _build_ordered_sets(
    documents: DataFrame, shingle_words: int, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return each distinct text's set ``size`` and the ``tokens`` it shares, rarest first.

    A token packs a shingle's log frequency into the high bits and its hash into the low bits, so
    numeric order is the global order. Shingles unique to one text sort before all tokens and only
    need to be counted. A set with too many unique shingles to reach the threshold gets no tokens.
    """

    def build_sorted_tokens(
        batch: pa.Table, get_frequencies: FrequencyLookup
    ) -> pa.Table:
        shingles, offsets = _compute_shingle_sets(batch["text"], shingle_words)
        frequencies = get_frequencies(shingles)
        sizes = np.diff(offsets)
        shared_counts = sum_rows(frequencies > 1, offsets)
        is_candidate = (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        keep_mask = (frequencies > 1) & np.repeat(is_candidate, sizes)
        frequency_buckets = np.ceil(3 * np.log2(frequencies[keep_mask])).astype(
            np.int64
        )
        tokens = (frequency_buckets << 56) | (shingles[keep_mask] >> 8).astype(np.int64)
        offsets = sizes_to_offsets(shared_counts * is_candidate)
        _sort_rows(tokens, offsets)
        digests = batch["digest"].cast(pa.list_(pa.int64()))
        return pa.table(
            {"digest": digests, "size": sizes, "tokens": to_list_array(tokens, offsets)}
        )

    with map_with_frequencies(
        documents.filter("text IS NOT NULL").select(
            _text_digest().alias("digest"), "text"
        ),
        lambda batch: _compute_shingle_sets(batch["text"], shingle_words)[0],
        build_sorted_tokens,
        "digest array<long>, size long, tokens array<long>",
    ) as sets:
        return store(sets.withColumn("node", F.monotonically_increasing_id()))


def _explode_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix token; ``left`` counts the tokens from that position onward."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    return sets.selectExpr(
        "node",
        "size",
        "size(tokens) AS shared",
        f"posexplode(slice(tokens, 1, int(size(tokens) - {min_overlap} + 1))) AS (place, block)",
    ).selectExpr(
        "block",
        "node",
        "size",
        "shared - place AS left",
        "(shared - place) / size AS priority",
    )


def _passes_length_and_position_filters(
    left: Column, right: Column, threshold: Fraction
) -> Column:
    """Apply the length and positional filters. Similar sets pass at their first common token."""
    numerator, denominator = threshold.as_integer_ratio()
    sizes = left["size"], right["size"]
    passes_length = F.least(*sizes) * denominator >= F.greatest(*sizes) * numerator
    max_overlap = F.least(left["left"], right["left"]).cast("long")
    return passes_length & (
        max_overlap * (numerator + denominator) >= (sizes[0] + sizes[1]) * numerator
    )


def _token_bitmap() -> Column:
    """Build a struct of the set's token count and an XOR bitmap where each token flips one bit."""
    token_mask = (
        f"IF(token DIV 64 % {_BITMAP_WORDS} = word, shiftleft(1L, int(token & 63)), 0L)"
    )
    bitmap_word = f"aggregate(tokens, 0L, (bits, token) -> bits ^ {token_mask})"
    bitmap = f"transform(sequence(0, {_BITMAP_WORDS - 1}), word -> {bitmap_word})"
    return F.expr(f"struct(bigint(size(tokens)) AS tokens, {bitmap} AS bits)")


def _passes_bitmap_filter(left: Column, right: Column, threshold: Fraction) -> Column:
    """Apply the bitmap filter. Each differing bit implies a token found in only one of the sets."""
    numerator, denominator = threshold.as_integer_ratio()
    left_summary = left["summary"]
    right_summary = right["summary"]
    xor_words = (
        left_summary.bits[i].bitwiseXOR(right_summary.bits[i])
        for i in range(_BITMAP_WORDS)
    )
    twice_max_overlap = (
        left_summary.tokens + right_summary.tokens - sum(map(F.bit_count, xor_words))
    )
    return twice_max_overlap * (numerator + denominator) >= (
        left["size"] + right["size"]
    ) * (2 * numerator)


def _verified(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()

    @F.arrow_udf("boolean")
    def meets_threshold(
        left_tokens: pa.Array, right_tokens: pa.Array, total_sizes: pa.Array
    ) -> pa.Array:
        min_overlaps = -(
            -total_sizes.to_numpy() * numerator // (numerator + denominator)
        )
        results = [
            _has_min_overlap(
                left.values.to_numpy(), right.values.to_numpy(), min_overlap
            )
            for left, right, min_overlap in zip(
                left_tokens, right_tokens, min_overlaps.tolist()
            )
        ]
        return pa.array(results, pa.bool_())

    is_similar = meets_threshold(
        "left.tokens", "right.tokens", F.expr("left.size + right.size")
    )
    return pairs.filter(is_similar).select("node", "other")


def _has_min_overlap(left: np.ndarray, right: np.ndarray, min_overlap: int) -> bool:
    """Check whether two sorted sets share at least ``min_overlap`` tokens.

    The suffix filter rejects most failing pairs before the exact overlap is counted.
    """
    if (
        _difference_lower_bound(left, right, _SUFFIX_FILTER_DEPTH)
        > len(left) + len(right) - 2 * min_overlap
    ):
        return False
    probed_tokens = right.take(np.searchsorted(right, left), mode="clip")
    return np.count_nonzero(probed_tokens == left) >= min_overlap


def _difference_lower_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return a lower bound on the symmetric difference size of two sorted sets (suffix filter).

    When both sets are split at the same pivot token, matches can only occur on the same side of
    the pivot, and on each side the sets differ by at least their difference in length.
    """
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    middle = len(left) // 2
    split = bisect_left(right, left[middle])
    has_pivot = int(split < len(right) and right[split] == left[middle])
    diff_before = _difference_lower_bound(left[:middle], right[:split], depth - 1)
    diff_after = _difference_lower_bound(
        left[middle + 1 :], right[split + has_pivot :], depth - 1
    )
    return diff_before + diff_after + 1 - has_pivot
