"""Removal of long repeated passages with a sparse suffix array.

Following Lee et al. (2022), a run of words is removed if it has occurred before. A full suffix
array would be many times the size of the corpus, so only suffixes at minimisers are kept (Grabowski
and Raniszewski, 2015). The *anchor* of a window of ``min_words`` words is the shorter n-gram within
it that has the lowest hash. Identical windows select the same anchor, so no duplicate is missed::

    ... left context | anchor | right context ...
             [------ window ------]

Suffixes with a recurring anchor are sorted, and adjacent ones are compared to find the longest
common prefix (LCP) of their left and right contexts. A window is a duplicate if both matches extend
to its ends. Words are compared by 32-bit hashes, and anchors by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lineflow.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    mix,
    offsets_to_row_indices,
    find_run_starts,
    to_binary_array,
)
from lineflow.llm.counting import FrequencyLookup, map_with_frequencies
from lineflow.llm.frames import (
    broadcast_if_small,
    document_key,
    alias_columns,
    temp_column_name,
    expand_struct,
    join_lookup,
)
from lineflow.llm.words import Words, widen_windows
from lineflow.session import materialize

# To limit skew, an anchor with more suffixes than this is salted into sqrt(n) groups. Windows still
# open after the first pass are reshuffled individually by content hash. Above roughly this count,
# the copies of a text send fewer windows to the second pass than suffixes to the first.
SALTED_SUFFIXES = 256

_SUFFIXES_AT_ONCE = 20_000

# ``open`` is a bitmask: bit n is set if the window starting n words before the anchor is not yet
# known to be a duplicate. If it is null, the row is a duplicate span of ``words`` at ``position``.
_NUMERIC_COLUMNS = (
    "bucket",
    "salt",
    "doc_rank",
    "doc_tag",
    "position",
    "open",
    "words",
)
_SUFFIX_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()) | {"left": "binary", "right": "binary"}
)
_SUFFIX_SCHEMA = from_arrow_schema(_SUFFIX_ARROW_SCHEMA)
_REMOVAL_RESULT_SCHEMA = "text string, n_removed_words long, removed_spans array<struct<start: long, end: long>>"


def drop_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` or more words that also starts earlier in the corpus.

    Returns every row with the deduplicated ``text``, ``n_removed_words``, and ``removed_spans`` as
    code point offsets into the original text (zero-based, end-exclusive). Whitespace following a
    span is removed with it. Words are split on ASCII whitespace and compared exactly. Earlier means
    a smaller ``doc_id``, or an earlier position in the same text.

    Null, empty and short texts are unchanged, and long texts are processed in full. A null
    ``doc_id`` sorts last. Rows with the same id and text count as one document and get the same
    result. Existing output columns are overwritten, and empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words")
    key = document_key()
    reach = min(31, 2 * min_words // 3)

    def extract_anchors(block: pa.Table) -> np.ndarray:
        ngram_hashes, _, minimisers = _compute_minimisers(
            Words(block["text"]), min_words, reach
        )
        return ngram_hashes[minimisers[find_run_starts(minimisers)]]

    def extract_suffixes(block: pa.Table, get_frequency: FrequencyLookup) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in ("doc_rank", "doc_tag")])
        batches = _find_recurring_suffixes(block, get_frequency, min_words, reach)
        open_suffixes, spans = zip(
            *(_find_duplicate_windows(batch, min_words, reach) for batch in batches)
        )
        return _concat_suffixes_and_spans(
            *open_suffixes,
            _bucket_by_document(_merge_arrow_spans(pa.concat_tables(spans))),
        )

    def shuffle_and_compare(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("bucket", "salt").sortWithinPartitions(
            "bucket", "right"
        )
        return sorted_df.mapInArrow(
            lambda batches: _compare(batches, min_words, reach), _SUFFIX_SCHEMA
        )

    texts = documents.where("text IS NOT NULL").select(*alias_columns(key), "text")
    with map_with_frequencies(
        texts, extract_anchors, extract_suffixes, _SUFFIX_SCHEMA
    ) as suffixes:
        spans = (
            shuffle_and_compare(shuffle_and_compare(suffixes))
            .selectExpr(*key, "position AS start", "position + words AS end")
            .groupBy(*key)
            .agg(
                F.sort_array(F.collect_list("start")).alias("starts"),
                F.sort_array(F.collect_list("end")).alias("ends"),
            )
        )
        spans = broadcast_if_small(
            materialize(_merge_span_lists(spans)), 32 + 16 * F.size("starts")
        )

    # Mark the UDF nondeterministic so a downstream filter does not rerun it in a second worker.
    removal_udf = F.arrow_udf(
        _remove_spans, _REMOVAL_RESULT_SCHEMA
    ).asNondeterministic()
    result_col = temp_column_name()

    def apply_removal(match: Column) -> Column:
        # Only send texts with spans to remove to the Python worker.
        text = F.when(match.isNotNull(), F.col("text"))
        return F.struct(removal_udf(text, match.starts, match.ends).alias(result_col))

    result = F.col(result_col).withField(
        "text", F.coalesce(F.col(result_col).text, F.col("text"))
    )
    return expand_struct(
        join_lookup(documents, spans, key, apply_removal), result
    ).drop(result_col)


def _compute_minimisers(
    words: Words, width: int, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word, and the start and minimiser position of each window."""
    ngram_hashes = widen_windows(words.hashes, 1, width - reach)
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost n-gram.
    sort_keys = (mix(ngram_hashes, ngram_hashes >> 32) >> 32 << 32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    starts = words.window_starts(width)
    minimisers = widen_windows(sort_keys, 1, reach + 1, np.minimum)[starts] & 0xFFFFFFFF
    return ngram_hashes, starts, minimisers.astype(np.int64)


def _find_recurring_suffixes(
    block: pa.Table, get_frequency: FrequencyLookup, width: int, reach: int
) -> Iterator[pa.Table]:
    """Yield batches of suffixes with a recurring anchor, with the context their windows cover."""
    words = Words(block["text"])
    ngram_hashes, starts, minimisers = _compute_minimisers(words, width, reach)
    run_starts = find_run_starts(minimisers)
    open_masks = np.bitwise_or.reduceat(1 << (minimisers - starts), run_starts)
    counts = get_frequency(ngram_hashes[minimisers[run_starts]])
    minimisers, open_masks, counts = (
        values[counts > 1] for values in (minimisers[run_starts], open_masks, counts)
    )
    n_salts = np.ceil(np.sqrt(counts)).astype(np.int64)

    word_hashes = words.hashes.astype(np.uint32)
    context_offsets = np.arange(reach)
    ranks, tags = _columns_to_numpy(block, "doc_rank", "doc_tag")
    for chunk in np.array_split(
        np.arange(len(minimisers)), len(minimisers) // _SUFFIXES_AT_ONCE + 1
    ):
        anchor_idx = minimisers[chunk]
        doc_idx = words.owners[minimisers[chunk]]
        positions = anchor_idx - words.bounds[doc_idx]
        salts = mix(tags[doc_idx], positions).view(np.int64) % n_salts[chunk]
        yield pa.table(
            {
                "bucket": ngram_hashes[anchor_idx].view(np.int64),
                "salt": pa.array(salts, mask=counts[chunk] <= SALTED_SUFFIXES),
                "doc_rank": ranks[doc_idx],
                "doc_tag": tags[doc_idx],
                "position": positions,
                "open": open_masks[chunk],
                "left": _matrix_to_binary(
                    word_hashes.take(
                        anchor_idx[:, None] - 1 - context_offsets, mode="clip"
                    )
                ),
                "right": _matrix_to_binary(
                    word_hashes.take(
                        anchor_idx[:, None] + width - reach + context_offsets,
                        mode="clip",
                    )
                ),
            }
        )


def _compare(
    batches: Iterator[pa.RecordBatch], width: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from sorted rows, and rebucket the open windows of salted groups."""
    carryover = _SUFFIX_ARROW_SCHEMA.empty_table()
    for table in map(pa.table, batches):
        is_suffix = pc.is_valid(table["open"])
        open_suffixes, spans = _find_duplicate_windows(
            _concat_suffixes_and_spans(carryover, table.filter(is_suffix)), width, reach
        )
        in_last_bucket = pc.equal(open_suffixes["bucket"], table["bucket"][-1])
        carryover = open_suffixes.filter(in_last_bucket)
        completed = open_suffixes.filter(pc.invert(in_last_bucket))
        existing_spans = table.filter(pc.invert(is_suffix))
        yield from _concat_suffixes_and_spans(
            existing_spans, _bucket_by_document(spans)
        ).to_batches()
        yield from _rebucket_open_windows(completed, reach)
    yield from _rebucket_open_windows(carryover, reach)


def _rebucket_open_windows(suffixes: pa.Table, reach: int) -> Iterator[pa.RecordBatch]:
    """Yield an unsalted row per open window of the salted ``suffixes``, bucketed by content hash.

    At the end of a boilerplate passage, one anchor has as many distinct windows as the passage has
    copies. Only identical windows need to be in the same partition.
    """
    salted = suffixes.filter(pc.is_valid(suffixes["salt"]))
    context_offsets = np.arange(reach)
    chunk_size = _SUFFIXES_AT_ONCE // (reach + 1)
    for chunk in (
        salted.slice(start, chunk_size) for start in range(0, len(salted), chunk_size)
    ):
        anchors, open_masks = _columns_to_numpy(chunk, "bucket", "open")
        row_idx, left_len = np.nonzero(open_masks[:, None] >> np.arange(reach + 1) & 1)
        left, right = _decode_contexts(chunk, reach)
        left = left[row_idx] * (context_offsets < left_len[:, None])
        right = right[row_idx] * (context_offsets < reach - left_len[:, None])
        context_hashes = mix(np.hstack([left, right]), np.arange(2 * reach)).sum(axis=1)
        columns = {
            **{
                name: chunk[name].take(row_idx)
                for name in ("doc_rank", "doc_tag", "position")
            },
            "bucket": mix(anchors[row_idx], context_hashes).view(np.int64),
            "open": 1 << left_len,
            "left": _matrix_to_binary(left),
            "right": _matrix_to_binary(right),
        }
        yield from _concat_suffixes_and_spans(pa.table(columns)).to_batches()


def _bucket_by_document(spans: pa.Table) -> pa.Table:
    return spans.append_column("bucket", spans["doc_tag"])


def _concat_suffixes_and_spans(*parts: pa.Table) -> pa.Table:
    """Concatenate suffix and span tables, filling missing columns with nulls."""
    table = pa.concat_tables(
        [_SUFFIX_ARROW_SCHEMA.empty_table(), *parts], promote_options="permissive"
    )
    return table.cast(_SUFFIX_ARROW_SCHEMA).combine_chunks()


def _find_duplicate_windows(
    suffixes: pa.Table, width: int, reach: int
) -> tuple[pa.Table, pa.Table]:
    """Find the open windows that duplicate an earlier window in ``suffixes``.

    Returns the suffixes that still have open windows, and one span per suffix with duplicates.
    The first occurrence of a window stays open, so this can run both before and after the shuffle.
    """
    names = ("bucket", "doc_rank", "doc_tag", "position", "open")
    buckets, ranks, tags, positions, open_masks = _columns_to_numpy(suffixes, *names)
    left, right = _decode_contexts(suffixes, reach)
    left_sort_pos, left_lcp = _compute_adjacent_lcp(buckets, left)
    right_sort_pos, right_lcp = _compute_adjacent_lcp(buckets, right)
    corpus_order = np.lexsort((positions, tags, ranks))
    duplicate_masks = np.zeros(len(buckets), np.int64)
    for left_len in range(reach + 1):
        candidates = corpus_order[open_masks[corpus_order] >> left_len & 1 == 1]
        left_groups = np.cumsum(left_lcp < left_len)[left_sort_pos[candidates]]
        right_groups = np.cumsum(right_lcp < reach - left_len)[
            right_sort_pos[candidates]
        ]
        first_occurrences = np.unique(
            left_groups << 32 | right_groups, return_index=True
        )[1]
        duplicate_masks[np.delete(candidates, first_occurrences)] |= 1 << left_len

    # All windows of a suffix overlap at its anchor, so the duplicates form one contiguous span.
    min_left_len, max_left_len = _bit_range(duplicate_masks)
    span_columns = {
        "position": positions - max_left_len,
        "words": max_left_len - min_left_len + np.int64(width),
    }
    spans = pa.table({"doc_rank": ranks, "doc_tag": tags, **span_columns}).filter(
        duplicate_masks != 0
    )

    open_masks = open_masks & ~duplicate_masks
    min_left_len, max_left_len = _bit_range(open_masks)
    left = _matrix_to_binary(left * (np.arange(reach) < max_left_len[:, None]))
    right = _matrix_to_binary(
        right * (np.arange(reach) < reach - min_left_len[:, None])
    )
    columns = [
        buckets,
        ranks,
        tags,
        positions,
        open_masks,
        left,
        right,
        suffixes["salt"],
    ]
    return (
        pa.table(columns, names=[*names, "left", "right", "salt"]).filter(
            open_masks != 0
        ),
        spans,
    )


def _compute_adjacent_lcp(
    buckets: np.ndarray, context: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by bucket and context, and return each row's sorted position and the LCP array: the
    number of leading words shared with the previous sorted row, negative at bucket boundaries.
    """
    sort_keys = np.hstack(
        [np.ascontiguousarray(buckets).view(np.uint32).reshape(-1, 2), context]
    )
    order = np.argsort(sort_keys.view(f"V{4 * sort_keys.shape[1]}").ravel())
    sort_keys = sort_keys[order]
    mismatches = np.ones((len(sort_keys), sort_keys.shape[1] + 1), bool)
    mismatches[1:, :-1] = sort_keys[1:] != sort_keys[:-1]
    return np.argsort(order), mismatches.argmax(axis=1) - 2


def _merge_arrow_spans(spans: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent spans within each document."""
    spans = spans.sort_by(
        [(name, "ascending") for name in ("doc_rank", "doc_tag", "position")]
    )
    ranks, tags, starts, lengths = _columns_to_numpy(spans, *spans.column_names)
    # Offset each document into a disjoint range so that one running maximum covers all of them.
    doc_idx = np.searchsorted(
        find_run_starts(ranks, tags), np.arange(len(spans)), "right"
    )
    starts = starts + (doc_idx << 32)
    max_ends = np.maximum.accumulate(starts + lengths)
    run_starts = np.flatnonzero(starts > np.append(0, max_ends)[:-1])
    lengths = np.maximum.reduceat(max_ends, run_starts) - starts[run_starts]
    return (
        spans.take(run_starts)
        .drop_columns("words")
        .append_column("words", pa.array(lengths))
    )


def _bit_range(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the lowest and highest set bits of each mask, or -1 if none is set."""
    return np.frexp(masks & -masks)[1] - 1, np.frexp(masks)[1] - 1


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _decode_contexts(suffixes: pa.Table, reach: int) -> list[np.ndarray]:
    columns = suffixes["left"], suffixes["right"]
    return [
        from_binary_array(column, np.uint32)[0].reshape(-1, reach) for column in columns
    ]


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _merge_span_lists(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans in a single pass over each row's arrays.

    ``starts`` and ``ends`` are sorted independently, so a gap occurs exactly where an end precedes
    the next start: every span that has started by that point has also ended.
    """
    return spans.withColumns(
        {
            "starts": F.expr(
                "filter(starts, (at, n) -> nvl(get(ends, n - 1) < at, true))"
            ),
            "ends": F.expr(
                "filter(ends, (at, n) -> nvl(at < get(starts, n + 1), true))"
            ),
        }
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the word ranges ``[starts, ends)`` from a batch of texts, using byte offsets."""
    words, (data, offsets) = Words(texts), from_binary_array(texts, np.uint8)
    span_offsets = sizes_to_offsets(starts.value_lengths().fill_null(0).to_numpy())
    doc_idx = offsets_to_row_indices(span_offsets)
    start_words, end_words = (
        lists.flatten().to_numpy() + words.bounds[doc_idx] for lists in (starts, ends)
    )
    shifts = (offsets - words.offsets)[doc_idx]
    byte_starts = words.starts[start_words] + shifts
    byte_ends = words.ends[end_words - 1] + shifts
    next_word_starts = np.append(words.starts, len(words.data))[end_words] + shifts
    removal_ends = np.minimum(next_word_starts, offsets[doc_idx + 1])

    run_lengths = np.diff(
        np.column_stack([byte_starts, removal_ends]).ravel(),
        prepend=0,
        append=len(data),
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    cleaned_texts = to_binary_array(
        retained_bytes,
        offsets - sizes_to_offsets(removal_ends - byte_starts)[span_offsets],
    ).cast(pa.string())

    # Convert byte offsets to code point offsets by subtracting preceding UTF-8 continuation bytes.
    boundaries = np.array([offsets[doc_idx], byte_starts, byte_ends])
    boundaries -= np.searchsorted(np.flatnonzero(data >> 6 == 2), boundaries)
    spans = pa.StructArray.from_arrays(
        list(boundaries[1:] - boundaries[0]), ["start", "end"]
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_removed_words": np.diff(
            sizes_to_offsets(end_words - start_words)[span_offsets]
        ),
        "removed_spans": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), spans
        ),
    }
    return pa.record_batch(fields).to_struct_array()
