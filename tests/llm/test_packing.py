from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from lineflow.llm import queries
from lineflow.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_sequences,
)
from lineflow.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    prose,
    get_tokenizer_path,
    add_colliding_columns,
)
from tests.support import connect_duckdb, collect_as_dicts


def encode_with_reference_tokenizer(
    texts: list[str | None], tokenizer_name: str = queries.PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Bin-pack pieces one at a time and return the sorted token counts of the sequences."""
    remaining = sorted(lengths, reverse=True)
    sequence_lengths = []
    while remaining and 3 * remaining[0] > capacity:
        longest = remaining.pop(0)
        candidates = [
            size for size in remaining if capacity / 3 < size <= capacity - longest
        ]
        sequence_lengths.append(
            longest
            + (remaining.pop(remaining.index(candidates[0])) if candidates else 0)
        )
    for length in remaining:
        if eligible_lengths := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths[sequence_lengths.index(max(eligible_lengths))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def validate_and_get_sequence_lengths(
    placements: list[tuple[int, int, int]],
) -> list[int]:
    """Assert (sequence, offset, length) placements are contiguous and return sorted sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def test_histogram_plan_matches_sequential_packing():
    rng = Random(4)
    for _ in range(400):
        capacity = rng.choice([1, 3, 12, 30, 100])
        sizes = rng.choices(range(1, capacity + 1), k=rng.randint(1, 20))
        lengths = rng.choices(sizes, k=rng.randrange(120))
        placements = [
            (
                first_sequence + index // per_sequence,
                offset + index % per_sequence * length,
                length,
            )
            for length, _, count, first_sequence, per_sequence, offset in plan_sequences(
                Counter(lengths), capacity
            )
            for index in range(count)
        ]
        assert Counter(length for *_, length in placements) == Counter(lengths)
        assert validate_and_get_sequence_lengths(placements) == pack_sequentially(
            lengths, capacity
        )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = Random(1)
    histogram = {length: rng.randrange(10**12) // length for length in range(1, 2049)}
    assert len(plan_sequences(histogram, 2048)) < 20_000


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_sequences_contain_all_document_tokens(spark, name):
    rng = Random(6)
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, prose(rng, 4000)]
    texts += [prose(rng, rng.randrange(40)) for _ in range(80)]
    documents_df = add_colliding_columns(
        make_documents_df(spark, enumerate(texts)), "piece", "length"
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents_df, get_tokenizer_path(name), 64), 64
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["token_bytes"], "<u4").tolist()
        for row in collect_as_dicts(assemble_sequences(packed_df))
    }
    tokens_by_doc = defaultdict(list)
    for row in collect_as_dicts(packed_df.orderBy("doc_id", "piece")):
        assert row["start"] == len(tokens_by_doc[row["doc_id"]])
        assert row["piece"] == 0 or row["length"] == 64
        tokens_by_doc[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ]
    assert list(tokens_by_doc.values()) == encode_with_reference_tokenizer(texts, name)
    assert max(map(len, sequences.values())) == 64


def test_handles_duplicate_rows_empty_input_and_invalid_lengths(spark):
    pieces_df = create_small_df(spark, [(None, 4)] * 5, "doc_id long, length long")
    packed_rows = collect_as_dicts(
        pack_pieces(add_colliding_columns(pieces_df, "offset", "row_number"), 9)
    )
    assert validate_and_get_sequence_lengths(
        [(row["sequence_id"], row["offset"], 4) for row in packed_rows]
    ) == [4, 8, 8]
    assert_colliding_columns_preserved(packed_rows)
    assert queries.build_packing_index(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 1 to 3"):
        pack_pieces(pieces_df, 3)


def test_query_matches_reference_checksums_and_packs_efficiently(spark, odd_dir):
    doc_ids, texts = zip(
        *connect_duckdb(odd_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = Counter()
    for doc_id, tokens in zip(doc_ids, encode_with_reference_tokenizer(texts)):
        lengths = [(len(tokens) - 1) % 2048 + 1] + [2048] * ((len(tokens) - 1) // 2048)
        for piece, (start, length) in enumerate(
            zip(accumulate(lengths, initial=0), lengths)
        ):
            checksum = crc32(np.array(tokens[start : start + length], "<u4").tobytes())
            expected[doc_id, piece, start, length, checksum] += 1

    actual = queries.packed_pieces(spark, odd_dir).collect()
    assert Counter(tuple(row[:5]) for row in actual) == expected
    sequence_lengths = validate_and_get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in actual]
    )
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048 + 1
    )
