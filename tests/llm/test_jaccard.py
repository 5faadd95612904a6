from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineflow.llm import counting, grouping, jaccard, queries, queries_sql
from lineflow.llm.frames import scratch_tables
from lineflow.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    components,
    make_documents_df,
    apply_random_edits,
    prose,
    add_colliding_columns,
    words_of,
)
from tests.support import assert_same_rows, connect_duckdb, collect_as_dicts, values


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compute_brute_force_groups(
    rows: list[tuple], width: int, threshold: Fraction
) -> Counter:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    groups = components(range(len(rows)), edges)
    member_ids = {
        i: [rows[j][0] for j in group if rows[j][0] is not None]
        for i, group in groups.items()
    }
    return Counter(
        (doc_id, len(shingle_sets[i]), min(member_ids[i], default=None), len(groups[i]))
        for i, (doc_id, _) in enumerate(rows)
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(5, Fraction(4, 5)), (2, Fraction(1, 2))]
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(grouping, "SLICE_MEMBERS", 8)
    rng = Random(width)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A  b", "a B", "É", "é", "a b b"]
    for _ in range(8):
        variants = [prose(rng, rng.randint(20, 150))]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 75 // width**2)
                )
            )
        texts += variants
    texts += [prose(rng, rng.randint(1, 14), vocabulary=3) for _ in range(120)]
    texts += [
        long_text := prose(rng, 3000),
        f"another start {long_text}",
        long_text[:9000],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, long_text),
        (None, "alone"),
        (-5, long_text),
        (-5, long_text),
        (-5, "other"),
    ]

    actual = find_near_duplicate_groups(
        add_colliding_columns(make_documents_df(spark, rows), "n_shingles"),
        width,
        float(threshold),
    )
    actual = collect_as_dicts(actual)
    columns = ("doc_id", "n_shingles", "component_id", "component_size")
    expected = compute_brute_force_groups(rows, width, threshold)
    assert Counter(tuple(row[name] for name in columns) for row in actual) == expected
    assert_colliding_columns_preserved(actual)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = prose(Random(1), 15, 10**9).split()
    eight_shingles, ten_shingles, seven_shingles = (
        " ".join(words[start:end]) for start, end in [(0, 12), (0, 14), (4, 15)]
    )
    rows = [
        (2, eight_shingles),
        (2, eight_shingles),
        (3, ten_shingles),
        (None, ten_shingles),
        (4, seven_shingles),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        add_colliding_columns(make_documents_df(spark, rows), "repeats")
    )
    assert values(deduplicated_df, "doc_id") == [2, 4, 5, 6, 7]
    assert_colliding_columns_preserved(collect_as_dicts(deduplicated_df))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_suffix_filter_never_overestimates_symmetric_difference():
    rng = np.random.default_rng(3)
    for _ in range(2000):
        left, right = (np.flatnonzero(rng.random(30) < rng.random()) for _ in range(2))
        assert jaccard._difference_lower_bound(left, right, 3) <= len(
            np.setxor1d(left, right)
        )


def test_large_group_needs_one_comparison_per_member(spark):
    entries_df = spark.range(3000).selectExpr(
        "id AS node", "id % 7 AS priority", "0L AS block"
    )
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    with scratch_tables(spark, "test") as store:
        groups_df = grouping.cluster_similar_nodes(
            entries_df, lambda *_: F.lit(True), verify, store
        )
        assert values(groups_df.groupBy("component").count(), "count") == [3000]
    assert pair_counts == [2999]


def test_prunes_templated_text_pairs_before_shuffling_shingle_sets(spark, monkeypatch):
    rng = Random(5)
    texts = []
    pair_counts = []
    original_verify = jaccard._verified
    template = prose(rng, 200, 10**9).split()
    for _ in range(400):
        replacements = {
            index: prose(rng, 1, 10**9) for index in rng.sample(range(200), 4)
        }
        texts.append(
            " ".join(
                replacements.get(index, word) for index, word in enumerate(template)
            )
        )

    def verify_spy(pairs_df, threshold):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, threshold)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    rows = list(enumerate(texts))
    actual = find_near_duplicate_groups(make_documents_df(spark, rows))
    actual = values(actual, "doc_id", "n_shingles", "component_id", "component_size")
    assert Counter(actual) == compute_brute_force_groups(rows, 5, Fraction(4, 5))
    assert sum(pair_counts) < 400 * 399 // 2 // 10


def test_query_matches_reference_sql(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(queries_sql.NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, odd_dir), expected)
