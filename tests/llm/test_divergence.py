import re
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from lineflow.llm import divergence, frames, queries, queries_sql
from lineflow.llm.divergence import compute_source_divergence
from lineflow.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, prose, add_colliding_columns
from tests.support import assert_same_rows, connect_duckdb, values

TEXTS_SCHEMA = "lang string, source string, text string"


def compute_reference_divergence(rows: list[tuple], top: int) -> list[tuple]:
    def compute_shares(counts: Counter) -> dict[bytes, int]:
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    def rank_items(part: str, scores: dict[bytes, int]) -> list[tuple]:
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item))
        return [
            (lang, source, part, item.decode(), scores[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    counts_by_lang = defaultdict(lambda: (Counter(), defaultdict(Counter)))
    results = []
    for lang, source, text in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts_by_lang[lang or ""][0].update(set(terms))
        counts_by_lang[lang or ""][1][source or ""].update(terms)
    for lang, (doc_freqs, counts_by_source) in counts_by_lang.items():
        vocabulary = [term for term in doc_freqs if doc_freqs[term] >= 3]
        baseline = compute_shares(sum(counts_by_source.values(), Counter()))
        for source, counts in counts_by_source.items():
            p, other_sources = compute_shares(counts), (
                other for other in counts_by_source if other != source
            )
            q_by_source = {
                other.encode(): compute_shares(counts_by_source[other])
                for other in other_sources
            }
            pair_scores = {
                o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for o, q in q_by_source.items()
            }
            overrepresented = [
                term for term in vocabulary if counts[term] and p[term] > baseline[term]
            ]
            terms = {
                term: (p[term] - baseline[term]) ** 2 // baseline[term]
                for term in overrepresented
            }
            results += rank_items("pair", pair_scores) + rank_items("term", terms)[:top]
    return sorted(results)


def test_bitmap_divergence_matches_brute_force_reference(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    rng = Random(1)
    sources = ["hot"] * 4 + ["a", "b", "é", "", None]
    rows = [
        (
            rng.choice(["x", "y", None]),
            rng.choice(sources),
            prose(rng, num_words, num_words * 3),
        )
        for num_words in [rng.randint(1, 200) for _ in range(200)]
    ]
    rows += [
        ("x", source, text)
        for text in EDGE_CASE_TEXTS
        for source in ("odd", "odd", "twin", "twin")
    ]
    rows += [
        ("x", "mute", "1 2 3"),
        ("x", "long", "Once É " * 100_000 + prose(rng, 5000, 900)),
    ]
    rows += [
        ("bare", "a", "rare"),
        ("bare", "b", None),
        *[("lone", "a", "same words")] * 3,
    ]

    input_df = add_colliding_columns(
        create_small_df(spark, rows, TEXTS_SCHEMA).repartition(3),
        "term",
        "value",
        "rank",
    )
    actual_df = compute_source_divergence(input_df, top=15)
    assert values(actual_df, *actual_df.columns) == compute_reference_divergence(
        rows, top=15
    )


def test_shares_are_exact_when_intermediate_values_exceed_64_bits(spark):
    counts = [0, 2**63 // 10**9 - 2, 2**63 // 10**9, 7 * 10**13]
    counts_df = create_small_df(
        spark, [(count, 10**14 + 3) for count in counts], "n long, total long"
    )
    actual = values(
        counts_df.withColumn("share", F.expr(divergence._share_sql("n", "total"))),
        "share",
    )
    assert actual == [1 + 10**9 * (count + 1) // (10**14 + 3) for count in counts]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_source_divergence(create_small_df(spark, [], TEXTS_SCHEMA)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, odd_dir):
    actual_df = queries.source_divergences(spark, odd_dir)
    assert actual_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(
        actual_df, connect_duckdb(odd_dir).sql(queries_sql.SOURCE_DIVERGENCES)
    )
