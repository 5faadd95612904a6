from collections import Counter
from random import Random

import pytest

from lineflow.llm import counting, passages, queries
from lineflow.llm.passages import drop_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    apply_random_edits,
    prose,
    add_colliding_columns,
    words_of,
)
from tests.support import connect_duckdb, collect_as_dicts, settings, values


def deduplicate_passages_brute_force(
    texts: list[str | None], width: int
) -> list[list[str]]:
    seen_windows, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_indices = set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen_windows:
                duplicate_indices.update(range(start, start + width))
            seen_windows.add(window)
        deduplicated.append(
            [word for index, word in enumerate(words) if index not in duplicate_indices]
        )
    return deduplicated


@pytest.mark.parametrize(("width", "vocabulary"), [(50, 5000), (9, 3), (2, 300)])
def test_removed_words_match_brute_force(spark, monkeypatch, width, vocabulary):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 30_000)
    monkeypatch.setattr(passages, "SALTED_SUFFIXES", 20)
    monkeypatch.setattr(passages, "_SUFFIXES_AT_ONCE", 700)
    rng = Random(width)
    shared_passages = [prose(rng, 3 * width, vocabulary).split() for _ in range(4)]

    def generate_segment() -> str:
        start = rng.randrange(width)
        length = rng.randint(width - 2, 2 * width)
        excerpt = " ".join(rng.choice(shared_passages)[start : start + length])
        return rng.choice([excerpt, prose(rng, length, vocabulary)])

    texts = [
        rng.choice(" \n").join(generate_segment() for _ in range(4)) for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "echo " * 400,
        long_text := prose(rng, 5000, vocabulary),
    ]
    texts += [apply_random_edits(rng, long_text, 40)]

    actual = drop_repeated_passages(
        add_colliding_columns(make_documents_df(spark, enumerate(texts))), width
    )
    actual = sorted(collect_as_dicts(actual), key=lambda row: row["doc_id"])
    assert [
        words_of(row["text"]) for row in actual
    ] == deduplicate_passages_brute_force(texts, width)
    for text, row in zip(texts, actual):
        span_words = [
            words_of(text[span["start"] : span["end"]]) for span in row["removed_spans"]
        ]
        removed_count = len(words_of(text)) - len(words_of(row["text"]))
        assert sum(map(len, span_words)) == row["n_removed_words"] == removed_count
        assert removed_count or row["text"] == text
    assert_colliding_columns_preserved(actual)


def test_handles_buckets_spanning_batches_and_null_or_duplicate_ids(spark):
    passage = prose(Random(1), 50)
    rows = [(None, passage), (1, passage), (1, passage)]
    rows += [(n, f"é{n} {passage}\n{n}") for n in range(2, 30)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = values(
            drop_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
        )
    expected = [
        (None, ""),
        (1, passage),
        (1, passage),
        *((n, f"é{n} {n}") for n in range(2, 30)),
    ]
    assert Counter(actual) == Counter(expected)


def test_passage_in_every_block_does_not_cause_task_skew(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(counting, "BLOCK_BYTES", 600)
    monkeypatch.setattr(passages, "SALTED_SUFFIXES", 10)
    passage = prose(Random(2), 50)
    original_compare = passages._compare

    def compare_with_skew_check(batches, width, reach):
        batches = list(batches)
        if sum(len(batch["open"].drop_null()) for batch in batches) > 100:
            raise ValueError("One task got most copies of the passage")
        return original_compare(batches, width, reach)

    monkeypatch.setattr(passages, "_compare", compare_with_skew_check)
    result_df = drop_repeated_passages(
        make_documents_df(spark, [(n, passage) for n in range(256)])
    )
    assert values(result_df.filter("text != ''"), "doc_id", "text") == [(0, passage)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_passage_in_varying_contexts_does_not_cause_bucket_skew(spark, monkeypatch):
    rng = Random(3)
    original_compare = passages._compare
    passage = prose(rng, 60)
    texts = [f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(1500)]

    def compare_with_skew_check(batches, width, reach):
        batches = list(batches)
        rows = (row for batch in batches for row in batch.to_pylist() if row["open"])
        if (
            max(
                Counter((row["bucket"], row["salt"]) for row in rows).values(),
                default=0,
            )
            > 100
        ):
            raise ValueError("One bucket got the surroundings of many copies")
        return original_compare(batches, width, reach)

    monkeypatch.setattr(passages, "_compare", compare_with_skew_check)
    actual = values(
        drop_repeated_passages(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert [words_of(text) for _, text in actual] == deduplicate_passages_brute_force(
        texts, 50
    )


def test_spans_use_code_point_offsets_and_trailing_whitespace_is_removed(spark):
    texts = [
        "é 🙂 漢",
        None,
        " é 🙂 漢\t\n",
        "",
        "ü  é 🙂 漢 \n ß\té\n🙂 漢",
        "é 🙂 漢 end ",
    ]
    result_df = drop_repeated_passages(
        make_documents_df(spark, enumerate(texts)).coalesce(1), 3
    )
    assert [
        (
            row["text"],
            row["n_removed_words"],
            [tuple(span.values()) for span in row["removed_spans"]],
        )
        for row in sorted(collect_as_dicts(result_df), key=lambda row: row["doc_id"])
    ] == [
        ("é 🙂 漢", 0, []),
        (None, 0, []),
        (" ", 3, [(1, 6)]),
        ("", 0, []),
        ("ü  ß\t", 6, [(3, 8), (13, 18)]),
        ("end ", 3, [(0, 5)]),
    ]


def test_handles_text_with_many_disjoint_repeats(spark):
    markers = [f"mark{index}" for index in range(30_000)]
    text = " again and again ".join(markers)
    result_df = drop_repeated_passages(
        make_documents_df(spark, [(1, "again and again"), (2, text)]), 3
    )
    assert values(result_df, "doc_id", "text") == [
        (1, "again and again"),
        (2, " ".join(markers)),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["too short", "too short"]])
def test_input_without_passages_is_unchanged(spark, texts):
    result_df = drop_repeated_passages(make_documents_df(spark, enumerate(texts)))
    assert values(result_df, "doc_id", "text") == list(enumerate(texts))


def test_query_matches_brute_force(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(
            connect_duckdb(small_dir)
            .sql("SELECT doc_id, text FROM documents")
            .fetchall()
        )
    )
    actual = values(
        queries.texts_without_repeated_passages(spark, small_dir), "doc_id", "text"
    )
    actual_words = [(doc_id, words_of(text)) for doc_id, text in actual]
    assert actual_words == list(
        zip(doc_ids, deduplicate_passages_brute_force(texts, 50))
    )


def test_filtering_result_does_not_duplicate_python_udf(spark):
    result_df = drop_repeated_passages(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c")]), 2
    )
    filtered_df = result_df.filter("n_removed_words = 0 OR text != ''")
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        == 1
    )
    assert values(filtered_df, "doc_id") == [1]
