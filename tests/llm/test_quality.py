from collections import Counter
from itertools import pairwise
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lineflow.llm import classifier, queries, queries_sql
from lineflow.llm.classifier import fit_knn_model, score_with_knn
from lineflow.llm.quality_rules import apply_quality_rules, fit_log_ratios
from lineflow.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    prose,
    add_colliding_columns,
    words_of,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    collect_as_dicts,
    values,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def spam(random: Random, words: int) -> str:
    """Generate synthetic, intentionally corrupted text."""
    return prose(random, words).upper().replace(" ", "!! ")


def test_edge_case_metrics_match_reference_sql(spark, tmp_path):
    repeated_passage = prose(Random(1), 25, 10**9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\nb\na",
        "x x x",
        "x x x x",
        "a b c d a b c",
    ]
    texts += ["é " * 90_000]
    texts += [
        f"{repeated_passage} {repeated_passage} {prose(Random(2), num_words, 10**9)}"
        for num_words in (49, 50)
    ]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    documents_df = add_colliding_columns(
        make_documents_df(spark, rows), "kept", "n_words"
    )
    result_df = apply_quality_rules(documents_df, np.zeros(16))

    connection = connect_duckdb(tmp_path)
    connection.register("documents", make_documents_df(spark, rows).toArrow())
    assert_same_rows(
        result_df.select(METRIC_COLUMNS), connection.sql(queries_sql.QUALITY_MEASURES)
    )
    assert values(result_df.filter("kept"), "doc_id") == [len(texts) - 1]
    assert_colliding_columns_preserved(collect_as_dicts(result_df))


def test_log_ratio_matches_unhashed_ngram_counts(spark):
    rng = Random(3)
    trusted_texts = [prose(rng, 60, vocabulary=4) for _ in range(20)]
    raw_texts = (
        trusted_texts + [prose(rng, 60, vocabulary=7) for _ in range(20)] + [None]
    )

    def get_ngrams(text: str | None) -> list:
        return [*words_of(text), *pairwise(words_of(text))]

    target_counts, background_counts = (
        Counter(g for t in corpus for g in get_ngrams(t))
        for corpus in (trusted_texts, raw_texts)
    )
    size_ratio = target_counts.total() / background_counts.total()
    log_ratios = {
        ngram: log((target_counts[ngram] + 4) / (size_ratio * n + 4))
        for ngram, n in background_counts.items()
    }
    expected = [
        sum(map(log_ratios.get, get_ngrams(text))) / max(len(get_ngrams(text)), 1)
        for text in raw_texts
    ]

    corpus_dfs = [
        make_documents_df(spark, enumerate(corpus))
        for corpus in (trusted_texts, raw_texts)
    ]
    scored_df = apply_quality_rules(
        corpus_dfs[1], fit_log_ratios(*corpus_dfs, buckets=1 << 18)
    )
    assert [
        ratio for _, ratio in values(scored_df, "doc_id", "log_ratio")
    ] == pytest.approx(expected)


def test_rules_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    non_empty_df = make_documents_df(spark, [(1, "some words")])
    assert not fit_log_ratios(empty_df, non_empty_df).any()
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect()
        == []
    )


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, odd_dir):
    result_df = queries.quality_verdicts(spark, odd_dir)
    assert_same_rows(
        result_df.select(METRIC_COLUMNS),
        connect_duckdb(odd_dir).sql(queries_sql.QUALITY_MEASURES),
    )
    labelled_df = result_df.join(queries.read(spark, odd_dir, "labels"), "doc_id")
    confusion_matrix = Counter(
        values(labelled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_scores_match_brute_force_knn_vote(spark):
    rng = Random(5)
    train_texts = [
        (prose if n % 2 else spam)(rng, rng.randint(5, 80)) for n in range(60)
    ]
    labels = [(n, n % 2 if n > 9 else 1 - n % 2) for n in range(60)]
    query_texts = [f"{prose(rng, 40 - n)} {spam(rng, n)}" for n in range(40)]
    query_texts += [prose(rng, 9000)]
    model = fit_knn_model(
        make_documents_df(spark, enumerate(train_texts)),
        create_small_df(spark, labels, "doc_id long, label int"),
    )

    expected = []
    for term_vector in classifier._vectorize_texts(pa.array(query_texts)):
        vector = (term_vector * model.term_weights) @ model.axes
        similarities = model.vectors @ vector / np.linalg.norm(vector)
        nearest = sorted(zip(similarities, model.labels), reverse=True)[:15]
        expected.append(
            sum(weight * label for weight, label in nearest)
            / sum(weight for weight, _ in nearest)
        )
    scores_df = score_with_knn(make_documents_df(spark, enumerate(query_texts)), model)
    actual = values(scores_df, "doc_id", "score", "predicted")
    assert [score for _, score, _ in actual] == pytest.approx(expected, abs=1e-4)
    assert all(predicted == (score >= 0.3) for _, score, predicted in actual)


def test_classifier_handles_ties_nulls_duplicates_and_empty_input(spark):
    documents = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (3, None),
        (4, "same"),
        (None, ""),
    ]
    documents = add_colliding_columns(make_documents_df(spark, documents), "score")
    label_rows = [(1, 1), (1, 0), (2, 0), (3, 1), (4, None), (None, 1), (99, 1)]
    labels_df = create_small_df(spark, label_rows, "doc_id long, label int")

    model = fit_knn_model(documents, labels_df)
    assert model.labels.tolist() == [0.5, 0, 1]
    scored_df = score_with_knn(documents, model, neighbours=1)
    assert dict(values(scored_df, "text", "score")) == {
        "same": 0.25,
        None: 0.5,
        "": 0.5,
    }
    assert_colliding_columns_preserved(collect_as_dicts(scored_df))
    assert len(fit_knn_model(documents, labels_df, max_examples=2).labels) == 2

    empty_model = fit_knn_model(documents.limit(0), labels_df)
    assert values(score_with_knn(documents, empty_model), "score") == [0.5] * 6
    assert score_with_knn(documents.limit(0), model).collect() == []


def test_classifier_is_accurate_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(values(labelled_df, "quality", "predicted"))
    assert (
        confusion_matrix[1, 1] > 99 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir):
    documents_df, labels_df = (
        queries.read(spark, small_dir, name) for name in ("documents", "labels")
    )

    def compute_scores(flip_condition: str) -> list[float]:
        flipped_labels_df = labels_df.selectExpr(
            "doc_id", f"IF({flip_condition}, 1 - quality, quality) AS quality"
        )
        return [
            row.score
            for row in queries.score_document_quality(documents_df, flipped_labels_df)
            .sort("doc_id")
            .collect()
        ]

    baseline = pytest.approx(compute_scores("false"), abs=1e-6)
    assert compute_scores("crc32(string(doc_id)) % 5 = 0") == baseline
    assert compute_scores("crc32(string(doc_id)) % 5 = 1") != baseline
