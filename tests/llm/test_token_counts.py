from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineflow.llm import queries
from lineflow.llm.token_counts import (
    PrefixCounter,
    prefix_token_count,
    truncate,
    add_prefix_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents_df,
    prose,
    get_tokenizer_path,
    add_colliding_columns,
)
from tests.support import connect_duckdb, collect_as_dicts, values

# Synthetic fragments around which token boundaries shift when the text is truncated.
TEXT_FRAGMENTS = [
    *"' \n\t\xa0aelrsv01.=<|é漢🙂࢏\U00011de0",
    "'ll",
    "  ",
    "ing",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoded_sizes(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: list(
        map(len, tokenizer.encode_batch(texts, add_special_tokens=False))
    )


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(path).with_memory()


def get_prefixes(text: str | None) -> list[str]:
    return [(text or "")[:end] for end in range(len(text or "") + 1)]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.text(max_size=30)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)
def test_prefix_counts_match_encoding_each_prefix_separately(
    counter, encoded_sizes, text
):
    assert counter.counts(text).tolist() == encoded_sizes(get_prefixes(text))


@pytest.mark.parametrize("unit", ["=", "-", " ", "a", "ab", "ÃÂ", "0", ".\n"])
def test_prefix_counts_for_repeated_patterns_with_shifting_token_boundaries(
    counter, encoded_sizes, unit
):
    assert counter.counts(unit * 200).tolist() == encoded_sizes(
        get_prefixes(unit * 200)
    )


def test_truncates_from_stored_counts_without_tokenizer(
    spark, path, encoded_sizes, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(Random(seed), 30) for seed in range(30)),
    ]
    documents_df = add_colliding_columns(
        make_documents_df(spark, enumerate(texts)), "prefix_tokens", "n_tokens"
    )
    add_prefix_token_counts(documents_df, path).write.parquet(str(tmp_path / "counts"))
    stored_df = spark.read.parquet(str(tmp_path / "counts")).withColumn(
        "opening", prefix_token_count(9)
    )
    truncated_df = truncate(stored_df, F.col("doc_id") - 4)
    assert "Python" not in truncated_df._jdf.queryExecution().executedPlan().toString()

    actual = collect_as_dicts(truncated_df)
    for row in actual:
        text, token_budget = texts[row["doc_id"]], max(row["doc_id"] - 4, 0)
        prefix_counts = encoded_sizes(get_prefixes(text))
        max_chars = max(
            end for end, count in enumerate(prefix_counts) if count <= token_budget
        )
        assert (row["text"], row["n_tokens"]) == (
            text and text[:max_chars],
            prefix_counts[max_chars],
        )
        assert (row["prefix_tokens"], row["opening"]) == (
            prefix_counts[: max_chars + 1],
            prefix_counts[:10][-1],
        )
    assert len(actual) == len(texts)
    assert_colliding_columns_preserved(actual)


def test_handles_long_texts_null_ids_and_empty_input(spark, path, encoded_sizes):
    texts = [
        prose(Random(1), 30_000),
        prose(Random(2), 10_000).replace(" ", ""),
        " " * 50_000,
    ]
    result_df = add_prefix_token_counts(
        make_documents_df(spark, [(None, text) for text in texts]), path
    )
    assert values(result_df, "n_tokens") == sorted(encoded_sizes(texts))
    assert add_prefix_token_counts(make_documents_df(spark, []), path).collect() == []


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(get_tokenizer_path("word_bpe_49k.json"))


def test_query_counts_match_reference_tokenizer(spark, odd_dir, encoded_sizes):
    rows = (
        connect_duckdb(odd_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents")
        .fetchall()
    )
    expected_counts = encoded_sizes([text for _, text in rows])
    result_df = queries.token_counts(spark, odd_dir)
    assert values(result_df, *result_df.columns[:4]) == sorted(
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(rows, expected_counts)
    )
