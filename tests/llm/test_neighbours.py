from math import inf, nan

import numpy as np
import pytest

from lineflow.llm import neighbours, queries, queries_sql
from lineflow.llm.neighbours import find_nearest_neighbours
from lineflow.session import create_small_df
from tests.llm.support import add_colliding_columns
from tests.support import assert_same_rows, connect_duckdb, values

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize("block_values", [150, 1 << 20])
def test_neighbours_match_brute_force(spark, tmp_path, block_values):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(200, 12)) * rng.lognormal(size=(200, 1))
    # Cover vectors too close for quantised codes to distinguish, exact ties and extreme magnitudes.
    dense_cluster = base_vectors[0] * 9 + rng.normal(size=(120, 12)) / 1000
    extreme_vectors = np.vstack([base_vectors[:5] * 1e-30, base_vectors[:3] * 1e30])
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                dense_cluster,
                np.tile(dense_cluster[0], (60, 1)),
                extreme_vectors,
            ]
        )
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        *([bad_value] + [1.0] * 11 for bad_value in (None, nan, inf, -inf)),
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *((1000 + 20 * n, v) for n, v in enumerate(invalid_vectors)),
    ]
    rows += [
        rows[0],
        (1, [1.0] * 12),
        (None, [9.0] * 12),
        (2000, [1.0, 2.0]),
        (2001, [3.0, 4.0]),
    ]

    embeddings_df = create_small_df(spark, rows, EMBEDDINGS_SCHEMA)
    connection = connect_duckdb(tmp_path)
    connection.register("embeddings", embeddings_df.toArrow())
    embeddings_df = add_colliding_columns(embeddings_df, "score", "rank")
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20, block_values
    )
    assert_same_rows(result_df, connection.sql(queries_sql.EMBEDDING_NEIGHBOURS))


def test_shortlists_omit_dense_clusters_and_duplicates_and_tiles_omit_floats(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(600, 8))
    dense_cluster = base_vectors[0] * 3 + rng.normal(size=(900, 8)) / 10_000
    vectors = rng.permutation(
        np.vstack([base_vectors, dense_cluster, np.tile(base_vectors[1] * 3, (700, 1))])
    )
    embeddings_df = create_small_df(
        spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA
    )
    original_survivors = neighbours._survivors
    original_exact_lists = neighbours._exact_lists
    captured = {}

    def survivors_rejecting_floats(query_table, candidate_table, k):
        if "vector" in query_table.column_names + candidate_table.column_names:
            raise ValueError("A tile was sent floats")
        return original_survivors(query_table, candidate_table, k)

    def exact_lists_spy(shortlists_df, queries_df, candidates_df, *args):
        captured.update(
            lists=[row.vec_ids for row in shortlists_df.collect()],
            offered=candidates_df.count(),
        )
        return original_exact_lists(shortlists_df, queries_df, candidates_df, *args)

    monkeypatch.setattr(neighbours, "_survivors", survivors_rejecting_floats)
    monkeypatch.setattr(neighbours, "_exact_lists", exact_lists_spy)
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20, block_values=5000
    )
    connection = connect_duckdb(tmp_path)
    connection.register("embeddings", embeddings_df.toArrow())
    assert_same_rows(result_df, connection.sql(queries_sql.EMBEDDING_NEIGHBOURS))
    assert captured["offered"] == 600 + 900 + 21
    assert None in captured["lists"]
    assert (
        0
        < max(map(len, filter(None, captured["lists"])))
        <= neighbours.SHORTLIST_THRESHOLD * 20
    )


def test_handles_few_or_no_candidates(spark):
    embeddings_df = create_small_df(spark, [(1, [1.0]), (2, [-2.0])], EMBEDDINGS_SCHEMA)
    result_df = find_nearest_neighbours(embeddings_df, embeddings_df)
    assert values(result_df, *result_df.columns) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert (
        find_nearest_neighbours(embeddings_df, embeddings_df.limit(0)).collect() == []
    )
    assert (
        find_nearest_neighbours(
            embeddings_df.limit(0), embeddings_df.limit(0)
        ).collect()
        == []
    )


def test_query_has_full_recall(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(queries_sql.EMBEDDING_NEIGHBOURS)
    assert_same_rows(queries.embedding_neighbours(spark, odd_dir), expected)
