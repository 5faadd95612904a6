from math import floor, isfinite

import numpy as np
import pytest

from lineflow.llm import queries, whitening
from lineflow.llm.eigen import compute_refined_eigenpairs
from lineflow.session import create_small_df
from tests.llm.support import assert_colliding_columns_preserved, add_colliding_columns
from tests.support import connect_duckdb, collect_as_dicts, values

SPECTRA = {
    "spread": np.linspace(1, 40, 40),
    "graded": 10.0 ** -np.arange(12),
    "clustered": np.r_[1 + 1e-9 * np.arange(6), 2 + 1e-7 * np.arange(6), 5],
    "nearly round": 1 + 1e-10 * np.arange(9),
    "repeated": np.repeat([0.0, 1.0, 3.0], 4),
    "huge": np.linspace(1e60, 2e60, 5),
    "single": np.array([7.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_refined_eigenpairs_have_double_precision(name):
    spectrum = np.sort(SPECTRA[name])[::-1]
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2)).Q
    matrix = basis * spectrum @ basis.T
    eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
    assert np.abs(eigenvalues - spectrum).max() < 1e-14 * spectrum[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * spectrum[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(spectrum))).max() < 1e-14


def make_embeddings_df(spark, vectors: list):
    df = create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    return df.repartition(3)


def test_query_matches_numpy_eigendecomposition(spark, odd_dir):
    rows = (
        connect_duckdb(odd_dir)
        .sql("SELECT vec_id, embedding FROM embeddings ORDER BY 1")
        .fetchall()
    )
    quantised_by_id = {
        vec_id: tuple(floor(256 * entry) for entry in vector)
        for vec_id, vector in rows
        if vector is not None
        and all(entry is not None and isfinite(entry) for entry in vector)
    }
    distinct_vectors = np.array(list(set(quantised_by_id.values())))
    all_vectors = np.array(list(quantised_by_id.values()))
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    expected = (
        (all_vectors - distinct_vectors.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(variances[:-5:-1])
    )

    result_df = queries.whitened_embeddings(spark, odd_dir)
    assert [dtype for _, dtype in result_df.dtypes[:5]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
    ]
    result_df = result_df.toPandas().pivot(index="vec_id", columns="component")
    whitened = result_df["whitened"].to_numpy()
    assert list(result_df.index) == list(quantised_by_id) and (
        result_df["n"] == len(distinct_vectors)
    ).all(axis=None)
    assert whitened == pytest.approx(
        expected * np.sign(whitened[0] * expected[0]), abs=1e-9
    )
    deviations = (
        (len(distinct_vectors) * all_vectors - distinct_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)
    assert result_df["deviation"][4].tolist() == deviations.tolist()
    assert result_df["explained"].iloc[0].tolist() == pytest.approx(
        variances[:-5:-1] / variances.sum()
    )
    assert result_df["identity_error"].max(axis=None) < 1e-12


def test_stays_accurate_with_large_offset_duplicates_and_unequal_scales(
    spark, as_on_a_cluster
):
    vectors = (
        np.random.default_rng(2).normal(size=(400, 5)) * [1e3, 10, 10, 1, 0.05] + 1e12
    )
    quantised_df = whitening.quantise_embeddings(
        make_embeddings_df(spark, vectors.tolist() + [vectors[0].tolist()] * 300)
    )
    model = whitening.fit_whitening(quantised_df)
    whitened = np.array(
        values(whitening.whiten(quantised_df.where("vec_id < 400"), model), "whitened")
    )
    assert model.count == 400 and model.identity_error < 1e-6
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(5), abs=1e-6)
    assert whitened.mean(axis=0) == pytest.approx(0, abs=1e-9)


def test_handles_edge_case_vectors_and_zero_variance_components(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    embeddings_df = make_embeddings_df(
        spark, [[2.0, 0.0], [2.001], [], [-0.0, 0.0], *invalid_vectors]
    )
    embeddings_df = whitening.quantise_embeddings(
        add_colliding_columns(embeddings_df, "grid", "whitened")
    )
    model = whitening.fit_whitening(embeddings_df, components=4)
    result_df = whitening.whiten(embeddings_df, model).withColumn(
        "deviation", whitening.scaled_squared_deviation(model)
    )
    assert (model.count, model.explained, model.identity_error) == (2, [1, 0], 0)
    assert values(result_df, "vec_id", "whitened", "deviation") == [
        (vec_id, [sign, 0], 512**2) for vec_id, sign in enumerate((1, 1, -1, -1))
    ]
    assert_colliding_columns_preserved(collect_as_dicts(result_df))


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[]], [([], 0)]),
        ([[3.0]] * 2, [([0], 0)] * 2),
        ([[1e300], [-1e300]], [([-1], None), ([1], None)]),
    ],
    ids=["no rows", "no entries", "one vector", "beyond 64 bits"],
)
def test_handles_degenerate_input(spark, vectors, expected):
    quantised_df = whitening.quantise_embeddings(make_embeddings_df(spark, vectors))
    model = whitening.fit_whitening(quantised_df)
    result_df = whitening.whiten(quantised_df, model).withColumn(
        "deviation", whitening.scaled_squared_deviation(model)
    )
    assert values(result_df, "whitened", "deviation") == expected
