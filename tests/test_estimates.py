"""Test that approximate queries stay within their stated error bounds of the exact results."""

import math

import pytest

from lineflow.queries import evaluation, features, operations
from lineflow.queries.evaluation_sql import EXACT_TRAILING_AUC
from lineflow.queries.features_sql import SORTED_INPUT_VALUES
from lineflow.queries.operations_sql import EXACT_MARKET_COVERAGE
from tests.support import connect_duckdb, collect_as_dicts


def pair_rows_by_key(estimates, exact, *keys: str) -> list[tuple[dict, dict]]:
    estimates, exact = (
        {tuple(row[key] for key in keys): row for row in collect_as_dicts(result)}
        for result in (estimates, exact)
    )
    assert estimates.keys() == exact.keys()
    return [(estimates[key], exact[key]) for key in exact]


def test_approx_market_coverage_is_within_tolerance(spark, odd_dir):
    estimates_df = operations.approx_market_coverage(spark, odd_dir)
    exact = connect_duckdb(odd_dir).sql(EXACT_MARKET_COVERAGE)
    for estimate, expected in pair_rows_by_key(
        estimates_df, exact, "bookmaker", "period"
    ):
        assert estimate["quotes"] == expected["quotes"]
        for metric in ("games", "players", "series"):
            assert estimate[f"approx_{metric}"] == pytest.approx(
                expected[metric], rel=0.03
            )


def test_approx_fill_medians_are_within_tolerance(spark, odd_dir):
    estimates_df = features.approx_fill_medians(spark, odd_dir)
    exact = connect_duckdb(odd_dir).sql(SORTED_INPUT_VALUES)
    for estimate, expected in pair_rows_by_key(
        estimates_df, exact, "prop_type", "feature"
    ):
        sorted_values = expected["sorted_values"]
        count = len(expected["sorted_values"])
        assert (estimate["value_count"], estimate["null_count"]) == (
            count,
            expected["null_count"],
        )
        median_candidates = sorted_values[
            max(math.floor(0.49 * count) - 1, 0) : math.ceil(0.51 * count + 1)
        ]
        # Spark and DuckDB standard deviations differ by floating-point rounding error.
        assert estimate["approx_median"] in [
            pytest.approx(value, rel=1e-12) for value in median_candidates
        ]


def test_approx_trailing_auc_is_within_tolerance(spark, odd_dir):
    estimates_df = evaluation.approx_model_auc(spark, odd_dir)
    exact = connect_duckdb(odd_dir).sql(EXACT_TRAILING_AUC)
    for estimate, expected in pair_rows_by_key(
        estimates_df, exact, "sport", "prop_type", "game_date"
    ):
        assert estimate == pytest.approx(expected, abs=0.007)
