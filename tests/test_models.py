"""Test imputation, boosting, calibration and metrics on data with known ground truth."""

import random
import statistics
from datetime import date

import numpy as np
import pytest

from lineflow.ml import metrics
from lineflow.session import create_small_df
from tests.support import values


@pytest.fixture(scope="module")
def history(spark):
    """Three weeks of synthetic features.

    The hit probability, ``chance``, depends only on ``rolling_avg_5g`` and ``rest_days``.
    """
    features_df = spark.range(0, 12_600, 1, 4).selectExpr(
        "id AS player_id",
        "'g' AS game_id",
        "'player_points' AS prop_type",
        "'player_points' AS model_scope",
        "'book' AS bookmaker",
        "date_add(DATE '2026-03-02', int(id % 21)) AS game_date",
        "IF(id % 10 = 0, NULL, rand(1)) AS implied_prob_over",
        "0D AS line_movement",
        "randn(2) AS rolling_avg_5g",
        "IF(id % 4 = 0, NULL, rand(30)) AS rolling_avg_10g",
        "rand(40) AS rolling_avg_20g",
        "double(NULL) AS rolling_std_10g",
        "nullif(id % 3, 2) = 1 AS is_home",
        "int(rand(50) * 4) AS rest_days",
    )
    return features_df.selectExpr(
        "*",
        "1 / (1 + exp(IF(rest_days > 1, -2, 2) * rolling_avg_5g)) AS chance",
        "int(rand(60) < chance) AS actual_result",
    )


def test_metrics_handle_tied_scores_and_single_class(spark):
    rows = [
        ("tied", 0.5, True),
        ("tied", 0.5, False),
        ("tied", 0.25, False),
        ("lost", 0.25, False),
    ]
    graded_df = create_small_df(
        spark, rows, "name string, p double, actual_result boolean"
    )
    metrics_df = metrics.compute_classification_metrics(
        metrics.build_score_histogram(graded_df, ["name"], "p"), ["name"]
    )
    assert values(metrics_df, *metrics_df.columns) == [
        ("lost", 1, 0, None, 1, 0, 0, None),
        ("tied", 3, 1, 0.75, 2 / 3, 0.5, 1, 0.1875),
    ]
