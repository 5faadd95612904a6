"""Tests for the model lifecycle, from training to picks, and the end-to-end daily pipeline."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from lineflow import tables
from lineflow.errors import MissingInputError
from lineflow.ml import registry
from lineflow.operators.ranking import rank_picks
from lineflow.queries.features_sql import MLB_FEATURES_BACKFILL, NBA_FEATURES_BACKFILL
from lineflow.sports import NBA
from tests.support import overwrite_table, values

TODAY = date(2026, 4, 12)
FEATURE_KEY_SQL = ", ".join(tables.FEATURE_KEY)
QUOTE_COLUMNS = ["player_name", "bookmaker", "line", "implied_prob_over"]


def assert_picks_match_ranked_features(picks, features) -> None:
    expected = features.filter(F.col("game_date") == TODAY).dropna(subset=QUOTE_COLUMNS)
    assert values(picks, *tables.FEATURE_KEY, "line") == values(
        expected, *tables.FEATURE_KEY, "line"
    )
    valid_condition = "model_prob BETWEEN 0 AND 1 AND edge = model_prob - implied_prob"
    ranked = rank_picks(picks, tables.FEATURE_KEY).filter(
        f"new_rank = pick_rank AND {valid_condition}"
    )
    assert ranked.count() == picks.count() > 0


def test_promotions_are_undone_in_reverse_order(house):
    runs = [
        {"model_scope": scope, "version": version}
        for scope in "ab"
        for version in (1, 2, 3)
    ]
    overwrite_table(house, tables.MODEL_RUNS, runs, sport="NBA", path="never loaded")
    for scope, version in (("b", 1), ("a", 3), ("a", 1), ("a", 1), ("a", 2)):
        registry.promote_version(house, NBA, scope, version)
    for expected in ([("a", 1), ("b", 1)], [("a", 3), ("b", 1)], [("b", 1)]):
        production = registry.undo_promotion(house, NBA, "a")
        assert values(production, "model_scope", "version") == expected
    with pytest.raises(MissingInputError):
        registry.undo_promotion(house, NBA, "a")
