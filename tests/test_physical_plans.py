"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from lineflow.queries.catalog import QUERIES


def get_physical_plan(spark, query_name: str, data_dir: str) -> str:
    return (
        QUERIES[query_name](spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_model_auc",
        "best_closing_offer",
        "pick_closing_line_value",
        "player_context_features",
        "promotion_check",
        "rank_picks",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_broadcasts_and_udfs(
    spark, small_dir, as_on_a_cluster, name
):
    forbidden_pattern = "CartesianProduct|NestedLoopJoin|SinglePartition|BroadcastExchange|BatchEvalPython"
    assert not re.findall(forbidden_pattern, get_physical_plan(spark, name, small_dir))


@pytest.mark.parametrize("name", ["flatten_game_odds", "flatten_player_props"])
def test_payloads_are_parsed_once_without_a_shuffle(spark, small_dir, name):
    plan = get_physical_plan(spark, name, small_dir)
    assert plan.count("parseJson") == 1 and "Exchange" not in plan
    assert re.search(r"PushedFilters: \[.*In\(endpoint", plan)


def test_prop_line_movement_partially_aggregates_before_single_shuffle(
    spark, small_dir
):
    _, before_shuffle = get_physical_plan(spark, "prop_line_movement", small_dir).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle and "fetched_at" not in before_shuffle


def test_rolling_player_stats_applies_window_group_limit_before_shuffle(
    spark, small_dir
):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(spark, "rolling_player_stats", small_dir),
    )
