"""Test generic operators against native or brute-force equivalents, with skew and edge cases."""

import random
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lineflow.operators import intervals, joins, keyed, ordering
from lineflow.operators.components import connected_components
from lineflow.operators.trailing import TrailingAggregate, with_trailing_aggregates
from lineflow.session import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, settings, values


def test_upsert_updates_only_supplied_columns_and_is_idempotent(spark):
    ddl = "id int, team string, sport string, link string"
    existing_df = create_small_df(
        spark, [(1, "old", None, "kept"), (2, "untouched", "x", None)], ddl
    )
    batch_df = create_small_df(
        spark,
        [
            (1, None, "a", 2),
            (1, "stale", "b", 1),
            (3, "early", "c", 1),
            (3, "late", "d", 2),
        ],
        "id int, team string, sport string, step int",
    )
    changes_df = keyed.compact_changes(
        batch_df, ["id"], ["step"], ["team"], set_once=["sport"]
    )
    upserted_df = keyed.upsert(existing_df, changes_df, ["id"], set_once=["sport"])
    assert values(upserted_df, *existing_df.columns) == [
        (1, None, None, "kept"),
        (2, "untouched", "x", None),
        (3, "late", "c", None),
    ]
    assert_same_rows(
        keyed.upsert(upserted_df, changes_df, ["id"], set_once=["sport"]), upserted_df
    )


def test_snapshots_are_deduplicated_unless_a_key_is_null(spark):
    ddl = "book string, last_update timestamp_ntz, step int"
    keys = ["book", "last_update"]
    existing_ts = datetime(2026, 4, 1)
    new_ts = datetime(2026, 4, 2)
    existing_df = create_small_df(
        spark, [("a", existing_ts, 0), ("a", existing_ts, 0), ("a", None, 0)], ddl
    )
    batch = (
        [("a", existing_ts)]
        + [("a", new_ts)] * 2
        + [("a", None)] * 2
        + [(None, new_ts)] * 2
    )
    batch = create_small_df(
        spark, [(*row, step) for step, row in enumerate(batch)], ddl
    )
    assert values(
        keyed.get_new_snapshots(existing_df, batch, keys, ["step"]), "step"
    ) == [1, 3, 4, 5, 6]


def test_serial_ids_follow_sort_order_and_start_above_existing_ids(
    spark, as_on_a_cluster
):
    df = spark.range(500).selectExpr("hash(id) AS step")
    numbered_df = keyed.with_serial_ids(df, "id", 40, ["step"])
    ids = [serial_id for _, serial_id in values(numbered_df, "step", "id")]
    assert ids == sorted(set(ids)) and ids[0] == 41


@pytest.fixture
def lopsided(spark):
    """Skewed DataFrame in which half the rows share one key. Keys and values may be null."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', nullif(string(id % 37), '5')) AS key",
        "nullif(pmod(hash(id), 7), 0) AS value",
    )


def test_skew_safe_windows_match_native_windows(lopsided, as_on_a_cluster):
    order_by = [F.desc_nulls_first("value"), "id"]
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(*order_by)
    value_struct = F.struct("value")
    row_number_cols = {
        "group_size": F.count("*").over(key_window),
        "row_number": F.row_number().over(ordered_window),
    }
    total_cols = {
        "group_total": F.sum("id").over(key_window),
        "running_total": F.sum("id").over(ordered_window),
    }
    lag_cols = {
        "first": F.first(value_struct).over(ordered_window),
        "previous": F.lag(value_struct).over(ordered_window),
    }
    for actual_df, expected_cols in (
        (ordering.with_row_numbers(lopsided, ["key"], order_by), row_number_cols),
        (ordering.with_running_totals(lopsided, ["key"], order_by, "id"), total_cols),
        (
            ordering.with_first_and_previous(lopsided, ["key"], order_by, ["value"]),
            lag_cols,
        ),
    ):
        assert_same_rows(actual_df, lopsided.withColumns(expected_cols))


def test_lookup_uses_skew_join_for_hot_key(spark, as_on_a_cluster):
    ids_df = spark.range(0, 40_000, 1, 8)
    skewed_df = ids_df.selectExpr("IF(id % 4 > 0, 0, id) AS key", "md5(string(id))")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        joined_df = joins.lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 40_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_is_skipped_above_row_limit(spark, monkeypatch):
    df, keys_df = spark.range(10), spark.range(3)
    assert joins.prefilter_by_keys(df, keys_df, "id").count() == 3
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    assert joins.prefilter_by_keys(df, keys_df, "id") is df
    assert joins.broadcast_if_small(keys_df) is keys_df


def test_trailing_aggregates_use_only_earlier_dates(spark, as_on_a_cluster):
    rng = random.Random(2)
    start_date = date(2026, 1, 1)
    appearances = [(rng.randrange(3), rng.randrange(5, 30)) for _ in range(60)] + [
        (0, 12)
    ] * 40
    logs = [
        (player, start_date + timedelta(day), game, rng.choice([None, *range(6)]))
        for game, (player, day) in enumerate(appearances)
    ]
    player_dates = [
        (player, start_date + timedelta(day))
        for player in range(4)
        for day in range(35)
    ]

    def compute_expected_row(player: int, game_date: date) -> dict:
        prior_logs = sorted(
            log[1:] for log in logs if log[0] == player and log[1] < game_date
        )
        last_3_pts, last_10_pts = (
            [pts for *_, pts in prior_logs[-n:] if pts is not None] for n in (3, 10)
        )
        return {
            "player": player,
            "game_date": game_date,
            "mean": statistics.fmean(last_3_pts) if last_3_pts else None,
            "spread": statistics.stdev(last_10_pts) if len(last_10_pts) > 1 else None,
            "rest_days": (game_date - prior_logs[-1][0]).days if prior_logs else None,
        }

    actual_df = with_trailing_aggregates(
        create_small_df(spark, player_dates, "player int, game_date date"),
        create_small_df(spark, logs, "player int, game_date date, game int, pts int"),
        "player",
        ["game"],
        {
            "mean": TrailingAggregate("avg", "pts", 3),
            "spread": TrailingAggregate("stddev_samp", "pts", 10),
        },
    )
    assert_same_rows(
        actual_df, [compute_expected_row(*player_date) for player_date in player_dates]
    )


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(7)
    start_date = date(1969, 6, 1)
    lookup_rows = [
        (rng.randrange(3), start_date + timedelta(rng.randrange(2000)))
        for _ in range(200)
    ]
    facts = []
    for fact_id in range(300):
        valid_from = start_date + timedelta(rng.randrange(2000))
        duration_days = rng.choice(
            [None, -3, 0, 1, 16, 17, 64, 300, 1024, 1025, 2_000_000]
        )
        facts.append(
            (
                fact_id % 3,
                fact_id,
                valid_from,
                valid_from + timedelta(duration_days) if duration_days else None,
            )
        )
    facts.append((0, 300, lookup_rows[0][1], lookup_rows[0][1]))
    joined_df = intervals.join_on_validity_interval(
        create_small_df(spark, lookup_rows, "key int, day date"),
        create_small_df(
            spark, facts, "key int, fact int, valid_from date, valid_until date"
        ),
        "key",
        "day",
    )
    assert values(joined_df, "day", "fact") == sorted(
        (day, fact_id)
        for key, day in lookup_rows
        for fact_key, fact_id, valid_from, valid_until in facts
        if key == fact_key and valid_from <= day < (valid_until or date.max)
    )


def test_interval_join_returns_last_n_facts_with_few_extra_matches(spark):
    rng = random.Random(9)
    start_date = date(2026, 1, 1)
    valid_from_dates = [
        start_date + timedelta(game + rng.choice([1] * 9 + [4, 60]))
        for game in range(400)
    ]
    days = [start_date + timedelta(day) for day in range(500)]
    facts_df = create_small_df(
        spark, enumerate(valid_from_dates), "game int, valid_from date"
    )
    facts_df = intervals.with_last_n_valid_until(
        facts_df.withColumn("key", F.lit(0)), "key", ["game"], 5
    )
    lookup_df = create_small_df(spark, [(0, day) for day in days], "key int, day date")
    matched_pairs = set(
        values(
            intervals.join_on_validity_interval(lookup_df, facts_df, "key", "day"),
            "day",
            "game",
        )
    )
    required_pairs = {
        (day, game)
        for day in days
        for game in [g for g in range(400) if valid_from_dates[g] <= day][-5:]
    }
    assert required_pairs <= matched_pairs and len(matched_pairs) < 1.2 * len(
        required_pairs
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(200)] + [(500, n) for n in range(501, 700)]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(90)]
    components_df = connected_components(
        create_small_df(spark, edges + edges[:9], "node int, other int")
    )
    actual = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(sorted(nodes) for _, nodes in actual) == [
        sorted(component) for component in expected
    ]


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(
        create_small_df(spark, [(1, 1)], "node int, other int")
    ).isEmpty()
