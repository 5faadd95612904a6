"""Test that batch lookups scan little of a large history table and never shuffle it."""

import re

import pytest

from lineflow import tables
from lineflow.operators import joins
from lineflow.plans import intake, upkeep
from lineflow.sources import buckets
from lineflow.sources.warehouse import Warehouse
from tests.support import count_scanned_rows, settings, values

BATTERS_PER_GAME = 20


def make_batter_logs_df(spark, first_game: int, num_games: int):
    """Build ``BATTERS_PER_GAME`` batter logs for each of ``num_games`` consecutive games."""
    return spark.range(
        BATTERS_PER_GAME * first_game, BATTERS_PER_GAME * (first_game + num_games)
    ).selectExpr(
        "id AS log_id",
        f"id % {BATTERS_PER_GAME} AS player_id",
        f"string(100000 + id div {BATTERS_PER_GAME}) AS mlb_game_pk",
        "'2026' AS season",
        "DATE '2026-04-01' AS game_date",
        "TIMESTAMP_NTZ '2026-04-02 00:00:00' AS fetched_at",
    )


def append(warehouse: Warehouse, table: tables.Table, df) -> None:
    with warehouse.transaction():
        warehouse.append(table, df)


def test_filter_new_keys_does_not_shuffle_existing_table(spark, house, as_on_a_cluster):
    append(house, tables.BATTER_LOGS, make_batter_logs_df(spark, 0, 600))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        append(house, tables.BATTER_LOGS, make_batter_logs_df(spark, 600, 10))
    new_df = intake.filter_new_keys(
        house, tables.BATTER_LOGS, make_batter_logs_df(spark, 5, 607)
    )
    assert sorted(row.log_id for row in new_df.collect()) == list(range(12_200, 12_240))

    plan = new_df.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert plan.index("Exchange") < plan.index("Range") < plan.index("FileScan")


@pytest.mark.parametrize(
    "read_in_place", [False, True], ids=["written", "starting rows"]
)
def test_existing_keys_are_not_broadcast_even_when_files_are_small(
    spark, tmp_path, read_in_place
):
    warehouse = Warehouse(spark, tmp_path)
    existing_df = make_batter_logs_df(spark, 0, 600)
    if read_in_place:
        existing_df.write.parquet(f"{tmp_path}/{tables.BATTER_LOGS.name}.parquet")
    else:
        append(warehouse, tables.BATTER_LOGS, existing_df)
    new_df = intake.filter_new_keys(
        warehouse, tables.BATTER_LOGS, make_batter_logs_df(spark, 5, 597)
    )
    assert sorted(row.log_id for row in new_df.collect()) == list(range(12_000, 12_040))

    plan = new_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("BroadcastHashJoin.*LeftAnti", plan)


@pytest.mark.parametrize(
    ("table", "buckets_read"),
    [(tables.SEEN_BATTING, 1), (tables.BATTER_LOGS, 8)],
    ids=["1", "all"],
)
def test_game_lookup_scans_at_most_one_page_per_bucket_as_history_grows(
    spark, house, table, buckets_read
):
    batch_df = make_batter_logs_df(spark, 77, 1)
    for num_games in (2_000, 16_000):
        with house.transaction():
            history_df = house.replace(table, make_batter_logs_df(spark, 0, num_games))
        pruned_df = joins.prune_by_batch_values(history_df, batch_df, "mlb_game_pk")
        assert pruned_df.count() == BATTERS_PER_GAME
        assert count_scanned_rows(pruned_df) <= buckets_read * buckets.PAGE_ROWS


def test_game_lookup_does_not_scan_other_weeks(spark, house):
    games_df = spark.range(4000).selectExpr(
        "md5(string(id)) AS game_id",
        "timestampadd(WEEK, int(id % 20), TIMESTAMP_NTZ '2026-01-05 00:00:00') AS commence_time",
    )
    append(house, tables.GAMES, games_df)
    assert (
        count_scanned_rows(
            joins.prune_by_batch_values(
                house.read(tables.GAMES), games_df.limit(1), "game_id"
            )
        )
        == 200
    )


def test_bucketed_tables_handle_special_partition_values_rollback_and_catalog_reset(
    spark, house
):
    seasons = ["", "2026", "it's \\ 50%/a=b"]
    logs_df = make_batter_logs_df(spark, 0, 3).replace(
        ["100000", "100001", "100002"], seasons, "mlb_game_pk"
    )
    append(house, tables.BATTER_LOGS, logs_df.withColumn("season", logs_df.mlb_game_pk))
    append(house, tables.BATTER_LOGS, logs_df.limit(0))
    with pytest.raises(InterruptedError), house.transaction():
        assert house.append(tables.BATTER_LOGS, logs_df).count() == 3 * BATTERS_PER_GAME
        raise InterruptedError

    table_path = f"{house.location}/{tables.BATTER_LOGS.name}"
    spark.sql(
        f"DROP TABLE {buckets.get_catalog_table_name(tables.BATTER_LOGS, table_path, 8)}"
    )
    reopened_warehouse = Warehouse(spark, house.location)
    assert values(reopened_warehouse.read(tables.BATTER_LOGS), "season") == sorted(
        seasons * BATTERS_PER_GAME
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        compacted_df = upkeep.compact(reopened_warehouse, tables.BATTER_LOGS)
    assert compacted_df.selectExpr("input_file_name()").distinct().count() == 2 * len(
        seasons
    )
