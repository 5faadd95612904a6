"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import json
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from lineflow import tables
from lineflow.plans import upkeep
from lineflow.streaming import loads, monitors
from tests.payloads import make_boxscore, make_api_call, make_event, make_schedule
from tests.support import make_table_df, overwrite_table, values

TODAY = date(2026, 4, 12)


def stream_batches_with_restart(
    path: str, input_dir: Path, run_stream: Callable[[], DataFrame]
) -> DataFrame:
    """Stream a Parquet file's rows as three shuffled files, restarting after the second.

    The second batch's checkpoint commit is deleted to simulate a failure just before it committed.
    """
    rows = pq.read_table(path)
    index_chunks = np.array_split(np.random.default_rng(7).permutation(len(rows)), 3)
    input_dir.mkdir()
    for batch_id, row_indices in enumerate(index_chunks):
        if batch_id == 2:
            run_stream()
            for commit_file in input_dir.parent.glob(
                "warehouse/_streams/*/commits/*1*"
            ):
                commit_file.unlink()
        pq.write_table(rows.take(row_indices), input_dir / f"{batch_id}.parquet")
    return run_stream()


def stream_calls_incrementally(
    spark, input_dir: Path, calls: list[dict], run_stream: Callable[[], DataFrame]
):
    """Append API calls to the input directory one at a time, yielding the stream result after each."""
    for response_id, call in enumerate(calls, 1):
        response_df = make_table_df(
            spark, tables.RAW_RESPONSES, [call], response_id=response_id
        )
        response_df.write.parquet(str(input_dir), mode="append")
        yield run_stream()


def test_late_arriving_poll_updates_only_first_seen_columns(spark, house, tmp_path):
    overwrite_table(house, tables.GAMES, [{"game_id": "stored", "nba_game_id": "007"}])
    game_ids = ("new", "stored")
    calls = [
        make_api_call(
            "events",
            [
                make_event(game_id, home_team=label, sport_key=label)
                for game_id in game_ids
            ],
            minute,
        )
        for label, minute in (("newer", 5), ("older", 0))
    ]
    input_dir = tmp_path / "inbox"
    *_, games = stream_calls_incrementally(
        spark, input_dir, calls, lambda: loads.stream_games(house, input_dir)
    )
    assert values(
        games, "game_id", "home_team", "sport", "nba_game_id", "last_response_id"
    ) == [
        ("new", "newer", "older", None, 1),
        ("stored", "newer", None, "007", 1),
    ]


def test_batch_rewrites_only_old_and_new_week_partitions_of_its_games(
    spark, house, tmp_path
):
    start_times = (datetime(2026, 1, 1) + timedelta(weeks=i % 20) for i in range(200))
    existing_games = [
        {"game_id": str(i), "commence_time": start}
        for i, start in enumerate(start_times)
    ]
    overwrite_table(house, tables.GAMES, existing_games)
    files_before = set(house.read(tables.GAMES).inputFiles())
    input_dir = tmp_path / "inbox"
    calls = [
        make_api_call(
            "events", [make_event("7"), *(make_event(f"new {i}") for i in range(50))]
        )
    ]
    (games,) = stream_calls_incrementally(
        spark, input_dir, calls, lambda: loads.stream_games(house, input_dir)
    )
    upserted_ids = values(games.dropna(subset="home_team"), "game_id")
    assert (games.count(), len(upserted_ids), upserted_ids[0]) == (250, 51, "7")
    assert (
        len(files_before & set(house.read(tables.GAMES).inputFiles()))
        == len(files_before) - 2
        == 18
    )


def test_compacting_summary_files_does_not_duplicate_keys(house):
    batch = make_table_df(
        house.spark, tables.HOURLY_QUOTES, [{"bookmaker": "any", "quotes": 1}]
    )
    with house.transaction():
        for batch_id in range(2):
            monitors.HOURLY_SUMMARIES.add(house, batch, batch_id)
    upkeep.compact(house, tables.HOURLY_QUOTES)
    assert values(monitors.HOURLY_SUMMARIES.read(house), "quotes") == [2]


def test_batter_logs_are_deferred_until_schedule_arrives_and_keep_earliest_record(
    spark, house, tmp_path
):
    players = [{"player_id": 7}, {"player_id": 8}]
    overwrite_table(house, tables.PLAYERS, players, sport="MLB", full_name="Abo Keth")
    existing_log = {
        "player_id": 8,
        "mlb_game_pk": "1",
        "hits": 0,
        "game_date": date(2026, 4, 10),
    }
    overwrite_table(house, tables.BATTER_LOGS, [existing_log], season="2026")
    calls = [
        make_boxscore(
            1, {"a": (7, 4, 2), "stored": (8, 4, 2), "unknown": (9, 4, 2)}, {}, minute=5
        ),
        make_schedule("2026-04-10", (1, "Final"), minute=5),
        make_boxscore(1, {"a": (7, "4.0", "1.0")}, {}),
        make_schedule("2026-04-09", (1, "Final")),
    ]
    input_dir = tmp_path / "inbox"
    results = stream_calls_incrementally(
        spark, input_dir, calls, lambda: loads.stream_batter_logs(house, input_dir)
    )
    actual = [
        [(row.hits, row.game_date.day) for row in added_df.collect()]
        for added_df in results
    ]
    assert actual == [[], [(2, 10)], [(1, 10)], [(1, 9)]]
    assert values(house.read(tables.BATTER_LOGS), "player_id", "hits") == [
        (7, 1),
        (8, 0),
    ]
    assert values(house.read(tables.QUARANTINE), "entity_id") == ["9"]
