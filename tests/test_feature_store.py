from datetime import date, datetime

import pytest

from lineflow.plans.feature_store import (
    backfill_features,
    daily_features,
    refresh_labels,
)
from lineflow.sources.archives import read_training_history
from lineflow.sports import MLB, NBA
from lineflow.tables import BATTER_LOGS, GAMES, PLAYER_LOGS, PLAYER_PROPS
from tests.support import overwrite_table, values


def march_date(day: int) -> date:
    return date(2026, 3, day)


def write_player_points(house, points_by_day: dict[int, int]) -> None:
    logs = [
        {"nba_game_id": str(d), "game_date": march_date(d), "pts": pts}
        for d, pts in points_by_day.items()
    ]
    overwrite_table(
        house, PLAYER_LOGS, logs, player_id=7, season="2025-26", matchup="AVO vs. BRE"
    )


@pytest.fixture
def quoted(house):
    """Warehouse with one player's points props for 10 March (played) and 12 March (not yet played)."""
    games = [
        {"game_id": f"g{d}", "commence_time": datetime(2026, 3, d, 23)}
        for d in (10, 12)
    ]
    overwrite_table(house, GAMES, games)
    snapshots = [
        {"game_id": "g10", "point": 25, "price": 100, "last_update": None},
        {
            "game_id": "g10",
            "point": 23.5,
            "price": -110,
            "last_update": datetime(2026, 3, 9),
        },
        {"game_id": "g10", "point": 99, "outcome": "Under"},
        {"game_id": "g12", "point": 24.5},
    ]
    prop_defaults = {
        "outcome": "Over",
        "prop_type": "player_points",
        "nba_player_id": 7,
    }
    overwrite_table(house, PLAYER_PROPS, snapshots, **prop_defaults)
    write_player_points(house, {4: 20, 8: 30, 10: 25})
    return house


def test_current_game_stats_do_not_leak_into_features(quoted):
    (row,) = daily_features(quoted, NBA, march_date(10)).collect()
    assert (row.line, row.line_movement, row.implied_prob_over) == (25, 1.5, 0.5)
    assert (row.rolling_avg_5g, row.rest_days, row.is_home) == (25, 2, True)
    assert row.rolling_std_10g == pytest.approx(50**0.5)
    assert (row.actual_stat_value, row.actual_result) == (25, 0)


def test_backfill_builds_only_missing_dates(quoted):
    initial_files = set(daily_features(quoted, NBA, march_date(12)).inputFiles())
    assert daily_features(quoted, NBA, march_date(11)).isEmpty()
    report_df = backfill_features(quoted, NBA)
    assert values(report_df, *report_df.columns) == [
        (march_date(10), "written", 1, 1),
        (march_date(11), "no_data", 0, 0),
        (march_date(12), "skipped", 1, 0),
    ]
    assert initial_files < set(quoted.read(NBA.features).inputFiles())

    write_player_points(quoted, {10: 25, 12: 31})
    assert values(backfill_features(quoted, NBA, march_date(12)), "labelled_rows") == [
        0
    ]
    refreshed_df = backfill_features(quoted, NBA, refresh_unlabelled=True).filter(
        "feature_rows = 1"
    )
    assert values(refreshed_df, "date_status", "labelled_rows") == [
        ("skipped", 1),
        ("written", 1),
    ]

    write_player_points(quoted, {10: 1, 12: 2})
    backfill_features(quoted, NBA, rebuild_from=march_date(12))
    assert values(quoted.read(NBA.features), "actual_stat_value") == [2, 25]


def test_refresh_labels_uses_stored_line_and_preserves_other_partitions(quoted):
    backfill_features(quoted, NBA)
    initial_files = set(quoted.read(NBA.features).inputFiles())
    overwrite_table(quoted, PLAYER_PROPS, [])
    write_player_points(quoted, {10: 99, 12: 25})
    assert values(refresh_labels(quoted, NBA, march_date(12)), "label_status") == [
        "kept",
        "open",
    ]
    for expected_status in ("labelled", "kept"):
        refreshed_df = refresh_labels(quoted, NBA, march_date(13))
        assert values(
            refreshed_df, "line", "rolling_avg_5g", "actual_result", "label_status"
        ) == [
            (24.5, 25, 1, expected_status),
            (25, 25, 0, "kept"),
        ]
    assert len(initial_files & set(quoted.read(NBA.features).inputFiles())) == 1


def test_doubleheader_stats_are_summed(quoted):
    prop_defaults = {"outcome": "Over", "prop_type": "batter_hits", "mlb_player_id": 7}
    overwrite_table(
        quoted, PLAYER_PROPS, [{"game_id": "g10", "point": 1.5}], **prop_defaults
    )
    logs = [
        {"mlb_game_pk": str(game_pk), "hits": hits}
        for game_pk, hits in enumerate([1, None, 1])
    ]
    overwrite_table(
        quoted, BATTER_LOGS, logs, player_id=7, season="2026", game_date=march_date(10)
    )
    features_df = daily_features(quoted, MLB, march_date(10))
    assert values(
        features_df, "actual_stat_value", "actual_result", "rolling_avg_5g"
    ) == [(2, 1, None)]
    assert quoted.read(NBA.features).isEmpty()


def test_training_history_resolves_columns_by_name(spark, quoted, tmp_path):
    backfill_features(quoted, NBA)
    features_df = quoted.read(NBA.features)
    history_dir = f"{tmp_path}/history"
    features_df.select(*reversed(features_df.columns)).drop("rest_days").write.parquet(
        history_dir
    )
    features_df.write.parquet(history_dir, mode="append")
    history_df = read_training_history(spark, history_dir)
    assert values(history_df, "line", "rest_days") == [(25, None), (25, 2)]
