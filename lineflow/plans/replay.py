"""Rebuild the normalised tables by replaying the raw log."""

from pyspark.sql import DataFrame

from lineflow import tables
from lineflow.plans import (
    intake,
    markets,
    mlb_stats,
    nba_stats,
    prop_tally,
    rosters,
    summaries,
)
from lineflow.session import materialize, run_concurrently
from lineflow.sources import market_feed, mlb_feed
from lineflow.sources.raw_log import REQUIRED_ENDPOINTS
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import SPORTS, get_market_endpoints

_LOAD_STATE_TABLES = (
    tables.LOADED_RESPONSES,
    tables.PARSED_RESPONSES,
    tables.QUARANTINE,
    tables.SEEN_LISTINGS,
    tables.SEEN_BATTING,
    tables.WAITING_PLAYER_LOGS,
    tables.WAITING_BATTER_LOGS,
)


def replay_raw_log(house: Warehouse) -> DataFrame:
    """Rebuild the NBA and MLB tables from scratch, e.g. after data loss or a parser fix.

    Readers see the old tables until the whole rebuild commits. Returns the row count per table.
    """
    with house.transaction():
        raw_df = house.read(tables.RAW_RESPONSES)
        for table in (*tables.NORMALIZED_TABLES, *_LOAD_STATE_TABLES):
            intake.reset_table(house, table)
        prop_tally.clear_summaries(house)
        run_concurrently(
            house.spark,
            lambda: _replay_markets(house, raw_df),
            lambda: _replay_statistics(house, raw_df),
            lambda: intake.quarantine_unparseable(house, raw_df, REQUIRED_ENDPOINTS),
        )
    rebuilt_dfs = {table.name: house.read(table) for table in tables.NORMALIZED_TABLES}
    return summaries.row_counts(rebuilt_dfs, "table_name", "row_count")


def _replay_markets(house: Warehouse, raw_df: DataFrame) -> None:
    markets.load_games(
        house, market_feed.parse_event_listings(raw_df, get_market_endpoints("events"))
    )
    run_concurrently(
        house.spark,
        lambda: markets.take_unseen(
            house, raw_df, get_market_endpoints("odds", "player_props")
        ),
        lambda: markets.load_odds(
            house, market_feed.parse_game_quotes(raw_df, get_market_endpoints("odds"))
        ),
        lambda: markets.load_props(
            house,
            market_feed.parse_prop_quotes(raw_df, get_market_endpoints("player_props")),
        ),
        lambda: markets.load_scores(
            house,
            market_feed.parse_score_reports(raw_df, get_market_endpoints("scores")),
        ),
    )


def _replay_statistics(house: Warehouse, raw_df: DataFrame) -> None:
    final_games_df, *_ = run_concurrently(
        house.spark,
        lambda: materialize(mlb_feed.final_games(raw_df)),
        lambda: [rosters.load_teams(house, raw_df, sport) for sport in SPORTS],
        lambda: rosters.load_nba_players(house, raw_df, active_only=False),
    )

    def load_mlb_players_and_logs() -> None:
        rosters.load_mlb_players(house, raw_df)
        mlb_stats.load_batter_logs(
            house, mlb_feed.parse_boxscores(raw_df), final_games_df
        )

    run_concurrently(
        house.spark,
        load_mlb_players_and_logs,
        lambda: nba_stats.load_player_logs(house, raw_df),
        lambda: nba_stats.load_team_logs(house, raw_df, known_only=True),
        lambda: nba_stats.load_season_stats(house, raw_df, known_only=True),
    )
