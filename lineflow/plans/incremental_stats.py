"""Incrementally load NBA and MLB statistics from unprocessed responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.plans import intake, nba_stats, player_logs, responses, rosters, summaries
from lineflow.plans.responses import Delivery
from lineflow.session import materialize, run_concurrently, create_small_df
from lineflow.sources import mlb_feed, nba_feed, raw_log
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import MLB, NBA
from lineflow.tables import (
    BATTER_LOGS,
    PLAYER_LOGS,
    PLAYERS,
    RAW_RESPONSES,
    TEAM_LOGS,
    TEAM_SEASON_STATS,
    TEAMS,
    WAITING_BATTER_LOGS,
    WAITING_PLAYER_LOGS,
    Table,
)

# Source endpoints for each target table.
FEEDS = {
    TEAMS: (nba_feed.TEAM_LISTS, mlb_feed.TEAM_LISTS),
    PLAYERS: (nba_feed.ROSTERS, mlb_feed.ROSTERS),
    TEAM_LOGS: (nba_feed.TEAM_RESULTS,),
    TEAM_SEASON_STATS: (nba_feed.TEAM_RATINGS,),
    PLAYER_LOGS: (nba_feed.BOXSCORES,),
    BATTER_LOGS: (mlb_feed.SCHEDULES, mlb_feed.BOXSCORES),
}

_REPORT_SCHEMA = """table_name string, responses bigint, rows_added bigint, rows_after bigint,
    rows_waiting bigint"""


def load_new_statistics(house: Warehouse) -> DataFrame:
    """Load all unprocessed statistics responses, regardless of sport, season or date.

    Logs for unknown players are deferred to a later run. Returns one row per table with the number
    of new usable ``responses``, ``rows_added``, ``rows_after`` and ``rows_waiting``.
    """
    endpoints = [
        endpoint for table_endpoints in FEEDS.values() for endpoint in table_endpoints
    ]
    with house.transaction():
        calls_df = raw_log.filter_successful(house.read(RAW_RESPONSES), endpoints)
        counts_before, batch = run_concurrently(
            house.spark,
            lambda: _count_table_rows({table: house.read(table) for table in FEEDS}),
            lambda: responses.take_new(house, calls_df),
        )
        run_concurrently(
            house.spark,
            lambda: _load_players_and_logs(house, batch),
            lambda: nba_stats.update_team_logs(house, batch),
            lambda: nba_stats.update_season_stats(house, batch),
        )
    pending_dfs = {
        PLAYER_LOGS: house.read(WAITING_PLAYER_LOGS).filter("measure = 'Base'"),
        BATTER_LOGS: house.read(WAITING_BATTER_LOGS),
    }
    counts_after = _count_table_rows({table: house.read(table) for table in FEEDS})
    pending_counts = _count_table_rows(pending_dfs)
    response_counts = {
        table: sum(batch.usable[endpoint] for endpoint in FEEDS[table])
        for table in FEEDS
    }
    report_rows = [
        (
            table.name,
            response_counts[table],
            row_count - counts_before[table],
            row_count,
            pending_counts.get(table, 0),
        )
        for table, row_count in counts_after.items()
    ]
    return create_small_df(house.spark, report_rows, _REPORT_SCHEMA)


def _load_players_and_logs(house: Warehouse, batch: Delivery) -> None:
    def load_nba_logs() -> None:
        entries_df = materialize(nba_feed.player_log_entries(batch.calls))
        players_df = rosters.read_for_sport(house, PLAYERS, NBA)
        run_concurrently(
            house.spark,
            lambda: player_logs.add_basketball_logs(
                house, intake.filter_valid(entries_df), players_df
            ),
            lambda: intake.quarantine_invalid(
                house, PLAYER_LOGS, entries_df, "player_id"
            ),
        )

    schedule_games_df, boxscore_games_df, _ = run_concurrently(
        house.spark,
        lambda: player_logs.note_schedules(house, batch.calls),
        lambda: player_logs.note_boxscores(house, batch.calls),
        lambda: [rosters.update_rosters(house, batch, sport) for sport in (NBA, MLB)],
    )
    run_concurrently(
        house.spark,
        load_nba_logs,
        lambda: player_logs.add_batting_lines(
            house, schedule_games_df.union(boxscore_games_df), F.lit(True)
        ),
    )


def _count_table_rows(dfs_by_table: Mapping[Table, DataFrame]) -> dict[Table, int]:
    dfs_by_name = {table.name: df for table, df in dfs_by_table.items()}
    counts = dict(summaries.row_counts(dfs_by_name, "name", "size").collect())
    return {table: counts[table.name] for table in dfs_by_table}
