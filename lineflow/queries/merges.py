"""Queries that run a single load stage, merging one feed into its target table."""

from pyspark.sql import DataFrame, SparkSession

from lineflow.operators.joins import flag_matches
from lineflow.plans import markets, nba_stats, rosters
from lineflow.queries.context import create_scratch_warehouse
from lineflow.sources import market_feed
from lineflow.sports import MLB, NBA, SPORTS, get_market_endpoints
from lineflow.tables import GAMES, PLAYERS, RAW_RESPONSES, TEAM_LOGS, TEAMS


def games_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert NBA and MLB event listings and return all games, flagging inserted rows."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        existing_games = warehouse.read(GAMES)
        listings = market_feed.parse_event_listings(
            warehouse.read(RAW_RESPONSES), get_market_endpoints("events")
        )
        games = markets.load_games(warehouse, listings)
    return flag_matches(games, existing_games, GAMES.key, "was_stored").selectExpr(
        *GAMES.types, "NOT was_stored AS is_new"
    )


def scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert NBA and MLB score reports from the raw log and return all scores."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        reports = market_feed.parse_score_reports(
            warehouse.read(RAW_RESPONSES), get_market_endpoints("scores")
        )
        return markets.load_scores(warehouse, reports)


def odds_append_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append NBA and MLB game quotes to the odds table and return the inserted snapshots."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        quotes = market_feed.parse_game_quotes(
            warehouse.read(RAW_RESPONSES), get_market_endpoints("odds")
        )
        inserted_odds = markets.load_odds(warehouse, quotes)
    return inserted_odds.selectExpr("response_id", "* EXCEPT (odds_id, response_id)")


def teams_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert NBA and MLB teams from the raw log and return all teams."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        for sport in SPORTS:
            rosters.load_teams(warehouse, warehouse.read(RAW_RESPONSES), sport)
    return warehouse.read(TEAMS)


def nba_players_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert active NBA rosters from the raw log and return all NBA players."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        rosters.load_nba_players(
            warehouse, warehouse.read(RAW_RESPONSES), active_only=True
        )
    return rosters.read_for_sport(warehouse, PLAYERS, NBA).drop(
        "sport", "bats", "throws"
    )


def mlb_players_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert MLB rosters for every season in the raw log and return all MLB players."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        rosters.load_mlb_players(warehouse, warehouse.read(RAW_RESPONSES))
    return rosters.read_for_sport(warehouse, PLAYERS, MLB).drop("sport")


def team_season_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the ratings for each NBA team and season."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        return nba_stats.load_season_stats(warehouse, warehouse.read(RAW_RESPONSES))


def team_logs_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new NBA team game logs and return the full table, flagging inserted rows."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        inserted_logs = nba_stats.load_team_logs(
            warehouse, warehouse.read(RAW_RESPONSES)
        )
    return flag_matches(
        warehouse.read(TEAM_LOGS), inserted_logs, ["log_id"], "is_new"
    ).selectExpr(
        "team_id", "nba_game_id", "* EXCEPT (log_id, team_id, nba_game_id, fetched_at)"
    )


def player_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load NBA player logs and return each entry's status: inserted, duplicate or reject reason."""
    return nba_stats.audited_player_log_load(create_scratch_warehouse(spark, data_dir))
