"""Queries that parse raw API responses without loading them into the normalized tables."""

from pyspark.sql import DataFrame, SparkSession

from lineflow.plans import mlb_stats
from lineflow.queries.context import read, create_scratch_warehouse
from lineflow.sources import market_feed, mlb_feed, nba_feed, raw_log
from lineflow.sources.raw_log import ARRIVAL_ORDER
from lineflow.sports import get_market_endpoints
from lineflow.tables import GAMES, RAW_RESPONSES


def latest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful response for each distinct request."""
    return raw_log.get_latest_payloads(*read(spark, data_dir, RAW_RESPONSES))


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, usable and unreadable calls per endpoint; flag required ones with no data."""
    return raw_log.summarize_endpoint_health(*read(spark, data_dir, RAW_RESPONSES))


def flatten_game_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw odds payloads into one typed row per moneyline, spread or total quote."""
    quotes = market_feed.parse_game_quotes(
        *read(spark, data_dir, RAW_RESPONSES), get_market_endpoints("odds")
    )
    return _drop_arrival_order(quotes)


def flatten_player_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw player prop payloads into one typed row per quote."""
    (raw_responses,) = read(spark, data_dir, RAW_RESPONSES)
    return _drop_arrival_order(
        market_feed.parse_prop_quotes(
            raw_responses, get_market_endpoints("player_props")
        )
    )


def unknown_game_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games referenced by raw quotes or scores but missing from the games table."""
    return market_feed.find_unknown_games(*read(spark, data_dir, RAW_RESPONSES, GAMES))


def mlb_final_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed MLB games, flagging whether each has a boxscore."""
    return mlb_feed.final_games(*read(spark, data_dir, RAW_RESPONSES)).drop(
        *ARRIVAL_ORDER
    )


def mlb_batter_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one batting line per player and completed game, and report missing boxscores."""
    with create_scratch_warehouse(spark, data_dir).transaction() as warehouse:
        raw_responses = warehouse.read(RAW_RESPONSES)
        games = mlb_stats.checked_games(mlb_feed.final_games(raw_responses))
        mlb_stats.report_missing_boxscores(warehouse, games)
    return mlb_feed.batter_lines(mlb_feed.batting_entries(raw_responses), games).drop(
        *ARRIVAL_ORDER
    )


def nba_player_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge base and advanced measures into one typed log per NBA player and game."""
    entries = nba_feed.player_log_entries(*read(spark, data_dir, RAW_RESPONSES))
    return nba_feed.merge_player_log_entries(entries).drop(*ARRIVAL_ORDER)


def _drop_arrival_order(quotes: DataFrame) -> DataFrame:
    return quotes.selectExpr("response_id", f"* EXCEPT ({', '.join(ARRIVAL_ORDER)})")
