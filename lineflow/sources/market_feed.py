"""Parse the odds provider's event, quote and score feeds into typed rows.

All functions support both batch and streaming DataFrames. Rows include the arrival order columns.
Validated rows also include a rejection ``reason``, which is null for valid rows.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs
from lineflow.functions.parsing import (
    parse_int,
    parse_boolean,
    round_to_hundredths,
    parse_utc_timestamp,
)
from lineflow.sources.raw_log import (
    ARRIVAL_ORDER,
    explode_nested,
    explode_entries,
    string_fields_ddl,
)
from lineflow.sports import MARKET_FEEDS, get_market_endpoints

# Game-level markets; all other markets are player props.
GAME_MARKETS = ("h2h", "spreads", "totals")

_EVENT_SCHEMA = string_fields_ddl(
    "id", "sport_key", "commence_time", "home_team", "away_team"
)
_OUTCOME_SCHEMA = string_fields_ddl("name", "description", "price", "point")
_MARKET_SCHEMA = (
    f"key: string, last_update: string, outcomes: array<struct<{_OUTCOME_SCHEMA}>>"
)
_BOOKMAKER_SCHEMA = f"key: string, markets: array<struct<{_MARKET_SCHEMA}>>"
_GAME_ODDS_SCHEMA = f"id: string, bookmakers: array<struct<{_BOOKMAKER_SCHEMA}>>"
_GAME_SCORE_SCHEMA = (
    string_fields_ddl("id", "home_team", "away_team", "completed", "last_update")
    + ", scores: array<struct<name: string, score: string>>"
)


def parse_event_listings(raw: DataFrame, endpoints: Collection[str]) -> DataFrame:
    """Parse and validate event responses, returning one row per game listing."""
    listings = explode_entries(raw, endpoints, _EVENT_SCHEMA).select(
        *parse_exprs("entry.id AS game_id", "entry.sport_key AS sport"),
        "entry.home_team",
        "entry.away_team",
        parse_utc_timestamp("entry.commence_time").alias("commence_time"),
        *ARRIVAL_ORDER,
    )
    return listings.selectExpr(
        "*",
        """CASE WHEN game_id IS NULL THEN 'missing_key'
                WHEN sport IS NULL OR home_team IS NULL OR away_team IS NULL THEN 'missing_value'
                WHEN commence_time IS NULL THEN 'bad_date' END AS reason""",
    )


def parse_game_quotes(raw: DataFrame, endpoints: Collection[str]) -> DataFrame:
    """Return one row per quoted outcome of a moneyline, spread or total market."""
    return _parse_quotes(raw, endpoints, on_games=True).selectExpr(
        "game_id",
        "bookmaker",
        "market AS market_type",
        "name AS outcome_name",
        "price",
        "point",
        "last_update",
        *ARRIVAL_ORDER,
    )


def parse_prop_quotes(raw: DataFrame, endpoints: Collection[str]) -> DataFrame:
    """Return one row per quoted outcome of a player prop market."""
    return _parse_quotes(raw, endpoints, on_games=False).selectExpr(
        "game_id",
        "bookmaker",
        "market AS prop_type",
        "description AS player_name",
        "name AS outcome",
        "price",
        "point",
        "last_update",
        *ARRIVAL_ORDER,
    )


def parse_score_reports(raw: DataFrame, endpoints: Collection[str]) -> DataFrame:
    """Return one row per score report, matching home and away scores by team name."""
    home_scores = "filter(entry.scores, s -> s.name = entry.home_team)"
    away_scores = "filter(entry.scores, s -> s.name = entry.away_team AND NOT s.name <=> entry.home_team)"
    return explode_entries(raw, endpoints, _GAME_SCORE_SCHEMA).select(
        F.col("entry.id").alias("game_id"),
        parse_int(F.expr(f"try_element_at({home_scores}, -1).score")).alias(
            "home_score"
        ),
        parse_int(F.expr(f"try_element_at({away_scores}, -1).score")).alias(
            "away_score"
        ),
        parse_boolean("entry.completed").alias("completed"),
        parse_utc_timestamp("entry.last_update").alias("last_update"),
        *ARRIVAL_ORDER,
    )


def find_unknown_games(raw: DataFrame, games: DataFrame) -> DataFrame:
    """Return games referenced by quotes or scores but missing from ``games``, per endpoint.

    ``announced`` indicates whether the game appears in an events feed.
    """
    is_event = F.col("endpoint").isin(get_market_endpoints("events"))
    game_references = (
        explode_entries(
            raw, get_market_endpoints(*MARKET_FEEDS), string_fields_ddl("id")
        )
        .filter("entry.id IS NOT NULL")
        .groupBy(F.col("entry.id").alias("game_id"), "endpoint")
        .agg(
            *parse_exprs(
                "count(*) AS entries",
                "min(fetched_at) AS first_seen",
                "max(fetched_at) AS last_seen",
            )
        )
    )
    return (
        game_references.withColumn(
            "announced", F.max(is_event).over(Window.partitionBy("game_id"))
        )
        .filter(~is_event)
        .join(games, "game_id", "left_anti")
    )


def _parse_quotes(
    raw: DataFrame, endpoints: Collection[str], on_games: bool
) -> DataFrame:
    games = explode_entries(raw, endpoints, _GAME_ODDS_SCHEMA).filter(
        "entry.id IS NOT NULL"
    )
    bookmakers = explode_nested(games, "bookmakers", F.col("entry.id").alias("game_id"))
    markets = explode_nested(
        bookmakers, "markets", F.col("entry.key").alias("bookmaker")
    )
    outcomes = explode_nested(
        markets.filter(F.col("entry.key").isin(*GAME_MARKETS) == on_games),
        "outcomes",
        F.col("entry.key").alias("market"),
        parse_utc_timestamp("entry.last_update").alias("last_update"),
    )
    return outcomes.select(
        "*",
        "entry.name",
        "entry.description",
        round_to_hundredths("entry.price").alias("price"),
        round_to_hundredths("entry.point").alias("point"),
    )
