"""Queries for line movement and bookmaker pricing."""

from pyspark.sql import DataFrame, SparkSession

from lineflow.operators import lines
from lineflow.queries.context import read
from lineflow.tables import GAMES, ODDS, PLAYER_PROPS, RECOMMENDATIONS, SCORES


def prop_line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening line, closing line, movement and implied probability per prop series."""
    return lines.prop_line_movement(*read(spark, data_dir, PLAYER_PROPS))


def game_line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price or point change in the moneyline, spread and total markets."""
    return lines.detect_game_line_changes(*read(spark, data_dir, ODDS))


def bookmaker_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bookmaker's margin per prop type, which a betting edge must overcome."""
    return lines.compute_bookmaker_margins(*read(spark, data_dir, PLAYER_PROPS))


def best_closing_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus closing line and best available Over for each player prop."""
    return lines.find_best_closing_offers(*read(spark, data_dir, PLAYER_PROPS, GAMES))


def closing_spread_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each bookmaker's closing spread and total against the final score."""
    return lines.compute_closing_spread_results(
        *read(spark, data_dir, ODDS, GAMES, SCORES)
    )


def pick_closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pick's closing line value, showing whether the market moved in its favor."""
    return lines.compute_closing_line_value(
        *read(spark, data_dir, RECOMMENDATIONS, PLAYER_PROPS, GAMES)
    )
