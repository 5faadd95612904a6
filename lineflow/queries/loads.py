"""Queries that run the daily loads, backfills and raw log replay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lineflow.plans import markets, mlb_stats, nba_stats, replay
from lineflow.queries.context import NBA_SEASON, RUN_DATE, create_scratch_warehouse
from lineflow.sports import MLB, NBA


def nba_odds_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily NBA market load and return every game with its quote counts and score."""
    return markets.daily_market_load(create_scratch_warehouse(spark, data_dir), NBA)


def mlb_odds_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily MLB market load and return every game with its quote counts and score."""
    return markets.daily_market_load(create_scratch_warehouse(spark, data_dir), MLB)


def nba_odds_backfill(
    spark: SparkSession,
    data_dir: str,
    date_from: date | None = date(2026, 3, 1),
    date_to: date | None = date(2026, 3, 31),
) -> DataFrame:
    """Backfill NBA games starting in the date range and return inserted row counts per game."""
    return markets.market_backfill(
        create_scratch_warehouse(spark, data_dir), NBA, date_from, date_to
    )


def mlb_odds_backfill(
    spark: SparkSession,
    data_dir: str,
    date_from: date | None = date(2026, 3, 26),
    date_to: date | None = date(2026, 4, 5),
) -> DataFrame:
    """Backfill MLB games starting in the date range and return inserted row counts per game."""
    return markets.market_backfill(
        create_scratch_warehouse(spark, data_dir), MLB, date_from, date_to
    )


def nba_stats_daily_load(
    spark: SparkSession,
    data_dir: str,
    season: str = NBA_SEASON,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the daily NBA stats load and return row counts before and after it."""
    return nba_stats.daily_stats_load(
        create_scratch_warehouse(spark, data_dir), season, run_date
    )


def nba_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    season_start: str = "2022-23",
    season_end: str = "2024-25",
) -> DataFrame:
    """Backfill NBA stats for the season range and return season totals per player."""
    return nba_stats.stats_backfill(
        create_scratch_warehouse(spark, data_dir), season_start, season_end
    )


def mlb_stats_daily_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily MLB stats load and summarize the loaded data per player."""
    return mlb_stats.daily_stats_load(
        create_scratch_warehouse(spark, data_dir), run_date
    )


def mlb_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    season_start: str = "2023",
    season_end: str = "2025",
) -> DataFrame:
    """Backfill MLB stats for the season range and return season totals per player."""
    return mlb_stats.stats_backfill(
        create_scratch_warehouse(spark, data_dir), season_start, season_end
    )


def raw_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the normalized tables from the raw log alone and return their row counts."""
    return replay.replay_raw_log(create_scratch_warehouse(spark, data_dir))
