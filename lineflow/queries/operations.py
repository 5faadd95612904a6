"""Operational queries for load scoping, data integrity and volume monitoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.functions.dates import from_instant, to_game_date, to_league_time
from lineflow.operators import corrections, quality, selection
from lineflow.operators.joins import matching
from lineflow.plans import intake, replay, upkeep
from lineflow.queries.context import (
    NBA_SEASON,
    RUN_DATE,
    read,
    create_scratch_warehouse,
)
from lineflow.sources import mlb_feed, nba_feed
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import MLB, NBA
from lineflow.tables import (
    GAMES,
    NAME_MAPPINGS,
    PLAYER_LOGS,
    PLAYER_PROPS,
    PLAYERS,
    QUARANTINE,
    RAW_RESPONSES,
    RECOMMENDATIONS,
)


def tracked_players(
    spark: SparkSession, data_dir: str, season: str = NBA_SEASON
) -> DataFrame:
    """Return the NBA players whose game logs are included in the daily load."""
    tables = read(spark, data_dir, PLAYER_PROPS, NAME_MAPPINGS, PLAYER_LOGS, PLAYERS)
    return selection.tracked_players(*tables, season)


def upcoming_games(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Return each sport's games on or after ``today``, ranked in prop request order."""
    return selection.upcoming_games(*read(spark, data_dir, GAMES), today)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each foreign key or unique constraint."""
    return quality.build_integrity_report(Warehouse.existing(spark, data_dir).read)


def key_and_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table with a duplicate key or a null in a required column."""
    return quality.build_key_and_null_report(Warehouse.existing(spark, data_dir).read)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw log and summarize quarantined records by table and reason."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    replay.replay_raw_log(warehouse)
    return quality.summarize_quarantine(warehouse.read(QUARANTINE))


def stat_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats that providers corrected after loading, with counts of overturned picks."""
    raw_responses, *grading_tables = read(
        spark, data_dir, RAW_RESPONSES, RECOMMENDATIONS, NAME_MAPPINGS
    )
    entries_by_sport = {
        NBA: intake.filter_valid(nba_feed.player_log_entries(raw_responses)).filter(
            "measure = 'Base'"
        ),
        MLB: matching(
            mlb_feed.batting_entries(raw_responses),
            mlb_feed.final_listings(raw_responses),
            ["mlb_game_pk"],
        ),
    }
    nba_audit, mlb_audit = (
        corrections.build_correction_audit(
            entries, *read(spark, data_dir, sport.logs), *grading_tables, sport
        )
        for sport, entries in entries_by_sport.items()
    )
    return nba_audit.unionByName(mlb_audit)


def load_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prop snapshots per sport and prop type, and how many have a resolved player ID."""
    return quality.summarize_load_volume(*read(spark, data_dir, PLAYER_PROPS, GAMES))


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct games, players and series each bookmaker quotes, daily and overall."""
    return quality.estimate_market_coverage(*read(spark, data_dir, PLAYER_PROPS))


def game_time_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate game start times and return each in epoch microseconds and league-local time."""
    games = upkeep.migrate_game_times(create_scratch_warehouse(spark, data_dir))
    return games.withColumn("utc", from_instant("commence_time")).select(
        "game_id",
        F.unix_micros("commence_time").alias("commence_epoch_us"),
        to_league_time("utc").alias("local_start"),
        to_game_date("utc").alias("game_date"),
        (to_game_date("utc") != F.col("utc").cast("date")).alias("date_shifted"),
    )
