"""Queries for feature stores, pre-game rolling statistics and model input preparation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.ml import inputs, split
from lineflow.operators import features, form, hindsight
from lineflow.plans import feature_store
from lineflow.queries.context import (
    RUN_DATE,
    compute_feature_rows,
    read,
    create_scratch_warehouse,
    create_warehouse_with_features,
)
from lineflow.session import materialize
from lineflow.sources import nba_feed
from lineflow.sports import MLB, NBA
from lineflow.tables import (
    FEATURE_KEY,
    GAMES,
    PLAYER_LOGS,
    PLAYER_PROPS,
    PLAYERS,
    RAW_RESPONSES,
    TEAM_LOGS,
)


def nba_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the NBA feature store for all game dates."""
    return create_warehouse_with_features(spark, data_dir, NBA).read(NBA.features)


def mlb_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the MLB feature store for all game dates."""
    return create_warehouse_with_features(spark, data_dir, MLB).read(MLB.features)


def nba_features_daily(
    spark: SparkSession, data_dir: str, game_date: date = RUN_DATE
) -> DataFrame:
    """Build, store and return the NBA features for one game date."""
    return feature_store.daily_features(
        create_scratch_warehouse(spark, data_dir), NBA, game_date
    )


def mlb_features_daily(
    spark: SparkSession, data_dir: str, game_date: date = RUN_DATE
) -> DataFrame:
    """Build, store and return the MLB features for one game date."""
    return feature_store.daily_features(
        create_scratch_warehouse(spark, data_dir), MLB, game_date
    )


def rolling_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each NBA player's rolling statistics before each of their game dates."""
    return form.rolling_player_stats(*read(spark, data_dir, PLAYER_LOGS), NBA)


def team_rest_and_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each NBA team's rest and recent scoring margin before each game."""
    return form.compute_team_rest_and_form(*read(spark, data_dir, TEAM_LOGS))


def opponent_defense_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stats each NBA team allowed per opposing position before each game date."""
    return form.compute_defense_by_position(
        *read(spark, data_dir, PLAYER_LOGS, PLAYERS)
    )


def player_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent workload, team pace and opponent defence per NBA player and game."""
    player_logs_df, team_logs_df, raw_df = read(
        spark, data_dir, PLAYER_LOGS, TEAM_LOGS, RAW_RESPONSES
    )
    ratings_df = nba_feed.aggregate_season_stats(
        nba_feed.parse_season_stat_entries(raw_df)
    )
    return form.compute_player_context(player_logs_df, team_logs_df, ratings_df)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled NBA prop series per date and prop type, with reasons for missing labels."""
    return features.compute_label_coverage(
        *read(spark, data_dir, PLAYER_PROPS, GAMES, PLAYER_LOGS), NBA
    )


def feature_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between backfilled NBA features and their values on the game's morning."""
    return hindsight.audit_feature_skew(
        *read(spark, data_dir, PLAYER_PROPS, GAMES, PLAYER_LOGS), NBA
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NBA model inputs with missing values imputed per prop type."""
    inputs_df = compute_feature_rows(spark, data_dir, NBA).select(
        *FEATURE_KEY, *inputs.INPUTS
    )
    imputed_df = inputs.fill_inputs(materialize(inputs_df), ["prop_type"])
    return imputed_df.withColumn("prop_type_encoded", inputs.prop_type_index(NBA))


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputation medians for each NBA prop type in a single pass."""
    return inputs.approximate_medians(
        compute_feature_rows(spark, data_dir, NBA), ["prop_type"]
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each NBA model's temporal split and whether the model could be trained."""
    labelled_df = compute_feature_rows(spark, data_dir, NBA).filter(
        "actual_result IS NOT NULL"
    )
    model_scope = F.explode(F.array("prop_type", F.lit(split.POOLED)))
    min_rows_by_scope = split.rows_needed(NBA) | {split.POOLED: split.MIN_POOLED_ROWS}
    return split.split_plan(
        labelled_df.withColumn("model_scope", model_scope), min_rows_by_scope
    )
