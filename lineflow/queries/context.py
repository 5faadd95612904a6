"""Shared I/O helpers for queries, and their default run date and season."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lineflow.operators.features import build_features, get_game_dates
from lineflow.plans.feature_store import backfill_features
from lineflow.session import new_scratch_path
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import Sport
from lineflow.tables import GAMES, PLAYER_PROPS, Table

RUN_DATE = date(2026, 4, 12)
NBA_SEASON = "2025-26"

_log = logging.getLogger(__name__)


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``data_dir``."""
    house = Warehouse.existing(spark, data_dir)
    return [house.read(table) for table in tables]


def create_scratch_warehouse(spark: SparkSession, data_dir: str | None) -> Warehouse:
    """Create a scratch warehouse seeded from ``data_dir``, or an empty one if it is ``None``."""
    house = Warehouse(spark, new_scratch_path(spark, "warehouse"), source=data_dir)
    _log.info("This trial run writes its tables to %s", house.location)
    return house


def create_warehouse_with_features(
    spark: SparkSession, data_dir: str, sport: Sport
) -> Warehouse:
    """Create a scratch warehouse and backfill a sport's feature store for all game dates."""
    house = create_scratch_warehouse(spark, data_dir)
    backfill_features(house, sport)
    return house


def compute_feature_rows(spark: SparkSession, data_dir: str, sport: Sport) -> DataFrame:
    """Compute a sport's feature rows for all game dates without storing them."""
    props_df, games_df, logs_df = read(spark, data_dir, PLAYER_PROPS, GAMES, sport.logs)
    return build_features(props_df, get_game_dates(games_df), logs_df, sport)
