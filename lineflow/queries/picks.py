"""Queries that rank, settle and summarize the stored picks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.operators import ranking, recaps, settlement
from lineflow.plans import morning, nba_stats
from lineflow.plans.picks import settle_picks
from lineflow.queries.context import RUN_DATE, read, create_scratch_warehouse
from lineflow.sports import MLB, NBA
from lineflow.tables import NAME_MAPPINGS, RECOMMENDATIONS

_NBA_RUN_TIME = datetime.combine(RUN_DATE, nba_stats.RUN_TIME)
_MLB_RUN_TIME = datetime.combine(RUN_DATE, morning.MLB_SETTLEMENT_TIME)
_OUTCOME_COLUMNS = (
    "rec_id",
    "action",
    "actual_result",
    "actual_stat_value",
    "settled_at",
)


def slot_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of top-pick slots allocated to each prop type per day."""
    return ranking.allocate_slots(*read(spark, data_dir, RECOMMENDATIONS))


def rank_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rank each day's picks, distributing the top slots across prop types."""
    (picks,) = read(spark, data_dir, RECOMMENDATIONS)
    candidates = picks.select("rec_id", "sport", "game_date", "prop_type", "edge")
    return ranking.rank_picks(candidates, ["rec_id"])


def nba_settle_picks(
    spark: SparkSession, data_dir: str, run_time: datetime = _NBA_RUN_TIME
) -> DataFrame:
    """Return each pick's outcome after an NBA settlement run."""
    return settle_picks(
        create_scratch_warehouse(spark, data_dir), NBA, run_time
    ).select(*_OUTCOME_COLUMNS)


def mlb_settle_picks(
    spark: SparkSession, data_dir: str, run_time: datetime = _MLB_RUN_TIME
) -> DataFrame:
    """Return each pick's outcome after an MLB settlement run."""
    return settle_picks(
        create_scratch_warehouse(spark, data_dir), MLB, run_time
    ).select(*_OUTCOME_COLUMNS)


def newly_completed_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = _NBA_RUN_TIME
) -> DataFrame:
    """Return the dates whose NBA top picks a settlement run would finish settling."""
    picks, mappings, logs = read(
        spark, data_dir, RECOMMENDATIONS, NAME_MAPPINGS, NBA.logs
    )
    settlements = settlement.settlements(picks, mappings, logs, NBA, run_time)
    updated_picks = settlement.apply_settlements(_filter_nba(picks), settlements)
    return settlement.newly_completed(updated_picks).drop("sport")


def daily_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and mean edge for each day whose top picks are all settled."""
    return recaps.daily_recaps(*read(spark, data_dir, RECOMMENDATIONS))


def recap_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the NBA top picks of each completed day as recap lines."""
    return recaps.recap_lines(
        _filter_nba(*read(spark, data_dir, RECOMMENDATIONS))
    ).drop("sport")


def top_pick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's top picks by prop type."""
    return recaps.top_pick_counts(*read(spark, data_dir, RECOMMENDATIONS))


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize top-pick accuracy and settlement progress per day."""
    return recaps.accuracy_summary(*read(spark, data_dir, RECOMMENDATIONS))


def pick_profit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each betting strategy's daily profit at the quoted prices, with ROI and drawdown."""
    return recaps.profit_ledger(*read(spark, data_dir, RECOMMENDATIONS))


def _filter_nba(picks: DataFrame) -> DataFrame:
    return picks.filter(F.col("sport") == NBA.code)
