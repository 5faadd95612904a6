"""Incrementally maintained summaries of the prop log, so that daily jobs read only new rows.

``prop_tally`` counts props by name and player ids, and ``prop_days`` lists the fetch dates that
contain each game's quotes. Both cover props up to an id watermark, since prop ids only increase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.operators import resolution
from lineflow.operators.joins import matching
from lineflow.plans import intake
from lineflow.session import materialize, run_concurrently
from lineflow.sources.warehouse import Warehouse
from lineflow.tables import GAMES, PLAYER_PROPS, PROP_DAYS, PROP_TALLY

_WATERMARK_NAME = "highest prop id tallied"


def update(house: Warehouse) -> DataFrame:
    """Update the summaries with props and games added since the last run, and return the tally."""
    deltas_df = materialize(resolution.tally_props(_read_untallied_props(house)))
    fetch_dates_df = (
        deltas_df.filter("game_id IS NOT NULL").select(*PROP_DAYS.key).distinct()
    )

    def save_dates_and_watermark() -> None:
        if (max_id := deltas_df.agg(F.max("highest_id")).first()[0]) is not None:
            intake.append_missing(house, PROP_DAYS, fetch_dates_df)
            house.marks[_WATERMARK_NAME] = max_id

    return run_concurrently(
        house.spark, lambda: apply_deltas(house, deltas_df), save_dates_and_watermark
    )[0]


def apply_deltas(house: Warehouse, deltas_df: DataFrame) -> DataFrame:
    """Merge ``deltas_df``, whose ``prop_rows`` may be negative, into the tally and return it."""
    return save_tally(
        house, house.read(PROP_TALLY).unionByName(deltas_df, allowMissingColumns=True)
    )


def save_tally(house: Warehouse, tally_df: DataFrame) -> DataFrame:
    """Re-aggregate ``tally_df`` as far as possible and overwrite the stored tally with it."""
    return house.replace(PROP_TALLY, resolution.fold_tally(tally_df, house.read(GAMES)))


def clear_summaries(house: Warehouse) -> None:
    """Clear both summary tables and their watermark, e.g. before reloading the props."""
    house.clear(PROP_TALLY)
    house.clear(PROP_DAYS)
    house.marks[_WATERMARK_NAME] = None


def recount(house: Warehouse) -> DataFrame:
    """Fully recompute the summaries after manual edits to stored props or a game's sport."""
    with house.transaction():
        clear_summaries(house)
        return update(house)


def read_props_pruned_by_games(house: Warehouse, games_df: DataFrame) -> DataFrame:
    """Read props, pruning to the fetch date partitions that contain quotes for ``games_df``."""
    if house.marks.get(_WATERMARK_NAME) is None:
        return house.read(PLAYER_PROPS)
    untallied_df = _read_untallied_props(house).selectExpr(
        "game_id", "date(fetched_at)"
    )
    fetch_dates_df = matching(
        house.read(PROP_DAYS).union(untallied_df), games_df, GAMES.key
    )
    return house.read_partitions(PLAYER_PROPS, fetch_dates_df)


def _read_untallied_props(house: Warehouse) -> DataFrame:
    """Read the props above the watermark. Max id statistics let the scan skip older files."""
    props_df = house.read(PLAYER_PROPS)
    watermark = house.marks.get(_WATERMARK_NAME)
    return (
        props_df if watermark is None else props_df.filter(F.col("prop_id") > watermark)
    )
