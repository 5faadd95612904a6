"""Correct player ids in the props and feature stores using reviewed name mappings."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.operators import features, resolution
from lineflow.operators.joins import (
    broadcast_if_small,
    lookup,
    prune_by_batch_min,
    prefilter_by_keys,
)
from lineflow.plans import feature_store, prop_tally
from lineflow.session import materialize, run_concurrently
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import SPORTS, Sport, sport_code
from lineflow.tables import FEATURE_KEY, GAMES, NAME_MAPPINGS, PLAYER_PROPS


def apply_reviewed_mappings(house: Warehouse) -> DataFrame:
    """Set each prop's player id from its verified name mapping and rebuild the affected features.

    Unlike the daily fill, this overwrites existing ids, and a mapping with no player nulls the id.
    Only changed fetch date and game date partitions are rewritten. Returns the current state of
    each feature row that gained or lost a snapshot, with its ``sport`` and ``action``: ``added``,
    ``rebuilt`` or ``removed``. Removed rows have only their key and date populated.
    """
    with house.transaction():
        misidentified_df = materialize(_find_misidentified_series(house))
        corrections_df = misidentified_df.select(
            "game_id", "player_name", "sport", "reviewed_id"
        ).distinct()
        correct_ids = partial(
            resolution.correct_player_ids, fixes=broadcast_if_small(corrections_df)
        )
        retractions_df = misidentified_df.withColumn("prop_rows", -F.col("prop_rows"))
        run_concurrently(
            house.spark,
            lambda: house.rewrite(PLAYER_PROPS, misidentified_df, correct_ids),
            lambda: prop_tally.apply_deltas(
                house, retractions_df.unionByName(correct_ids(misidentified_df))
            ),
        )
        rebuild_tasks = (
            partial(_rebuild_features, house, sport, misidentified_df)
            for sport in SPORTS
        )
        return reduce(
            DataFrame.unionByName, run_concurrently(house.spark, *rebuild_tasks)
        )


def _find_misidentified_series(house: Warehouse) -> DataFrame:
    """Return the tallied prop series whose player id conflicts with a verified mapping.

    Affected names are looked up in the stored tally, so the prop scan is skipped if there are none.
    """
    mappings_df = house.read(NAME_MAPPINGS)
    names_df = resolution.contradicted(prop_tally.update(house), mappings_df).select(
        "player_name"
    )
    props_df = prefilter_by_keys(
        house.read(PLAYER_PROPS), materialize(names_df.distinct()), "player_name"
    )
    series_df = resolution.tally_props(props_df, "prop_type", "bookmaker", "outcome")
    game_sports_df = house.read(GAMES).select(
        "game_id", sport_code("sport").alias("sport")
    )
    return resolution.contradicted(
        series_df.join(game_sports_df, "game_id"), mappings_df
    )


def _rebuild_features(house: Warehouse, sport: Sport, wrong: DataFrame) -> DataFrame:
    join_keys = [*FEATURE_KEY, "game_date"]
    affected_df = materialize(
        features.filter_modelled_overs(
            wrong.filter(F.col("sport") == sport.code), sport
        )
        .withColumn("player_id", F.explode(F.array(sport.player_id, "reviewed_id")))
        .filter("player_id IS NOT NULL")
        .join(features.get_game_dates(house.read(GAMES)), "game_id")
        .select("sport", *join_keys)
        .distinct()
    )
    before_df = prune_by_batch_min(house.read(sport.features), affected_df, "game_date")
    after_df = feature_store.rebuild_game_features(house, sport, affected_df)
    flagged_df = lookup(
        affected_df, before_df.selectExpr(*join_keys, "true AS existed"), join_keys
    )
    return lookup(
        flagged_df, after_df.withColumn("remains", F.lit(True)), join_keys
    ).selectExpr(
        "* EXCEPT (existed, remains)",
        "IF(remains, IF(existed, 'rebuilt', 'added'), 'removed') AS action",
    )
