"""Build and maintain each sport's feature store, partitioned by game date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs, within
from lineflow.operators.features import build_features, get_game_dates, relabel
from lineflow.operators.joins import lookup, matching, prefilter_by_keys
from lineflow.plans import prop_tally
from lineflow.session import materialize
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import Sport
from lineflow.tables import FEATURE_KEY, GAMES


def daily_features(house: Warehouse, sport: Sport, game_date: date) -> DataFrame:
    """Build the features for one date, overwrite its partition and return the rows.

    If the date produces no rows, the store is left unchanged.
    """
    with house.transaction():
        return _build_partitions(house, sport, F.col("game_date") == game_date)


def backfill_features(
    house: Warehouse,
    sport: Sport,
    date_from: date | None = None,
    date_to: date | None = None,
    refresh_unlabelled: bool = False,
    rebuild_from: date = date.max,
) -> DataFrame:
    """Backfill the missing partitions of a date range in a single pass over the history.

    A partition built before its games were played has no labels; ``refresh_unlabelled`` rebuilds
    such partitions. Dates on or after ``rebuild_from`` are always rebuilt, e.g. after late-arriving
    logs or corrected mappings. Returns the status and row counts of every date in the range.
    """
    in_range = within("game_date", date_from, date_to)
    with house.transaction():
        built_dates = _get_stored_dates(house, sport)
        if built_dates and refresh_unlabelled:
            labelled_df = (
                read_labelled_features(house, sport)
                .filter(in_range)
                .select("game_date")
            )
            built_dates = {day for (day,) in labelled_df.distinct().collect()}
        is_skipped = F.col("game_date").isin(
            [day for day in built_dates if day < rebuild_from]
        )
        _build_partitions(house, sport, in_range & ~is_skipped)

    counts_df = (
        house.read(sport.features)
        .filter(in_range)
        .groupBy("game_date")
        .agg(
            *parse_exprs(
                "count(*) AS feature_rows", "count(actual_result) AS labelled_rows"
            )
        )
    )
    status = F.when(is_skipped, "skipped").when(F.col("feature_rows") > 0, "written")
    return (
        _build_date_range(house, date_from, date_to)
        .join(counts_df, "game_date", "left")
        .fillna(0)
        .select(
            "game_date",
            status.otherwise("no_data").alias("date_status"),
            *counts_df.columns[1:]
        )
    )


def rebuild_game_features(
    house: Warehouse, sport: Sport, changed_df: DataFrame
) -> DataFrame:
    """Rebuild and return the feature rows for the games in ``changed_df``.

    ``changed_df`` must contain ``game_id`` and ``game_date``. Missing partitions are built in full,
    partitions left empty are dropped, and unaffected partitions are not rewritten.
    """
    dates_df = get_game_dates(house.read(GAMES))
    stored_df = house.read(sport.features)
    missing_df = dates_df.filter(
        ~F.col("game_date").isin(list(_get_stored_dates(house, sport)))
    )
    games_df = matching(dates_df, changed_df, ["game_id"]).union(
        matching(missing_df, changed_df, ["game_date"])
    )
    games_df = materialize(games_df.distinct())
    rebuilt_df = materialize(_compute_features_for_dates(house, sport, games_df))

    def replace_game_rows(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(
            games_df.select("game_id"), "game_id", "left_anti"
        ).unionByName(rebuilt_df)

    # A postponed game may still be stored in the partition for its previous date.
    affected_df = games_df.union(
        matching(stored_df.select(*games_df.columns), games_df, ["game_id"])
    )
    house.rewrite(sport.features, affected_df, replace_game_rows)
    return rebuilt_df


def refresh_labels(house: Warehouse, sport: Sport, run_date: date) -> DataFrame:
    """Fill in missing labels for rows dated before ``run_date`` whose box scores have arrived.

    Unlike a partition rebuild, this preserves the quote and form features as originally stored.
    Only changed partitions are rewritten. Returns the feature store with a ``label_status`` column:
    ``kept`` (already labelled), ``labelled`` (newly labelled) or ``open`` (still unlabelled).
    """
    needs_label = F.isnull("actual_result") & (F.col("game_date") < run_date)
    with house.transaction():
        unlabelled_df = house.read(sport.features).filter(needs_label)
        logs_df = house.read(sport.logs)
        changed_df = relabel(unlabelled_df, needs_label, logs_df, sport).filter(
            "changed"
        )
        changed_df = materialize(
            changed_df.select(*FEATURE_KEY, "game_date", "changed")
        )
        house.rewrite(
            sport.features,
            changed_df,
            lambda df: relabel(df, needs_label, logs_df, sport),
        )
    return lookup(
        house.read(sport.features), changed_df, [*FEATURE_KEY, "game_date"]
    ).selectExpr(
        "* EXCEPT (changed)",
        """CASE WHEN actual_result IS NULL THEN 'open' WHEN changed THEN 'labelled' ELSE 'kept' END
           AS label_status""",
    )


def read_labelled_features(
    house: Warehouse, sport: Sport, before: date | None = None
) -> DataFrame:
    """Read the labelled feature rows, optionally only those dated earlier than ``before``."""
    labelled_df = house.read(sport.features).filter("actual_result IS NOT NULL")
    return (
        labelled_df
        if before is None
        else labelled_df.filter(F.col("game_date") < before)
    )


def _get_stored_dates(house: Warehouse, sport: Sport) -> set[date]:
    return {date.fromisoformat(day) for (day,) in house.partitions(sport.features)}


def _build_partitions(house: Warehouse, sport: Sport, date_filter: Column) -> DataFrame:
    features_df = _compute_features_for_dates(
        house, sport, get_game_dates(house.read(GAMES)).filter(date_filter)
    )
    return house.replace_partitions(sport.features, features_df)


def _compute_features_for_dates(
    house: Warehouse, sport: Sport, dates_df: DataFrame
) -> DataFrame:
    props_df = prefilter_by_keys(
        prop_tally.read_props_pruned_by_games(house, dates_df), dates_df, "game_id"
    )
    return build_features(props_df, dates_df, house.read(sport.logs), sport)


def _build_date_range(
    house: Warehouse, date_from: date | None, date_to: date | None
) -> DataFrame:
    """Return one row per date in the range; missing bounds default to the first/last game date."""
    bounds_df = get_game_dates(house.read(GAMES)).select(
        F.coalesce(F.lit(date_from), F.min("game_date")).alias("first"),
        F.coalesce(F.lit(date_to), F.max("game_date")).alias("last"),
    )
    return bounds_df.filter("first <= last").selectExpr(
        "explode(sequence(first, last)) AS game_date"
    )
