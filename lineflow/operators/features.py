"""Point-in-time feature rows: one per player, game, prop type and bookmaker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import case_when, parse_exprs
from lineflow.functions.dates import to_game_date
from lineflow.functions.matchups import is_home
from lineflow.functions.odds import (
    closing_snapshot,
    implied_probability,
    opening_snapshot,
    is_over_hit,
)
from lineflow.operators.joins import lookup, prune_by_batch_min, prefilter_by_keys
from lineflow.operators.trailing import TrailingAggregate, with_trailing_aggregates
from lineflow.session import materialize
from lineflow.sports import Sport
from lineflow.tables import FEATURE_KEY

# Maps each rolling feature to its aggregate function and lookback window in games.
ROLLING_FEATURES = {
    "rolling_avg_5g": ("avg", 5),
    "rolling_avg_10g": ("avg", 10),
    "rolling_avg_20g": ("avg", 20),
    "rolling_std_10g": ("stddev_samp", 10),
}

PLAYER_DAY_KEYS = ("player_id", "game_date")


def get_game_dates(games: DataFrame) -> DataFrame:
    """Return the ``game_date`` of every game that has a start time."""
    scheduled_games = games.filter("commence_time IS NOT NULL")
    return scheduled_games.select(
        "game_id", to_game_date("commence_time").alias("game_date")
    )


def build_features(
    props: DataFrame, dates: DataFrame, logs: DataFrame, sport: Sport
) -> DataFrame:
    """Build the feature rows for the games in ``dates``, which may span any number of days."""
    series = materialize(build_over_series(props, sport).join(dates, "game_id"))
    return join_player_history(series, build_player_history(series, logs, sport), sport)


def build_over_series(props: DataFrame, sport: Sport) -> DataFrame:
    """Build the market features from a batch or a stream of snapshots."""
    opening_closing = (
        filter_modelled_overs(props, sport)
        .withColumnRenamed(sport.player_id, "player_id")
        .filter("player_id IS NOT NULL")
        .groupBy(*FEATURE_KEY)
        .agg(
            opening_snapshot("prop_id", "point").alias("opening"),
            closing_snapshot("prop_id", "point", "price", "player_name").alias(
                "closing"
            ),
        )
    )
    return opening_closing.select(
        *FEATURE_KEY,
        *parse_exprs(
            "closing.player_name AS player_name", "double(closing.point) AS line"
        ),
        implied_probability("closing.price").alias("implied_prob_over"),
        F.expr("double(closing.point - opening.point) AS line_movement"),
    )


def build_player_history(series: DataFrame, logs: DataFrame, sport: Sport) -> DataFrame:
    """Return pre-game rolling aggregates and any same-day stats per player and date in ``series``."""
    logs = prefilter_by_keys(logs, series.select("player_id").distinct(), "player_id")
    recent_logs = prune_by_batch_min(logs, series, "game_date")
    player_days = series.select(*PLAYER_DAY_KEYS).distinct()
    player_days = player_days.join(
        get_player_day_stats(recent_logs, sport), list(PLAYER_DAY_KEYS), "left"
    )
    return with_trailing_aggregates(
        player_days, logs, "player_id", sport.log_order, build_rolling_measures(sport)
    )


def join_player_history(
    series: DataFrame, history: DataFrame, sport: Sport
) -> DataFrame:
    """Join dated series to their players' history to produce feature rows."""
    derived_cols = {
        feature: select_rolling_feature(feature, sport) for feature in ROLLING_FEATURES
    } | _label_columns(sport)
    return (
        lookup(series, history, PLAYER_DAY_KEYS)
        .withColumns(derived_cols)
        .select(*sport.features.types)
    )


def relabel(
    features: DataFrame, is_due: Column, logs: DataFrame, sport: Sport
) -> DataFrame:
    """Update the home flag, stat and result of rows matching ``is_due`` from that day's log, if any.

    The result is evaluated against the row's own line. ``changed`` flags rows whose values changed.
    """
    day_stats = get_player_day_stats(
        prune_by_batch_min(logs, features, "game_date"), sport
    ).withColumn("played", F.lit(True))
    labels = _label_columns(sport)
    any_label_differs = F.greatest(
        *(~value.eqNullSafe(F.col(name)) for name, value in labels.items())
    )
    changed = F.col("changed")
    return (
        lookup(features, day_stats, PLAYER_DAY_KEYS)
        .withColumn("changed", is_due & F.isnotnull("played") & any_label_differs)
        .withColumns(
            {
                name: F.when(changed, value).otherwise(F.col(name))
                for name, value in labels.items()
            }
        )
        .select(*features.columns, "changed")
    )


def build_rolling_measures(sport: Sport) -> dict[str, TrailingAggregate]:
    """Define each rolling feature for each stat. Stats stay in wide format, so logs are shuffled once."""
    return {
        f"{feature}_{stat}": TrailingAggregate(aggregate, stat, num_games)
        for feature, (aggregate, num_games) in ROLLING_FEATURES.items()
        for stat in sport.stats.values()
    }


def select_rolling_feature(feature: str, sport: Sport) -> Column:
    """Select the ``build_rolling_measures`` column for ``feature`` that matches a row's prop type."""
    return case_when(
        "prop_type",
        {prop_type: f"{feature}_{stat}" for prop_type, stat in sport.stats.items()},
    )


def compute_label_coverage(
    props: DataFrame, games: DataFrame, logs: DataFrame, sport: Sport
) -> DataFrame:
    """Count labelled series, and unlabelled series by reason, per date and prop type."""
    series = (
        filter_modelled_overs(props, sport)
        .filter("player_name IS NOT NULL")
        .groupBy("game_id", "player_name", "prop_type", "bookmaker")
        .agg(closing_snapshot("prop_id", "point", sport.player_id).alias("closing"))
        .join(get_game_dates(games.filter(F.col("sport") == sport.key)), "game_id")
        .selectExpr(
            "game_date",
            "prop_type",
            "closing.point",
            f"closing.{sport.player_id} AS player_id",
        )
    )
    day_stats = get_player_day_stats(logs, sport).withColumn("played", F.lit(True))
    return (
        lookup(series, day_stats, PLAYER_DAY_KEYS)
        .withColumn("stat", case_when("prop_type", sport.stats))
        .groupBy("game_date", "prop_type")
        .agg(
            *parse_exprs(
                "count(*) AS series",
                "count_if(player_id IS NULL) AS unresolved",
                "count_if(player_id IS NOT NULL AND played IS NULL) AS no_log",
                "count_if(played AND (stat IS NULL OR point IS NULL)) AS no_value",
                "count_if(stat IS NOT NULL AND point IS NOT NULL) AS labelled",
                "count_if(stat > point) AS overs",
                "count_if(stat = point) AS pushes",
            )
        )
    )


def get_player_day_stats(logs: DataFrame, sport: Sport) -> DataFrame:
    """Return the first game's matchup and the stats used for labelling, per player and date."""
    stats = list(sport.stats.values())
    summed_stats, first_game_stats = (stats, []) if sport.sums_same_day else ([], stats)
    return (
        logs.filter("player_id IS NOT NULL")
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            F.min_by(
                F.struct("matchup", *first_game_stats), F.struct(*sport.log_order)
            ).alias("opener"),
            *(F.sum(stat).alias(stat) for stat in summed_stats),
        )
        .select(*PLAYER_DAY_KEYS, "opener.*", *summed_stats)
    )


def filter_modelled_overs(props: DataFrame, sport: Sport) -> DataFrame:
    """Filter to the Over quotes of the sport's modelled prop types."""
    return props.filter("outcome = 'Over'").filter(
        F.col("prop_type").isin(*sport.stats)
    )


def _label_columns(sport: Sport) -> dict[str, Column]:
    """Return the columns that a feature row derives from its game's ``get_player_day_stats`` row."""
    stat_value = case_when("prop_type", sport.stats).cast("double")
    return {
        "is_home": is_home("matchup"),
        "actual_result": is_over_hit(stat_value, "line").cast("int"),
        "actual_stat_value": stat_value,
    }
