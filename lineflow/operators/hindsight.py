"""Measure training-serving skew in model features.

Training uses each game's closing quotes and all logs. Scoring uses only the data fetched by the
scoring time on the game's date.
"""

from datetime import time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs
from lineflow.operators import features
from lineflow.operators.features import PLAYER_DAY_KEYS, ROLLING_FEATURES
from lineflow.operators.intervals import (
    join_on_validity_interval,
    with_last_n_valid_until,
)
from lineflow.operators.joins import lookup
from lineflow.session import materialize
from lineflow.sports import Sport
from lineflow.tables import FEATURE_KEY

# The UTC time at which a day's features are built for scoring.
SCORING_TIME = time(15, 40)
AUDITED_FEATURES = (
    "line",
    "implied_prob_over",
    "line_movement",
    *ROLLING_FEATURES,
    "is_home",
    "rest_days",
)

_TOLERANCE = 1e-6


def with_known_from(df: DataFrame) -> DataFrame:
    """Add ``known_from``, the first date on which the row was available at scoring time."""
    cutoff_offset = timedelta(
        hours=SCORING_TIME.hour, minutes=SCORING_TIME.minute, microseconds=1
    )
    return df.withColumn(
        "known_from", F.date_add((F.col("fetched_at") - cutoff_offset).cast("date"), 1)
    )


def filter_props_known_at_scoring(props: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the props fetched by the scoring time on their game date."""
    dated_props = with_known_from(props).join(dates, "game_id")
    return dated_props.filter("known_from <= game_date").select(*props.columns)


def morning_rows(
    props: DataFrame, dates: DataFrame, logs: DataFrame, sport: Sport
) -> DataFrame:
    """Build point-in-time feature rows for all ``dates``, each as of that date's scoring time."""
    series = features.build_over_series(
        filter_props_known_at_scoring(props, dates), sport
    )
    series = materialize(series.join(dates, "game_id"))
    logs = with_known_from(logs)
    same_day_stats = features.get_player_day_stats(
        logs.filter("known_from <= game_date"), sport
    )
    rolling_stats = _compute_point_in_time_stats(
        series.select(*PLAYER_DAY_KEYS).distinct(), logs, sport
    )
    return features.join_player_history(
        series, rolling_stats.join(same_day_stats, list(PLAYER_DAY_KEYS), "full"), sport
    )


def audit_feature_skew(
    props: DataFrame, games: DataFrame, logs: DataFrame, sport: Sport
) -> DataFrame:
    """Report the frequency and size of training-serving skew per prop type and feature."""
    dates = features.get_game_dates(games)
    feature_values = F.array(*(F.col(name).cast("double") for name in AUDITED_FEATURES))
    training_features, scoring_features = (
        build_fn(props, dates, logs, sport).select(
            *FEATURE_KEY, feature_values.alias(name)
        )
        for name, build_fn in (
            ("late", features.build_features),
            ("early", morning_rows),
        )
    )
    feature_diffs = (
        lookup(training_features, scoring_features, FEATURE_KEY)
        .select("*", F.posexplode(F.lit(list(AUDITED_FEATURES))).alias("at", "feature"))
        .withColumn("gap", F.expr("abs(late[at] - early[at])"))
    )
    return feature_diffs.groupBy("prop_type", "feature").agg(
        *parse_exprs(
            "count(*) AS history_rows",
            "count(early) AS paired",
            """count_if(early IS NOT NULL AND isnull(late[at]) != isnull(early[at]))
               AS null_mismatches""",
            f"count_if(gap > {_TOLERANCE}) AS changed",
            f"avg(gap) FILTER (WHERE gap > {_TOLERANCE}) AS mean_abs_change",
        )
    )


def _compute_point_in_time_stats(
    player_days: DataFrame, logs: DataFrame, sport: Sport
) -> DataFrame:
    """Compute rolling stats per player and day from the earlier logs available at scoring time.

    Older logs take the place of late-arriving ones, so a single sliding window does not work.
    Instead, each log gets a validity interval: it starts once the game is in the past and the log
    has arrived, and ends once enough later logs are valid. Only the last N logs per game date and
    ``valid_from`` can contribute, so a player's row count is bounded by the number of dates.
    """
    measures = features.build_rolling_measures(sport)
    max_lookback = max(measure.games for measure in measures.values())

    def get_latest_logs(df: DataFrame, *keys: str) -> DataFrame:
        recency_window = Window.partitionBy(*keys).orderBy(
            *map(F.desc, ("played", *sport.log_order))
        )
        return df.withColumn("age", F.row_number().over(recency_window)).filter(
            f"age <= {max_lookback}"
        )

    logs = logs.withColumnRenamed("game_date", "played")
    logs = logs.withColumn("valid_from", F.expr("greatest(played + 1, known_from)"))
    logs = get_latest_logs(logs, "player_id", "played", "valid_from")
    log_intervals = with_last_n_valid_until(
        logs, "player_id", ["played", *sport.log_order], max_lookback
    )
    known_logs = get_latest_logs(
        join_on_validity_interval(player_days, log_intervals, *PLAYER_DAY_KEYS),
        *PLAYER_DAY_KEYS,
    )
    agg_exprs = (
        f"{aggregate}(IF(age <= {games}, {column}, NULL)) AS {name}"
        for name, (aggregate, column, games) in measures.items()
    )
    rest_days_expr = "datediff(game_date, max(played)) AS rest_days"
    return known_logs.groupBy(*PLAYER_DAY_KEYS).agg(
        *parse_exprs(*agg_exprs, rest_days_expr)
    )
