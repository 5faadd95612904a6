"""Pre-game form features for players, teams and defences, computed without lookahead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs
from lineflow.functions.matchups import is_home, parse_opponent
from lineflow.operators.features import (
    PLAYER_DAY_KEYS,
    ROLLING_FEATURES,
    select_rolling_feature,
    build_rolling_measures,
)
from lineflow.operators.joins import lookup
from lineflow.operators.trailing import TrailingAggregate, with_trailing_aggregates
from lineflow.session import materialize
from lineflow.sports import NBA, Sport

_WORKLOAD_MEASURES = {
    "avg_minutes": TrailingAggregate("avg", "minutes_played", 10),
    "avg_usage": TrailingAggregate("avg", "usg_pct", 10),
    "avg_fga": TrailingAggregate("avg", "fga", 10),
    "avg_fta": TrailingAggregate("avg", "fta", 10),
}
_ALLOWED_STATS = ("pts", "reb", "ast")
_PRIOR_DATES_WINDOW = (
    "ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def rolling_player_stats(logs: DataFrame, sport: Sport) -> DataFrame:
    """Compute prior games, rolling stats and rest days per player, game date and prop type."""
    logs = logs.filter("player_id IS NOT NULL")
    player_days = logs.groupBy(*PLAYER_DAY_KEYS).agg(F.count("*").alias("games"))
    prior_games_sql = (
        f"nvl(sum(games) OVER (PARTITION BY player_id {_PRIOR_DATES_WINDOW}), 0)"
    )
    return (
        with_trailing_aggregates(
            player_days,
            logs,
            "player_id",
            sport.log_order,
            build_rolling_measures(sport),
        )
        .withColumn("prior_games", F.expr(prior_games_sql))
        .withColumn("prop_type", F.explode(F.lit(list(sport.stats))))
        .select(
            *PLAYER_DAY_KEYS,
            "prop_type",
            "prior_games",
            *(
                select_rolling_feature(feature, sport).alias(feature)
                for feature in ROLLING_FEATURES
            ),
            "rest_days",
        )
    )


def compute_team_rest_and_form(team_logs: DataFrame) -> DataFrame:
    """Compute rest days, recent workload, recent margin and opponent rest per team and game."""
    team_day_keys = ["team_id", "game_date"]
    team_days = team_logs.groupBy(*team_day_keys).agg(F.count("*").alias("games"))
    measures = {"avg_margin_10g": TrailingAggregate("avg", "plus_minus", 10)}
    last_7d_window = (
        "ORDER BY unix_date(game_date) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    )
    team_form = with_trailing_aggregates(
        team_days, team_logs, "team_id", NBA.log_order, measures
    ).selectExpr(
        "*",
        f"nvl(sum(games) OVER (PARTITION BY team_id {last_7d_window}), 0) AS games_last_7d",
    )
    team_games = team_logs.select(
        *team_day_keys, "log_id", "nba_game_id", is_home("matchup").alias("is_home")
    )
    games_with_form = materialize(lookup(team_games, team_form, team_day_keys, "inner"))
    rest_by_game = games_with_form.groupBy("nba_game_id").agg(
        *parse_exprs(
            "count(*) AS sides",
            "min(log_id) AS first_log",
            "min_by(rest_days, log_id) AS first_rest",
            "max_by(rest_days, log_id) AS last_rest",
        )
    )
    return lookup(
        games_with_form, rest_by_game.filter("sides = 2"), ["nba_game_id"]
    ).selectExpr(
        "team_id",
        "nba_game_id",
        "game_date",
        "is_home",
        "rest_days",
        "rest_days <=> 1 AS back_to_back",
        "games_last_7d",
        "avg_margin_10g",
        "IF(log_id = first_log, last_rest, first_rest) AS opponent_rest_days",
    )


def compute_defense_by_position(logs: DataFrame, players: DataFrame) -> DataFrame:
    """Compute season-to-date average stats allowed per team and position before each game date."""
    group_keys = ["opponent", "season", "player_position"]
    positions = players.filter(F.col("sport") == NBA.code).select(
        "player_id", "player_position"
    )
    daily_totals = (
        logs.withColumn("opponent", parse_opponent("matchup"))
        .filter("opponent IS NOT NULL")
        .join(positions, "player_id", "left")
        .fillna({"player_position": "unknown"})
        .groupBy(*group_keys, "game_date")
        .agg(
            *parse_exprs(
                "count(*) AS logs",
                *(f"sum({stat}) AS {stat}_sum" for stat in _ALLOWED_STATS),
                *(f"count({stat}) AS {stat}_count" for stat in _ALLOWED_STATS),
            )
        )
    )
    prior_window = f"OVER (PARTITION BY {', '.join(group_keys)} {_PRIOR_DATES_WINDOW})"
    return daily_totals.selectExpr(
        *group_keys,
        "game_date",
        f"nvl(sum(logs) {prior_window}, 0) AS prior_logs",
        *(
            f"try_divide(sum({stat}_sum) {prior_window}, sum({stat}_count) {prior_window}) AS {stat}_allowed"
            for stat in _ALLOWED_STATS
        ),
    )


def compute_player_context(
    logs: DataFrame, team_logs: DataFrame, season_stats: DataFrame
) -> DataFrame:
    """Return recent workload, the opponent and both teams' season ratings per player and game.

    The ratings are the latest for the season, not point-in-time values as of the game.
    """
    player_days = logs.select(*PLAYER_DAY_KEYS).distinct()
    workload = with_trailing_aggregates(
        player_days, logs, "player_id", NBA.log_order, _WORKLOAD_MEASURES
    )
    player_games = logs.select(*PLAYER_DAY_KEYS, "nba_game_id", "season", "team_id")
    team_ratings = season_stats.selectExpr("team_id", "season", "pace AS team_pace")
    opponent_ratings = season_stats.selectExpr(
        "team_id AS opponent_team_id",
        "season",
        "pace AS opponent_pace",
        "def_rating AS opponent_def_rating",
    )
    player_games = lookup(
        _with_opponent(player_games, team_logs), workload, PLAYER_DAY_KEYS, "inner"
    )
    player_games = lookup(player_games, team_ratings, ["team_id", "season"])
    return lookup(
        player_games, opponent_ratings, ["opponent_team_id", "season"]
    ).select(
        "player_id",
        "nba_game_id",
        *_WORKLOAD_MEASURES,
        "opponent_team_id",
        "team_pace",
        "opponent_pace",
        "opponent_def_rating",
    )


def _with_opponent(df: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Add ``opponent_team_id`` where the game has exactly one team besides the row's own."""
    teams_by_game = team_logs.groupBy("nba_game_id").agg(
        *parse_exprs("count(*) AS sides", "min(team_id) AS low", "max(team_id) AS high")
    )
    return lookup(df, teams_by_game, ["nba_game_id"]).selectExpr(
        "* EXCEPT (sides, low, high)",
        """IF(sides - int(team_id IN (low, high)) = 1, IF(team_id = low, high, low), NULL)
           AS opponent_team_id""",
    )
