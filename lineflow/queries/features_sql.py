"""DuckDB SQL for the feature queries, which join each row to its full history."""

from lineflow.queries.shared_sql import (
    CLOSING_ORDER,
    LOCAL_DATE,
    MLB_FEATURE_ROWS,
    NBA_FEATURE_ROWS,
    NBA_STAT,
    NBA_PROP_TYPES,
    SEASON_RATINGS,
    nba_feature_rows_sql,
)


def _prior_logs_sql(logs_table: str, key: str) -> str:
    """Return SQL joining each key and date to its prior logs, ranked by ``age`` (1 = latest)."""
    return f"""(
        SELECT d.*, l.* EXCLUDE ({key}, game_date), d.game_date - l.game_date AS days_ago,
               row_number() OVER (PARTITION BY d.{key}, d.game_date
                                  ORDER BY l.game_date DESC, nba_game_id DESC) AS age
        FROM (SELECT DISTINCT {key}, game_date FROM {logs_table}) d
        LEFT JOIN {logs_table} l ON l.{key} = d.{key} AND l.game_date < d.game_date
    )"""


NBA_FEATURES_BACKFILL = f"SELECT * FROM {NBA_FEATURE_ROWS}"

NBA_FEATURES_DAILY = f"{NBA_FEATURES_BACKFILL} WHERE game_date = '2026-04-12'"

MLB_FEATURES_BACKFILL = f"SELECT * FROM {MLB_FEATURE_ROWS}"

MLB_FEATURES_DAILY = f"{MLB_FEATURES_BACKFILL} WHERE game_date = '2026-04-12'"

ROLLING_PLAYER_STATS = f"""
SELECT player_id, game_date, prop_type, count(log_id) AS prior_games,
       avg(stat) FILTER (age <= 5) AS rolling_avg_5g,
       avg(stat) FILTER (age <= 10) AS rolling_avg_10g,
       avg(stat) FILTER (age <= 20) AS rolling_avg_20g,
       stddev_samp(stat) FILTER (age <= 10) AS rolling_std_10g, min(days_ago) AS rest_days
FROM (
    SELECT *, {NBA_STAT} AS stat
    FROM (SELECT *, unnest({NBA_PROP_TYPES}) AS prop_type
          FROM {_prior_logs_sql("player_game_logs", "player_id")})
) GROUP BY ALL
"""

TEAM_REST_AND_FORM = f"""
WITH form AS (
    SELECT team_id, game_date, min(days_ago) AS rest_days,
           count(*) FILTER (days_ago <= 7) AS games_last_7d,
           avg(plus_minus) FILTER (age <= 10) AS avg_margin_10g
    FROM {_prior_logs_sql("team_game_logs", "team_id")} GROUP BY ALL
), sides AS (FROM team_game_logs JOIN form USING (team_id, game_date))
SELECT team_id, nba_game_id, game_date,
       CASE WHEN matchup LIKE '% vs. %' THEN true WHEN matchup LIKE '% @ %' THEN false
       END AS is_home,
       rest_days, coalesce(rest_days = 1, false) AS back_to_back, games_last_7d, avg_margin_10g,
       (SELECT IF(count(*) = 1, min(o.rest_days), NULL) FROM sides o
        WHERE o.nba_game_id = s.nba_game_id AND o.log_id != s.log_id) AS opponent_rest_days
FROM sides s
"""

OPPONENT_DEFENSE_BY_POSITION = """
WITH faced AS (
    SELECT l.*, coalesce(p.player_position, 'unknown') AS player_position,
           trim(CASE WHEN matchup LIKE '% vs. %' THEN matchup[instr(matchup, ' vs. ') + 5:]
                     WHEN matchup LIKE '% @ %' THEN matchup[instr(matchup, ' @ ') + 3:] END)
               AS opponent
    FROM player_game_logs l LEFT JOIN players p ON p.player_id = l.player_id AND sport = 'NBA'
    WHERE opponent != ''
)
SELECT d.*, count(log_id) AS prior_logs, avg(pts) AS pts_allowed, avg(reb) AS reb_allowed,
       avg(ast) AS ast_allowed
FROM (SELECT DISTINCT opponent, season, player_position, game_date FROM faced) d
LEFT JOIN faced f ON f.opponent = d.opponent AND f.season = d.season
    AND f.player_position = d.player_position AND f.game_date < d.game_date
GROUP BY ALL
"""

PLAYER_CONTEXT_FEATURES = f"""
WITH ratings AS {SEASON_RATINGS}, workload AS (
    SELECT player_id, game_date, avg(minutes_played) AS avg_minutes, avg(usg_pct) AS avg_usage,
           avg(fga) AS avg_fga, avg(fta) AS avg_fta
    FROM {_prior_logs_sql("player_game_logs", "player_id")} WHERE age <= 10 GROUP BY ALL
), logs AS (
    SELECT *, (SELECT IF(count(*) = 1, min(t.team_id), NULL) FROM team_game_logs t
               WHERE t.nba_game_id = l.nba_game_id AND t.team_id != l.team_id) AS opponent_team_id
    FROM player_game_logs l
)
SELECT player_id, nba_game_id, avg_minutes, avg_usage, avg_fga, avg_fta, opponent_team_id,
       own.pace AS team_pace, other.pace AS opponent_pace, other.def_rating AS opponent_def_rating
FROM logs l JOIN workload USING (player_id, game_date)
LEFT JOIN ratings own ON own.team_id = l.team_id AND own.season = l.season
LEFT JOIN ratings other ON other.team_id = opponent_team_id AND other.season = l.season
"""

LABEL_COVERAGE = f"""
WITH closings AS (
    SELECT {LOCAL_DATE} AS game_date, prop_type, point, nba_player_id AS player_id
    FROM player_props JOIN games USING (game_id)
    WHERE outcome = 'Over' AND player_name IS NOT NULL AND prop_type IN {NBA_PROP_TYPES}
      AND sport = 'basketball_nba' AND commence_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id, player_name, prop_type, bookmaker ORDER BY {CLOSING_ORDER})
), classed AS (
    SELECT *, {NBA_STAT} AS stat,
           CASE WHEN player_id IS NULL THEN 'unresolved' WHEN log_id IS NULL THEN 'no_log'
                WHEN stat + point IS NULL THEN 'no_value' ELSE 'labelled' END AS class
    FROM closings LEFT JOIN (
        FROM player_game_logs
        QUALIFY row_number() OVER (PARTITION BY player_id, game_date ORDER BY nba_game_id) = 1
    ) USING (player_id, game_date)
)
SELECT game_date, prop_type, count(*) AS series,
       count(*) FILTER (class = 'unresolved') AS unresolved,
       count(*) FILTER (class = 'no_log') AS no_log,
       count(*) FILTER (class = 'no_value') AS no_value,
       count(*) FILTER (class = 'labelled') AS labelled,
       count(*) FILTER (stat > point) AS overs, count(*) FILTER (stat = point) AS pushes
FROM classed GROUP BY ALL
"""

_IMPUTED_COLUMNS = "line_movement rolling_avg_5g rolling_avg_10g rolling_avg_20g rolling_std_10g rest_days".split()
_MEDIAN_FILL_EXPRS = [
    f"coalesce({name}, median({name}::DOUBLE) OVER (PARTITION BY prop_type)) AS {name}"
    for name in _IMPUTED_COLUMNS
]

IMPUTE_FEATURES = f"""
SELECT player_id, game_id, prop_type, bookmaker, implied_prob_over, {", ".join(_MEDIAN_FILL_EXPRS[:-1])},
       coalesce(is_home::DOUBLE, 0.5) AS is_home, {_MEDIAN_FILL_EXPRS[-1]},
       list_position({NBA_PROP_TYPES}, prop_type) - 1 AS prop_type_encoded
FROM {NBA_FEATURE_ROWS}
"""

SORTED_INPUT_VALUES = f"""
SELECT prop_type, feature, count(*) - count(value) AS null_count,
       coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS sorted_values
FROM (SELECT prop_type, unnest({_IMPUTED_COLUMNS}) AS feature, unnest([{", ".join(_IMPUTED_COLUMNS)}]) AS value
      FROM {NBA_FEATURE_ROWS})
GROUP BY ALL
"""

TEMPORAL_SPLIT = f"""
WITH scoped AS (
    SELECT *, max(game_date) OVER (PARTITION BY model_scope) - 2 AS cutoff
    FROM (SELECT unnest({NBA_PROP_TYPES} || ['pooled']) AS model_scope)
    LEFT JOIN {NBA_FEATURE_ROWS}
        ON model_scope IN (prop_type, 'pooled') AND actual_result IS NOT NULL
)
SELECT model_scope, cutoff, count(*) FILTER (game_date <= cutoff) AS train_rows,
       count(*) FILTER (game_date > cutoff) AS val_rows,
       count(*) FILTER (game_date > cutoff AND actual_result = 1) AS val_positives,
       CASE WHEN train_rows + val_rows < IF(model_scope = 'pooled', 100, 50) THEN 'insufficient'
            WHEN train_rows = 0 THEN 'empty_training' ELSE 'ready' END AS split_status,
       val_positives >= 2 AND val_rows - val_positives >= 2 AS can_calibrate
FROM scoped GROUP BY model_scope, cutoff
"""


def _unpivot_features_sql(features_sql: str) -> str:
    return f"""(
        FROM (SELECT * REPLACE (is_home::DOUBLE AS is_home, rest_days::DOUBLE AS rest_days)
              FROM {features_sql})
        UNPIVOT INCLUDE NULLS (figure FOR feature IN (
            line, implied_prob_over, line_movement, rolling_avg_5g, rolling_avg_10g,
            rolling_avg_20g, rolling_std_10g, is_home, rest_days))
    )"""


FEATURE_SKEW_AUDIT = f"""
SELECT h.prop_type, h.feature, count(*) AS history_rows, count(m.feature) AS paired,
       count(m.feature) FILTER ((h.figure IS NULL) != (m.figure IS NULL)) AS null_mismatches,
       count(*) FILTER (abs(h.figure - m.figure) > 1e-6) AS changed,
       avg(abs(h.figure - m.figure)) FILTER (abs(h.figure - m.figure) > 1e-6) AS mean_abs_change
FROM {_unpivot_features_sql(NBA_FEATURE_ROWS)} h
LEFT JOIN {_unpivot_features_sql(nba_feature_rows_sql("player_props", "player_game_logs"))} m
  ON h.player_id = m.player_id AND h.game_id = m.game_id AND h.prop_type = m.prop_type
 AND h.bookmaker IS NOT DISTINCT FROM m.bookmaker AND h.feature = m.feature
GROUP BY ALL
"""
