"""DuckDB SQL for the individual load stages."""

from lineflow.queries.shared_sql import (
    LISTED_NBA_PLAYERS,
    MERGED_TEAMS,
    PLAYER_LOG_ENTRIES,
    SEASON_RATINGS,
    added_odds_sql,
    first_team_logs_sql,
    merged_games_sql,
    merged_mlb_players_sql,
    merged_scores_sql,
)

GAMES_UPSERT = f"""
SELECT * EXCLUDE (last_response_id) FROM {merged_games_sql("'events', 'mlb_events'")}
"""

SCORES_UPSERT = (
    f"""SELECT * FROM {merged_scores_sql("'scores', 'mlb_scores'", "games")}"""
)

ODDS_APPEND_SNAPSHOTS = f"""
SELECT response_id, game_id, bookmaker, market AS market_type, name AS outcome_name, price, point,
       last_update, fetched_at
FROM {added_odds_sql("'odds', 'mlb_odds'", "games")}
"""

TEAMS_UPSERT = f"SELECT * FROM {MERGED_TEAMS}"

NBA_PLAYERS_UPSERT = f"""
SELECT * EXCLUDE (sport, bats, throws, arrival) FROM (
    SELECT *, 0 AS arrival FROM players WHERE sport = 'NBA'
    UNION ALL BY NAME FROM {LISTED_NBA_PLAYERS} WHERE is_active
) QUALIFY arrival = max(arrival) OVER (PARTITION BY player_id)
"""

MLB_PLAYERS_UPSERT = f"SELECT * FROM {merged_mlb_players_sql('teams')}"

TEAM_SEASON_STATS_UPSERT = f"SELECT * FROM {SEASON_RATINGS}"

TEAM_LOGS_INSERT_NEW = f"""
SELECT * EXCLUDE (arrival), true AS is_new
FROM {first_team_logs_sql()} ANTI JOIN team_game_logs USING (team_id, nba_game_id)
UNION ALL BY NAME SELECT * EXCLUDE (log_id, fetched_at), false AS is_new FROM team_game_logs
"""

PLAYER_LOG_QUARANTINE = f"""
WITH judged AS (
    SELECT *, coalesce(fault, CASE WHEN player_id NOT IN (
        SELECT player_id FROM players WHERE sport = 'NBA') THEN 'unknown_player' END) AS reason
    FROM {PLAYER_LOG_ENTRIES} WHERE measure = 'Base'
)
SELECT response_id, e_no - 1 AS entry_index, player_id, nba_game_id,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN log_id IS NULL
             AND arrival = min(arrival) OVER (PARTITION BY player_id, nba_game_id, reason)
            THEN 'inserted' ELSE 'duplicate' END AS verdict
FROM judged LEFT JOIN player_game_logs USING (player_id, nba_game_id)
"""
