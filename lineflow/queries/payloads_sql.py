"""DuckDB SQL for the payload queries."""

from lineflow.queries.shared_sql import (
    BATTER_LINES,
    FINAL_GAMES,
    PLAYER_LOG_ENTRIES,
    USABLE_RESPONSES,
    entries_sql,
    json_field,
    first_player_logs_sql,
    quotes_sql,
)

LATEST_PAYLOADS = """
SELECT response_id, endpoint, params, fetched_at, response,
       row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
           AS newest_of_endpoint
FROM raw_api_responses WHERE status = 'success'
QUALIFY 1 = row_number() OVER (
    PARTITION BY endpoint, params ORDER BY fetched_at DESC, response_id DESC)
"""

ENDPOINT_HEALTH = f"""
WITH required AS (
    SELECT true AS is_required, unnest([
        'events', 'odds', 'scores', 'player_props',
        'mlb_events', 'mlb_odds', 'mlb_scores', 'mlb_player_props',
        'nba_api/teams', 'nba_api/players', 'nba_api/player_game_logs', 'nba_api/team_game_logs',
        'nba_api/team_season_stats',
        'mlb_api/teams', 'mlb_api/players', 'mlb_api/schedule', 'mlb_api/boxscore']) AS endpoint
), calls AS (
    SELECT *, response_id IN (SELECT response_id FROM {USABLE_RESPONSES}) AS is_usable
    FROM raw_api_responses
)
SELECT endpoint, count(response_id) AS calls, count(*) FILTER (status != 'success') AS failed,
       count(*) FILTER (is_usable) AS usable,
       count(*) FILTER (status = 'success' AND NOT is_usable) AS unreadable,
       max(fetched_at) FILTER (status = 'success') AS last_success_at,
       count(is_required) > 0 AND last_success_at IS NULL AS is_missing
FROM calls FULL JOIN required USING (endpoint) GROUP BY endpoint
"""

FLATTEN_GAME_ODDS = f"""
SELECT response_id, game_id, bookmaker, market AS market_type, name AS outcome_name, price, point,
       last_update
FROM {quotes_sql("'odds', 'mlb_odds'", on_games=True)}
"""

FLATTEN_PLAYER_PROPS = f"""
SELECT response_id, game_id, bookmaker, market AS prop_type, description AS player_name,
       name AS outcome, price, point, last_update
FROM {quotes_sql("'player_props', 'mlb_player_props'", on_games=False)}
"""

UNKNOWN_GAME_REPORT = f"""
WITH mentions AS (
    SELECT {json_field("id")} AS game_id, endpoint, fetched_at
    FROM {entries_sql("'odds', 'player_props', 'scores', 'mlb_odds', 'mlb_player_props', 'mlb_scores'")}
), announced AS (SELECT {json_field("id")} AS id FROM {entries_sql("'events', 'mlb_events'")})
SELECT game_id, endpoint, count(*) AS entries, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, EXISTS (FROM announced WHERE id = game_id) AS announced
FROM mentions ANTI JOIN games USING (game_id) WHERE game_id IS NOT NULL GROUP BY game_id, endpoint
"""

MLB_FINAL_GAMES = f"""
SELECT *, EXISTS (
    FROM {USABLE_RESPONSES} WHERE endpoint = 'mlb_api/boxscore' AND game_pk = mlb_game_pk
      AND json_type(body, '$.teams') = 'OBJECT') AS has_boxscore
FROM {FINAL_GAMES}
"""

MLB_BATTER_LINES = f"SELECT * FROM {BATTER_LINES}"

NBA_PLAYER_LOG_MERGE = f"""
SELECT b.* EXCLUDE (fault, measure, response_id, e_no, arrival, reported_at)
           REPLACE (usage AS usg_pct)
FROM {first_player_logs_sql()} b LEFT JOIN (
    SELECT player_id, nba_game_id, first(usg_pct ORDER BY arrival) AS usage
    FROM {PLAYER_LOG_ENTRIES} WHERE measure = 'Advanced' GROUP BY ALL
) USING (player_id, nba_game_id)
"""
