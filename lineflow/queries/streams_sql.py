"""DuckDB SQL for each stream's expected output once all available input is processed."""

from lineflow.queries.markets_sql import PROP_LINE_MOVEMENT
from lineflow.queries.shared_sql import (
    BATTER_LINES,
    GRADED_NBA_PICKS,
    SPORT_CODE_EXPR,
    added_odds_sql,
    merged_games_sql,
    quotes_sql,
)

_ODDS_ENDPOINTS = "'odds', 'mlb_odds'"

STREAM_ODDS_SNAPSHOTS = f"""
SELECT game_id, bookmaker, market AS market_type, name AS outcome_name, last_update, price, point
FROM {added_odds_sql(_ODDS_ENDPOINTS, quotes_sql(_ODDS_ENDPOINTS, on_games=True), "(FROM odds LIMIT 0)")}
"""

STREAM_PROP_SNAPSHOTS = f"""
SELECT response_id, game_id, bookmaker, market AS prop_type, description AS player_name,
       name AS outcome, price, point, last_update,
       IF(m.sport = 'NBA', player_id, NULL) AS nba_player_id,
       IF(m.sport = 'MLB', player_id, NULL) AS mlb_player_id
FROM {quotes_sql("'player_props', 'mlb_player_props'", on_games=False)} JOIN games g USING (game_id)
LEFT JOIN player_name_mappings m ON odds_api_name = description AND m.sport = {SPORT_CODE_EXPR}
"""

STREAM_GAMES_UPSERT = (
    f"""SELECT * EXCLUDE (is_new) FROM {merged_games_sql("'events', 'mlb_events'")}"""
)

STREAM_BATTER_LOGS = f"""
SELECT player_id, mlb_game_pk, game_date, opponent_team_id, plate_appearances, hits, home_runs, rbi,
       total_bases
FROM {BATTER_LINES} ANTI JOIN mlb_player_game_logs USING (player_id, mlb_game_pk)
WHERE player_id IN (SELECT player_id FROM players WHERE sport = 'MLB')
"""

STREAM_PROP_LINE_STATE = f"""
SELECT game_id, player_name, prop_type, bookmaker, outcome, snapshots, opening_line,
       closing_line AS current_line, closing_price AS current_price, line_movement,
       closing_prob AS current_prob
FROM ({PROP_LINE_MOVEMENT})
"""

STREAM_HOURLY_QUOTES = """
SELECT bookmaker, date_trunc('hour', last_update) AS hour_start, count(*) AS quotes,
       count(*) FILTER (nba_player_id IS NULL AND mlb_player_id IS NULL) AS unresolved,
       count(*) FILTER (fetched_at > last_update + INTERVAL 6 HOUR) AS late,
       floor(max(epoch_us(fetched_at) - epoch_us(last_update)) / 1e6)::BIGINT AS max_delay_seconds
FROM player_props WHERE last_update IS NOT NULL AND bookmaker IS NOT NULL GROUP BY ALL
"""

STREAM_SETTLE_PICKS = f"""
SELECT rec_id, nba_game_id, stat AS actual_stat_value, hit AS actual_result
FROM {GRADED_NBA_PICKS}
"""
