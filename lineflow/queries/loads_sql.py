"""DuckDB SQL for the load results, using each load's default dates and seasons."""

from lineflow.queries.shared_sql import (
    BATTER_LINES,
    LISTED_MLB_PLAYERS,
    LISTED_NBA_PLAYERS,
    LISTED_TEAMS,
    SEASON_RATINGS,
    added_odds_sql,
    first_player_logs_sql,
    first_team_logs_sql,
    merged_games_sql,
    merged_scores_sql,
    quotes_sql,
)


def _daily_market_load_sql(endpoint_prefix: str) -> str:
    return f"""
    WITH loaded AS {merged_games_sql(f"'{endpoint_prefix}events'")},
    all_odds AS (
        SELECT game_id FROM odds
        UNION ALL SELECT game_id FROM {added_odds_sql(f"'{endpoint_prefix}odds'", "loaded")}
    ), all_props AS (
        SELECT game_id FROM player_props
        UNION ALL SELECT game_id FROM {quotes_sql(f"'{endpoint_prefix}player_props'", on_games=False)}
    )
    SELECT game_id, sport, commence_time,
           (SELECT count(*) FROM all_odds o WHERE o.game_id = g.game_id) AS odds_rows,
           (SELECT count(*) FROM all_props p WHERE p.game_id = g.game_id) AS prop_rows,
           home_score, away_score, completed
    FROM loaded g LEFT JOIN {merged_scores_sql(f"'{endpoint_prefix}scores'", "loaded")} USING (game_id)
    """


def _market_backfill_sql(endpoint_prefix: str, date_from: str, date_to: str) -> str:
    date_filter = f"start::DATE BETWEEN '{date_from}' AND '{date_to}'"
    return f"""
    WITH scope AS (
        FROM {merged_games_sql(f"'{endpoint_prefix}events'", only=date_filter)} WHERE last_response_id IS NOT NULL
    ), new_odds AS {added_odds_sql(f"'{endpoint_prefix}odds'", "scope")},
    new_props AS {quotes_sql(f"'{endpoint_prefix}odds'", on_games=False)}
    SELECT game_id, commence_time, is_new,
           (SELECT count(*) FROM new_odds o WHERE o.game_id = g.game_id) AS odds_added,
           (SELECT count(*) FROM new_props p WHERE p.game_id = g.game_id) AS props_added,
           home_score, away_score, completed
    FROM scope g LEFT JOIN {merged_scores_sql(f"'{endpoint_prefix}scores'", "scope")} USING (game_id)
    """


NBA_ODDS_DAILY_LOAD = _daily_market_load_sql("")
MLB_ODDS_DAILY_LOAD = _daily_market_load_sql("mlb_")
NBA_ODDS_BACKFILL = _market_backfill_sql("", "2026-03-01", "2026-03-31")
MLB_ODDS_BACKFILL = _market_backfill_sql("mlb_", "2026-03-26", "2026-04-05")

_NBA_SEASON_FILTER = "season IN ('2022-23', '2023-24', '2024-25')"

NBA_STATS_BACKFILL = f"""
WITH known AS (
    SELECT player_id FROM players WHERE sport = 'NBA'
    UNION SELECT player_id FROM {LISTED_NBA_PLAYERS}
)
SELECT season, player_id, count(*) AS game_count, count(arrival) AS added,
       min(game_date) AS first_date, max(game_date) AS last_date, sum(pts)::BIGINT AS total_pts,
       sum(reb)::BIGINT AS total_reb, sum(ast)::BIGINT AS total_ast
FROM (
    FROM player_game_logs WHERE {_NBA_SEASON_FILTER}
    UNION ALL BY NAME FROM {first_player_logs_sql(_NBA_SEASON_FILTER)} SEMI JOIN known USING (player_id)
    ANTI JOIN player_game_logs USING (player_id, nba_game_id)
) GROUP BY ALL
"""

_MLB_SEASON_FILTER = "season IN ('2023', '2024', '2025')"

MLB_STATS_BACKFILL = f"""
WITH known AS (
    SELECT player_id, '' AS season FROM players WHERE sport = 'MLB'
    UNION SELECT player_id, season FROM {LISTED_MLB_PLAYERS} WHERE {_MLB_SEASON_FILTER}
)
SELECT season, player_id, count(*) AS game_count, count(*) - count(log_id) AS added,
       sum(hits)::BIGINT AS hits, sum(home_runs)::BIGINT AS home_runs,
       sum(total_bases)::BIGINT AS total_bases
FROM (
    FROM mlb_player_game_logs
    UNION ALL BY NAME
    FROM {BATTER_LINES} l ANTI JOIN mlb_player_game_logs USING (player_id, mlb_game_pk)
    WHERE strftime(game_date, '%m-%d') BETWEEN '03-15' AND '11-15'
      AND EXISTS (FROM known k WHERE k.player_id = l.player_id AND k.season <= l.season)
) WHERE {_MLB_SEASON_FILTER} AND player_id IS NOT NULL GROUP BY season, player_id
"""

RAW_LOG_REPLAY = f"""
WITH new_games AS {merged_games_sql("'events', 'mlb_events'", "(FROM games LIMIT 0)")},
nba_teams AS (FROM {LISTED_TEAMS} WHERE sport = 'NBA'),
nba_players AS (SELECT DISTINCT player_id FROM {LISTED_NBA_PLAYERS}),
mlb_players AS (SELECT DISTINCT player_id FROM {LISTED_MLB_PLAYERS})
SELECT 'games' AS table_name, count(*) AS row_count FROM new_games
UNION ALL SELECT 'odds', count(*)
    FROM {added_odds_sql("'odds', 'mlb_odds'", "new_games", "(FROM odds LIMIT 0)")}
UNION ALL SELECT 'player_props', count(*)
    FROM {quotes_sql("'player_props', 'mlb_player_props'", False)} SEMI JOIN new_games USING (game_id)
UNION ALL SELECT 'scores', count(*)
    FROM {merged_scores_sql("'scores', 'mlb_scores'", "new_games", "(FROM scores LIMIT 0)")}
UNION ALL SELECT 'teams', count(*) FROM {LISTED_TEAMS}
UNION ALL SELECT 'players', count(*) FROM (FROM nba_players UNION ALL FROM mlb_players)
UNION ALL SELECT 'player_game_logs', count(*)
    FROM {first_player_logs_sql()} SEMI JOIN nba_players USING (player_id)
UNION ALL SELECT 'mlb_player_game_logs', count(*)
    FROM {BATTER_LINES} SEMI JOIN mlb_players USING (player_id)
UNION ALL SELECT 'team_game_logs', count(*)
    FROM {first_team_logs_sql()} SEMI JOIN nba_teams USING (team_id)
UNION ALL SELECT 'team_season_stats', count(*)
    FROM {SEASON_RATINGS} SEMI JOIN nba_teams USING (team_id)
"""
