"""DuckDB SQL for the operational queries."""

from lineflow.queries.shared_sql import (
    BATTING_ENTRIES,
    LOCAL_START,
    MLB_STAT,
    NBA_STAT,
    PLAYER_LOG_ENTRIES,
)
from lineflow.sports import MLB, NBA, Sport

TRACKED_PLAYERS = """
WITH quoted AS (
    SELECT DISTINCT player_id FROM player_name_mappings
    WHERE sport = 'NBA' AND player_id IS NOT NULL
      AND odds_api_name IN (SELECT player_name FROM player_props)
), played AS (
    SELECT player_id, avg(minutes_played) AS avg_minutes
    FROM player_game_logs WHERE season = '2025-26' GROUP BY ALL
), selected AS (
    SELECT player_id, quoted.player_id IS NOT NULL AS has_props, avg_minutes, false AS bootstrap
    FROM quoted FULL JOIN played USING (player_id) WHERE has_props OR round(avg_minutes, 6) > 20
)
SELECT * FROM selected
UNION ALL SELECT player_id, false, avg_minutes, true FROM players LEFT JOIN played USING (player_id)
WHERE sport = 'NBA' AND NOT EXISTS (FROM selected)
"""

UPCOMING_GAMES = """
SELECT game_id, sport, home_team, away_team, commence_time,
       row_number() OVER (PARTITION BY sport ORDER BY commence_time, game_id) AS request_order
FROM games WHERE sport IN ('basketball_nba', 'baseball_mlb') AND commence_time >= '2026-04-12'
"""


def _foreign_key_check_sql(
    table: str, column: str, parent_table: str, sport_filter: str = "true"
) -> str:
    parent_key = {"games": "game_id", "players": "player_id", "teams": "team_id"}[
        parent_table
    ]
    return f"""
    SELECT '{table}.{column}' AS check_name, count(*) AS rows_checked, count(*) FILTER (
        NOT EXISTS (FROM {parent_table} p WHERE p.{parent_key} = c.{column} AND {sport_filter})
    ) AS violations FROM {table} c WHERE {column} IS NOT NULL
    """


def _unique_key_check_sql(table: str, columns: str, row_filter: str = "true") -> str:
    return f"""
    SELECT '{table}.unique', count(*), count(*) - count(DISTINCT row({columns}))
    FROM (SELECT {columns} FROM {table} WHERE {row_filter}) WHERE COLUMNS(*) IS NOT NULL
    """


INTEGRITY_REPORT = "UNION ALL".join(
    [
        _foreign_key_check_sql("odds", "game_id", "games"),
        _foreign_key_check_sql("player_props", "game_id", "games"),
        _foreign_key_check_sql("scores", "game_id", "games"),
        _foreign_key_check_sql(
            "player_props", "nba_player_id", "players", "p.sport = 'NBA'"
        ),
        _foreign_key_check_sql(
            "player_game_logs", "player_id", "players", "p.sport = 'NBA'"
        ),
        _foreign_key_check_sql(
            "player_props", "mlb_player_id", "players", "p.sport = 'MLB'"
        ),
        _foreign_key_check_sql(
            "mlb_player_game_logs", "player_id", "players", "p.sport = 'MLB'"
        ),
        _foreign_key_check_sql(
            "player_name_mappings", "player_id", "players", "p.sport = c.sport"
        ),
        _foreign_key_check_sql("players", "team_id", "teams", "p.sport = c.sport"),
        _foreign_key_check_sql("team_game_logs", "team_id", "teams", "p.sport = 'NBA'"),
        _unique_key_check_sql(
            "odds", "game_id, bookmaker, market_type, outcome_name, last_update"
        ),
        _unique_key_check_sql("games", "nba_game_id"),
        _unique_key_check_sql("teams", "abbreviation", "sport = 'NBA'"),
        _unique_key_check_sql("mlb_player_game_logs", "player_id, mlb_game_pk"),
    ]
)

LOAD_VOLUME_REPORT = """
SELECT sport, prop_type, count(*) AS prop_rows, count(DISTINCT game_id) AS game_count,
       count(DISTINCT player_name) AS name_count, count(DISTINCT bookmaker) AS bookmaker_count,
       count(*) FILTER (nba_player_id IS NOT NULL OR mlb_player_id IS NOT NULL) AS resolved_rows,
       max(fetched_at) AS last_fetched_at
FROM player_props LEFT JOIN games USING (game_id) GROUP BY ALL
"""

GAME_TIME_MIGRATION = f"""
SELECT game_id, epoch_us(commence_time) AS commence_epoch_us, {LOCAL_START} AS local_start,
       local_start::DATE AS game_date, game_date != commence_time::DATE AS date_shifted
FROM games
"""

EXACT_MARKET_COVERAGE = """
SELECT bookmaker, period, count(*) AS quotes, count(DISTINCT game_id) AS games,
       count(DISTINCT player_name) AS players,
       count(DISTINCT (game_id, player_name, prop_type)) AS series
FROM (SELECT *, unnest([fetched_at::DATE::VARCHAR, 'all']) AS period FROM player_props)
WHERE COLUMNS(['bookmaker', 'game_id', 'player_name', 'prop_type']) IS NOT NULL GROUP BY ALL
"""


def _stat_corrections_sql(sport: Sport, entries_sql: str, stat_expr: str) -> str:
    logs_table = sport.logs.name
    game_key = sport.log_order[0]
    stat_columns = [name for name, dtype in sport.logs.types.items() if dtype == "int"]
    return f"""(
    WITH newest AS (
        FROM {entries_sql} QUALIFY arrival = max(arrival) OVER (PARTITION BY player_id, {game_key})
    ), compared AS (
        SELECT log_id, unnest({stat_columns}) AS stat, player_id, l.game_date,
               unnest([{", ".join(f"l.{name}" for name in stat_columns)}]) AS stored_value,
               unnest([{", ".join(f"n.{name}" for name in stat_columns)}]) AS new_value
        FROM {logs_table} l JOIN newest n USING (player_id, {game_key}) WHERE l.fetched_at < reported_at
    ), decided AS (
        SELECT log_id, (MAP {sport.stats})[prop_type] AS stat, line, actual_result
        FROM recommendations r
        JOIN player_name_mappings m ON m.sport = r.sport AND odds_api_name = player_name
        JOIN {logs_table} l ON l.player_id = m.player_id AND l.game_date = r.game_date
        WHERE r.sport = '{sport.code}' AND line IS NOT NULL AND actual_result IS NOT NULL
          AND {stat_expr} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY {game_key}, log_id) = 1
    )
    SELECT '{sport.code}' AS sport, compared.*, count(line) AS picks,
           count(*) FILTER (actual_result != (new_value > line)) AS overturned
    FROM compared LEFT JOIN decided USING (log_id, stat)
    WHERE new_value IS NOT NULL AND stored_value IS DISTINCT FROM new_value GROUP BY ALL
    )"""


_VALID_BASE_ENTRIES = (
    f"(FROM {PLAYER_LOG_ENTRIES} WHERE measure = 'Base' AND fault IS NULL)"
)

STAT_CORRECTION_AUDIT = f"""
SELECT * FROM {_stat_corrections_sql(NBA, _VALID_BASE_ENTRIES, NBA_STAT)}
UNION ALL FROM {_stat_corrections_sql(MLB, BATTING_ENTRIES, MLB_STAT)}
"""
