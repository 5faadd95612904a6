"""DuckDB SQL for the name-matching and game-linking queries that can be expressed in SQL."""

from lineflow.queries.shared_sql import (
    LOCAL_DATE,
    MLB_FEATURE_ROWS,
    NBA_FEATURE_ROWS,
    SPORT_CODE_EXPR,
)

PROP_PLAYER_ID_BACKFILL = f"""
WITH mapped AS (
    SELECT p.*, IF(m.sport = 'NBA', player_id, NULL) AS nba,
           IF(m.sport = 'MLB', player_id, NULL) AS mlb
    FROM player_props p LEFT JOIN games g USING (game_id)
    LEFT JOIN player_name_mappings m ON odds_api_name = player_name AND m.sport = {SPORT_CODE_EXPR}
)
SELECT prop_id, coalesce(p.nba_player_id, nba) AS nba_player_id,
       coalesce(p.mlb_player_id, mlb) AS mlb_player_id,
       p.nba_player_id IS NULL AND nba IS NOT NULL OR p.mlb_player_id IS NULL AND mlb IS NOT NULL
           AS filled
FROM mapped p
"""

LINK_GAMES_BY_TEAM_TABLE = f"""
WITH official AS (
    SELECT nba_game_id, game_date, matchup LIKE '% vs. %' AS at_home,
           string_split(matchup, IF(at_home, ' vs. ', ' @ ')) AS sides,
           trim(sides[IF(at_home, 1, 2)]) AS home, trim(sides[IF(at_home, 2, 1)]) AS away
    FROM team_game_logs ANTI JOIN games USING (nba_game_id)
    WHERE len(sides) = 2 AND home != '' AND away != ''
    QUALIFY log_id = min(log_id) OVER (PARTITION BY nba_game_id)
), chosen AS (
    SELECT o.nba_game_id, game_id, {LOCAL_DATE} - game_date AS day_offset
    FROM official o
    JOIN teams h ON h.sport = 'NBA' AND h.abbreviation = home
    JOIN teams a ON a.sport = 'NBA' AND a.abbreviation = away
    JOIN games g ON lower(home_team) = lower(h.full_name) AND lower(away_team) = lower(a.full_name)
    WHERE g.sport = 'basketball_nba' AND g.nba_game_id IS NULL AND abs(day_offset) <= 1
    QUALIFY row_number() OVER (PARTITION BY o.nba_game_id ORDER BY abs(day_offset), game_id) = 1
)
SELECT * FROM chosen
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY abs(day_offset), nba_game_id) = 1
"""

_ALL_FEATURE_ROWS = f"""
    SELECT 'NBA' AS sport, * FROM {NBA_FEATURE_ROWS}
    UNION ALL SELECT 'MLB', * FROM {MLB_FEATURE_ROWS}
"""

MAPPING_REVIEW_REPAIR = f"""
WITH reviewed AS (
    SELECT p.*, m.sport, m.player_id AS new_id,
           IF(m.sport = 'NBA', nba_player_id, mlb_player_id) AS old_id
    FROM player_props p LEFT JOIN games g USING (game_id)
    LEFT JOIN player_name_mappings m
      ON verified AND odds_api_name = player_name AND m.sport = {SPORT_CODE_EXPR}
), touched AS (
    SELECT DISTINCT sport, unnest([old_id, new_id]) AS player_id, game_id, prop_type, bookmaker
    FROM reviewed WHERE outcome = 'Over' AND old_id IS DISTINCT FROM new_id
), both_times AS (
    SELECT *, false AS is_new FROM ({_ALL_FEATURE_ROWS})
    UNION ALL SELECT *, true FROM (
        WITH player_props AS (
            SELECT * EXCLUDE (sport) REPLACE (
                IF(sport = 'NBA', new_id, nba_player_id) AS nba_player_id,
                IF(sport = 'MLB', new_id, mlb_player_id) AS mlb_player_id)
            FROM reviewed
        ) {_ALL_FEATURE_ROWS}
    )
)
SELECT t.*, game_date,
       CASE WHEN count(*) = 2 THEN 'rebuilt' WHEN bool_or(is_new) THEN 'added' ELSE 'removed'
       END AS action,
       max(line) FILTER (is_new) AS line, max(line_movement) FILTER (is_new) AS line_movement,
       max(rolling_avg_10g) FILTER (is_new) AS rolling_avg_10g,
       max(actual_result) FILTER (is_new) AS actual_result
FROM touched t JOIN both_times f
  ON f.sport = t.sport AND f.player_id = t.player_id AND f.game_id = t.game_id
 AND f.prop_type = t.prop_type AND f.bookmaker IS NOT DISTINCT FROM t.bookmaker
GROUP BY ALL
"""
