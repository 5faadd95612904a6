"""DuckDB SQL equivalents of the pick queries."""

from lineflow.queries.shared_sql import GRADED_NBA_PICKS, MLB_STAT

SLOT_ALLOCATION = """
SELECT sport, game_date, prop_type, count(*) AS candidates, max(edge) AS best_edge,
       10 // count(*) OVER slate + (
           row_number() OVER (slate ORDER BY max(edge) DESC, prop_type) <= 10 % count(*) OVER slate
       )::INT AS slots,
       least(slots, candidates) AS slots_used
FROM recommendations WHERE edge IS NOT NULL GROUP BY sport, game_date, prop_type
WINDOW slate AS (PARTITION BY sport, game_date)
"""

RANK_PICKS = f"""
WITH marked AS (
    SELECT rec_id, sport, game_date, prop_type, edge, slots >= row_number() OVER (
        PARTITION BY sport, game_date, prop_type ORDER BY edge DESC, rec_id) AS has_slot
    FROM recommendations JOIN ({SLOT_ALLOCATION}) USING (sport, game_date, prop_type)
    WHERE edge IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY sport, game_date
    ORDER BY IF(has_slot, prop_type, NULL) NULLS LAST, edge DESC, rec_id) AS new_rank
FROM marked
"""

NBA_SETTLE_PICKS = f"""
SELECT rec_id,
       CASE WHEN hit IS NOT NULL THEN 'settled'
            WHEN sport = 'NBA' AND r.settled_at IS NULL AND game_date < '2026-04-05' THEN 'expired'
            ELSE 'unchanged' END AS action,
       coalesce(hit, r.actual_result) AS actual_result,
       coalesce(stat, r.actual_stat_value) AS actual_stat_value,
       IF(action = 'unchanged', r.settled_at, TIMESTAMP '2026-04-12 15:20:00') AS settled_at
FROM recommendations r LEFT JOIN {GRADED_NBA_PICKS} USING (rec_id)
"""

MLB_SETTLE_PICKS = f"""
WITH fitting AS (
    SELECT rec_id, line, mlb_game_pk, log_id, {MLB_STAT} AS stat FROM recommendations r
    JOIN player_name_mappings m ON m.sport = r.sport AND odds_api_name = player_name
    JOIN mlb_player_game_logs l ON l.player_id = m.player_id AND l.game_date = r.game_date
    WHERE r.sport = 'MLB' AND settled_at IS NULL AND r.game_date < '2026-04-12'
      AND line IS NOT NULL AND stat IS NOT NULL
), graded AS (
    SELECT rec_id, first(stat > line ORDER BY mlb_game_pk, log_id) AS hit,
           sum(stat)::DECIMAL(10,2) AS total
    FROM fitting GROUP BY ALL
)
SELECT rec_id, IF(hit IS NULL, 'unchanged', 'settled') AS action,
       coalesce(hit, r.actual_result) AS actual_result,
       coalesce(total, r.actual_stat_value) AS actual_stat_value,
       IF(hit IS NULL, r.settled_at, TIMESTAMP '2026-04-12 16:00:00') AS settled_at
FROM recommendations r LEFT JOIN graded USING (rec_id)
"""

NEWLY_COMPLETED_DATES = f"""
SELECT game_date, count(*) FILTER (action = 'settled') AS settled_now,
       count(*) FILTER (action = 'expired') AS expired_now,
       count(*) FILTER (pick_rank <= 10) AS top_picks
FROM recommendations JOIN ({NBA_SETTLE_PICKS}) s USING (rec_id) WHERE sport = 'NBA'
GROUP BY game_date
HAVING settled_now > 0 AND bool_and(s.settled_at IS NOT NULL) FILTER (pick_rank <= 10)
"""

_COMPLETED_TOP_PICKS = """(
    FROM recommendations WHERE pick_rank <= 10
    QUALIFY bool_and(settled_at IS NOT NULL) OVER (PARTITION BY sport, game_date)
)"""

DAILY_RECAP = f"""
SELECT sport, game_date, count(*) AS picks, count(actual_result) AS resolved,
       count(*) FILTER (actual_result) AS hits,
       IF(resolved = 0, 0, round_even(100 * hits / resolved, 0))::INT AS hit_pct,
       avg(coalesce(edge, 0)::DOUBLE) AS avg_edge
FROM {_COMPLETED_TOP_PICKS} GROUP BY sport, game_date
"""

RECAP_LINES = f"""
SELECT rec_id, game_date,
       row_number() OVER (PARTITION BY game_date ORDER BY pick_rank, rec_id) AS line_no,
       player_name,
       CASE prop_type WHEN 'player_points' THEN 'Points' WHEN 'player_rebounds' THEN 'Rebounds'
            WHEN 'player_assists' THEN 'Assists' WHEN 'player_threes' THEN '3-Pointers'
            WHEN 'player_threes_attempts' THEN '3PA' ELSE prop_type END AS prop_label,
       CASE actual_result WHEN true THEN 'hit' WHEN false THEN 'miss' ELSE 'unknown' END AS verdict,
       'O ' || line::DOUBLE AS line_text,
       coalesce(IF(actual_result IS NULL, NULL, trunc(actual_stat_value)::VARCHAR), chr(8212))
           AS stat_text,
       coalesce(IF(edge < 0, '-', '+') || round(abs(edge), 3), 'n/a') AS edge_text
FROM {_COMPLETED_TOP_PICKS} WHERE sport = 'NBA'
"""

TOP_PICK_COUNTS = """
SELECT sport, game_date, prop_type, count(*) AS picks,
       count(*) / sum(count(*)) OVER (PARTITION BY sport, game_date) AS pick_share
FROM recommendations WHERE pick_rank <= 10 GROUP BY sport, game_date, prop_type
"""

ACCURACY_SUMMARY = """
SELECT sport, game_date, count(*) FILTER (top_result) AS top_10_hits,
       count(top_result) AS top_10_total, top_10_hits / nullif(top_10_total, 0) AS top_10_hit_rate,
       avg(edge::DOUBLE) FILTER (top_result) AS avg_edge_hits,
       avg(edge::DOUBLE) FILTER (NOT top_result) AS avg_edge_misses,
       count(settled_at) AS settled, count(*) AS total
FROM (SELECT *, IF(pick_rank <= 10, actual_result, NULL) AS top_result FROM recommendations)
GROUP BY sport, game_date
"""

# Amounts are integers scaled by 10,000 until the final SELECT so that rounding is exact.
PICK_PROFIT_LEDGER = """
WITH bets AS (
    SELECT *, (implied_prob * 10000)::BIGINT AS p, 10000 * (10000 - p) AS gain,
           IF(actual_result, sign(gain) * ((2 * abs(gain) + p) // (2 * p)), -10000) AS won
    FROM recommendations WHERE actual_result IS NOT NULL AND implied_prob > 0
), days AS (
    SELECT sport, strategy, game_date, count(*) AS bets, sum(won) AS day_won,
           sum(sum(won)) OVER so_far AS total, sum(count(*)) OVER so_far AS staked
    FROM (SELECT *, 'all' AS strategy FROM bets
          UNION ALL SELECT *, 'positive_edge' FROM bets WHERE edge > 0
          UNION ALL SELECT *, 'top_10' FROM bets WHERE pick_rank <= 10)
    GROUP BY sport, strategy, game_date
    WINDOW so_far AS (PARTITION BY sport, strategy ORDER BY game_date)
)
SELECT sport, strategy, game_date, bets, day_won::BIGINT * 0.0001 AS profit,
       total::BIGINT * 0.0001 AS total_profit, total / 10000 / staked AS total_roi,
       (greatest(max(total) OVER (PARTITION BY sport, strategy ORDER BY game_date), 0)
        - total)::BIGINT * 0.0001 AS drawdown
FROM days
"""
