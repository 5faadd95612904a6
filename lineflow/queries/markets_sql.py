"""DuckDB SQL for the market queries."""

from lineflow.queries.shared_sql import (
    CLOSING_ORDER,
    LOCAL_DATE,
    OPENING_ORDER,
    SPORT_CODE_EXPR,
    implied_prob_sql,
)

PROP_LINE_MOVEMENT = f"""
WITH ends AS (
    SELECT *, count(*) OVER series AS snapshots,
           first(point) OVER (series ORDER BY {OPENING_ORDER}) AS opening_line,
           first(price) OVER (series ORDER BY {OPENING_ORDER}) AS opening_price
    FROM player_props
    WHERE COLUMNS(['game_id', 'player_name', 'prop_type', 'bookmaker', 'outcome']) IS NOT NULL
    WINDOW series AS (PARTITION BY game_id, player_name, prop_type, bookmaker, outcome)
    QUALIFY row_number() OVER (series ORDER BY {CLOSING_ORDER}) = 1
)
SELECT game_id, player_name, prop_type, bookmaker, outcome, snapshots, opening_line,
       point AS closing_line, (point - opening_line)::DECIMAL(10,2) AS line_movement,
       price AS closing_price, {implied_prob_sql("opening_price")} AS opening_prob,
       {implied_prob_sql("price")} AS closing_prob, last_update AS closed_at
FROM ends
"""

GAME_LINE_MOVEMENT = f"""
WITH traced AS (
    SELECT odds_id, game_id, bookmaker, market_type, outcome_name, last_update, price, point,
           lag(price) OVER series AS previous_price, lag(point) OVER series AS previous_point,
           (point - first(point) OVER series)::DECIMAL(10,2) AS point_from_open,
           row_number() OVER series AS step
    FROM odds WHERE COLUMNS(['game_id', 'bookmaker', 'market_type', 'outcome_name']) IS NOT NULL
    WINDOW series AS (PARTITION BY game_id, bookmaker, market_type, outcome_name
                      ORDER BY last_update NULLS LAST, odds_id)
)
SELECT * EXCLUDE (step), {implied_prob_sql("price")} - {implied_prob_sql("previous_price")} AS prob_change
FROM traced
WHERE step > 1 AND (price IS DISTINCT FROM previous_price OR point IS DISTINCT FROM previous_point)
"""

BOOKMAKER_MARGIN = f"""
WITH sides AS (
    SELECT *, {implied_prob_sql("price")} AS p FROM player_props WHERE price != 0
    QUALIFY prop_id = max(prop_id) OVER (
        PARTITION BY game_id, player_name, prop_type, bookmaker, point, last_update, outcome)
)
SELECT bookmaker, prop_type, count(*) AS pairs, avg(o.p + u.p - 1) AS avg_margin,
       max(o.p + u.p - 1) AS max_margin, avg(o.p / (o.p + u.p)) AS avg_fair_over
FROM sides o JOIN sides u USING (game_id, player_name, prop_type, bookmaker, point, last_update)
WHERE o.outcome = 'Over' AND u.outcome = 'Under' GROUP BY ALL
"""

BEST_CLOSING_OFFER = f"""
WITH closings AS (
    SELECT game_id, prop_type, bookmaker, point, price,
           CASE sport WHEN 'basketball_nba' THEN nba_player_id
                      WHEN 'baseball_mlb' THEN mlb_player_id END AS player_id
    FROM player_props JOIN games USING (game_id) WHERE outcome = 'Over'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id, player_id, prop_type, bookmaker ORDER BY {CLOSING_ORDER})
)
SELECT game_id, player_id, prop_type, count(*) AS offers, median(point::DOUBLE) AS consensus_line,
       (max(point) - min(point))::DECIMAL(10,2) AS line_range,
       first(bookmaker ORDER BY point, price DESC, bookmaker) AS best_bookmaker,
       min(point) AS best_line, first(price ORDER BY point, price DESC) AS best_price
FROM closings WHERE COLUMNS(*) IS NOT NULL AND price != 0 GROUP BY ALL
"""

CLOSING_SPREAD_RESULTS = """
WITH closings AS (
    FROM odds JOIN games USING (game_id) JOIN scores USING (game_id)
    WHERE completed AND home_score + away_score IS NOT NULL AND bookmaker IS NOT NULL
      AND (market_type = 'spreads' AND outcome_name = home_team
           OR market_type = 'totals' AND outcome_name = 'Over')
    QUALIFY 1 = row_number() OVER (PARTITION BY game_id, bookmaker, market_type
                                   ORDER BY odds.last_update DESC NULLS FIRST, odds_id DESC)
)
SELECT game_id, bookmaker, max(point) FILTER (market_type = 'spreads') AS home_spread,
       max(point) FILTER (market_type = 'totals') AS total_line, home_score - away_score AS margin,
       ['away', 'push', 'home'][sign(margin + home_spread) + 2] AS spread_result,
       ['under', 'push', 'over'][sign(home_score + away_score - total_line) + 2] AS total_result
FROM closings GROUP BY game_id, bookmaker, home_score, away_score
"""

PICK_CLOSING_LINE_VALUE = f"""
WITH closings AS (
    SELECT {SPORT_CODE_EXPR} AS sport, {LOCAL_DATE} AS game_date, player_name, prop_type, bookmaker,
           point AS closing_line, {implied_prob_sql("price")} AS closing_prob
    FROM player_props JOIN games g USING (game_id) WHERE outcome = 'Over'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY g.sport, game_date, player_name, prop_type, bookmaker ORDER BY {CLOSING_ORDER})
)
SELECT rec_id, closing_line, closing_prob, (closing_line - line)::DECIMAL(10,2) AS line_gain,
       TRY_CAST(IF(line_gain = 0, model_prob - closing_prob::DECIMAL(18,14), NULL) AS DECIMAL(6,4))
           AS closing_edge
FROM recommendations LEFT JOIN closings USING (sport, game_date, player_name, prop_type, bookmaker)
"""
