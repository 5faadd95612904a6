"""DuckDB reference SQL for the evaluation queries. ROC-AUC uses the Mann-Whitney rank sum."""


def _mid_rank_sql(score_col: str, partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {score_col})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {score_col}) + ({tie_count} - 1) / 2"


def _auc_sql(rank_col: str) -> str:
    return f"(sum({rank_col} * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)"


_RANKED_PICKS = f"""(
    SELECT *, actual_result::INT AS y, (model_prob >= 0.5)::INT AS called,
           {_mid_rank_sql("model_prob", "sport, prop_type, model_version")} AS mid_rank
    FROM recommendations WHERE model_prob IS NOT NULL AND actual_result IS NOT NULL
)"""

_FULLY_GRADED_PICKS = """(
    SELECT *, actual_result::INT AS y FROM recommendations
    WHERE COLUMNS(['actual_result', 'model_prob', 'implied_prob']) IS NOT NULL
)"""

MODEL_METRICS = f"""
SELECT sport, prop_type, model_version, count(*) AS picks, sum(y)::BIGINT AS hits,
       {_auc_sql("mid_rank")} AS roc_auc, avg((called = y)::INT) AS accuracy,
       coalesce(avg(y) FILTER (called = 1), 0) AS precision_score,
       coalesce(avg(called) FILTER (y = 1), 0) AS recall_score,
       IF(min(y) < max(y), avg((model_prob::DOUBLE - y) ** 2), NULL) AS brier_score
FROM {_RANKED_PICKS} GROUP BY ALL
"""

PROMOTION_CHECK = f"""
WITH versions AS (
    SELECT sport, prop_type, model_version, round({_auc_sql("mid_rank")}, 9) AS roc_auc,
           min(scored_at) AS debut
    FROM {_RANKED_PICKS} WHERE model_version != 'unknown' GROUP BY ALL HAVING min(y) < max(y)
)
SELECT * EXCLUDE (debut),
       max(roc_auc) OVER (PARTITION BY sport, prop_type ORDER BY debut, model_version
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS production_auc,
       roc_auc - production_auc AS auc_delta,
       CASE WHEN auc_delta IS NULL THEN 'baseline' WHEN auc_delta > 0 THEN 'promoted'
            ELSE 'no improvement' END AS verdict
FROM versions
"""

CALIBRATION_RELIABILITY = f"""
SELECT sport, prop_type, prob_source, least(9, greatest(0, floor(10 * p)))::INT AS prob_bin,
       count(*) AS picks, avg(p::DOUBLE) AS avg_prob, avg(y) AS hit_rate,
       avg((p::DOUBLE - y) ** 2) AS brier_score
FROM (SELECT *, unnest(['model', 'market']) AS prob_source, unnest([model_prob, implied_prob]) AS p
      FROM {_FULLY_GRADED_PICKS})
GROUP BY ALL
"""

EDGE_DECILE_DIAGNOSIS = """
WITH placed AS (
    SELECT *, avg(actual_result::INT) OVER same AS type_hit_rate,
           1 + 10 * (row_number() OVER (same ORDER BY edge DESC, rec_id) - 1)
               // count(*) OVER same AS decile
    FROM recommendations WHERE edge IS NOT NULL AND actual_result IS NOT NULL
    WINDOW same AS (PARTITION BY sport, prop_type)
)
SELECT sport, prop_type, decile, count(*) AS picks, count(*) FILTER (pick_rank <= 10) AS top_picks,
       min(edge) AS min_edge, max(edge) AS max_edge, avg(actual_result::INT) AS hit_rate,
       type_hit_rate
FROM placed GROUP BY ALL
"""

EXACT_TRAILING_AUC = f"""
WITH spans AS (
    SELECT d.*, y, model_prob, implied_prob
    FROM (SELECT DISTINCT sport, prop_type, game_date FROM {_FULLY_GRADED_PICKS}) d
    JOIN {_FULLY_GRADED_PICKS} p USING (sport, prop_type) WHERE d.game_date - p.game_date BETWEEN 0 AND 27
), ranked AS (
    SELECT *, {_mid_rank_sql("model_prob", "sport, prop_type, game_date")} AS model_rank,
           {_mid_rank_sql("implied_prob", "sport, prop_type, game_date")} AS market_rank
    FROM spans
)
SELECT sport, prop_type, game_date, count(*) AS picks, sum(y)::BIGINT AS hits,
       {_auc_sql("model_rank")} AS model_auc, {_auc_sql("market_rank")} AS market_auc
FROM ranked GROUP BY ALL
"""
