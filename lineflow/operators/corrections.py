"""Audit of stats that the provider corrected after their log was stored, and the affected picks.

Ingestion keeps the first record per player and game, so later corrections never reach the logs or
the grades. This module measures the impact of that rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import case_when
from lineflow.functions.odds import is_over_hit
from lineflow.operators import settlement
from lineflow.operators.joins import lookup, matching
from lineflow.operators.keyed import last_per_key
from lineflow.session import materialize
from lineflow.sources.raw_log import ARRIVAL_ORDER
from lineflow.sports import Sport


def find_changed_stats(
    feed_records: DataFrame, logs: DataFrame, sport: Sport
) -> DataFrame:
    """Return one row per stored log and integer ``stat`` that the latest feed record corrects or fills in.

    ``feed_records`` are valid feed entries with their arrival-order columns. The latest record is
    used only if it was fetched after the log, and a stat that it omits is not treated as a change.
    """
    key_cols = sport.logs.key
    stat_cols = [name for name, dtype in sport.logs.types.items() if dtype == "int"]
    reported = feed_records.select(
        *key_cols, *ARRIVAL_ORDER, F.array(*stat_cols).alias("reported")
    )
    latest = last_per_key(reported, key_cols, ARRIVAL_ORDER).withColumnRenamed(
        "fetched_at", "reported_at"
    )
    stack_args = ", ".join(
        f"'{name}', {name}, reported[{index}]" for index, name in enumerate(stat_cols)
    )
    return (
        lookup(logs, latest, key_cols, "inner")
        .filter("fetched_at < reported_at")
        .selectExpr(
            "log_id",
            "player_id",
            "game_date",
            f"stack({len(stat_cols)}, {stack_args}) AS (stat, stored_value, new_value)",
        )
        .filter("new_value IS NOT NULL AND NOT stored_value <=> new_value")
    )


def build_correction_audit(
    feed_records: DataFrame,
    logs: DataFrame,
    picks: DataFrame,
    mappings: DataFrame,
    sport: Sport,
) -> DataFrame:
    """Return each change from ``find_changed_stats`` with the count of graded ``picks`` settled on it.

    ``overturned`` counts the picks whose stored result contradicts the new value.
    """
    changes = materialize(find_changed_stats(feed_records, logs, sport))
    results = settlement.day_results(
        matching(logs, changes, ["player_id", "game_date"]), sport
    )
    graded_picks = picks.filter(F.col("sport") == sport.code).dropna(
        subset=["line", "actual_result"]
    )
    stat_name = case_when(
        "prop_type", {prop_type: F.lit(name) for prop_type, name in sport.stats.items()}
    )
    settled_picks = settlement.grade(graded_picks, mappings, results).select(
        F.col("deciding_log").alias("log_id"),
        stat_name.alias("stat"),
        "line",
        "actual_result",
    )
    is_overturned = F.col("actual_result") != is_over_hit("new_value", "line")
    pick_counts = (
        settled_picks.join(changes, ["log_id", "stat"])
        .groupBy("log_id", "stat")
        .agg(F.count("*").alias("picks"), F.count_if(is_overturned).alias("overturned"))
    )
    audit = changes.join(pick_counts, ["log_id", "stat"], "left").fillna(
        0, ["picks", "overturned"]
    )
    return audit.select(F.lit(sport.code).alias("sport"), "*")
