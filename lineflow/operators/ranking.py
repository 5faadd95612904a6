"""Allocate each day's top-pick slots across prop types so that no single type dominates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs
from lineflow.operators.ordering import with_row_numbers

TOP_PICK_SLOTS = 10
SLATE_KEY = ("sport", "game_date")


def allocate_slots(picks: DataFrame) -> DataFrame:
    """Split a slate's slots evenly by prop type, giving the remainder to the best-edge types."""
    type_stats = (
        picks.filter("edge IS NOT NULL")
        .groupBy(*SLATE_KEY, "prop_type")
        .agg(*parse_exprs("count(*) AS candidates", "max(edge) AS best_edge"))
    )
    slate_window = Window.partitionBy(*SLATE_KEY)
    type_count = F.count("*").over(slate_window)
    type_rank = F.row_number().over(
        slate_window.orderBy(F.desc("best_edge"), "prop_type")
    )
    slots = F.floor(TOP_PICK_SLOTS / type_count) + (
        type_rank <= TOP_PICK_SLOTS % type_count
    ).cast("int")
    return type_stats.withColumn("slots", slots.cast("int")).selectExpr(
        "*", "int(least(slots, candidates)) AS slots_used"
    )


def rank_picks(picks: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the picks with a non-null edge, adding ``has_slot`` and ``new_rank``.

    Picks with a slot rank first, by prop type and then edge; the rest follow by edge. ``id_cols``
    uniquely identify a pick and break ties.
    """
    picks = picks.filter("edge IS NOT NULL")
    edge_order = [F.desc("edge"), *id_cols]
    type_keys = [*SLATE_KEY, "prop_type"]
    # The constant limit lets Spark keep only each task's top picks before the shuffle.
    top_picks = picks.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*type_keys).orderBy(*edge_order)),
    ).filter(f"place <= {TOP_PICK_SLOTS}")
    slotted_picks = (
        top_picks.join(allocate_slots(picks), type_keys)
        .filter("place <= slots")
        .selectExpr(*id_cols, "true AS has_slot")
    )
    flagged_picks = picks.join(slotted_picks, list(id_cols), "left").fillna(
        {"has_slot": False}
    )
    rank_order = [
        F.desc("has_slot"),
        F.expr("IF(has_slot, prop_type, '')"),
        *edge_order,
    ]
    return with_row_numbers(flagged_picks, SLATE_KEY, rank_order).selectExpr(
        *picks.columns, "has_slot", "int(row_number) AS new_rank"
    )
