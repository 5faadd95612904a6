from datetime import date, datetime

import pytest

from lineflow import tables
from lineflow.operators import ranking
from lineflow.plans.upkeep import migrate_picks
from lineflow.sports import MLB, NBA
from tests.support import assert_same_rows, make_table_df, overwrite_table, values

RUN_TIME = datetime(2026, 4, 12, 15, 20)
GRADE_COLUMNS = ("action", "actual_result", "actual_stat_value")
PICK_DEFAULTS = {
    "player_name": "Abo Keth",
    "prop_type": "player_points",
    "bookmaker": "book",
    "sport": "NBA",
    "game_date": date(2026, 4, 11),
    "pick_rank": 1,
}


def april_date(day: int) -> date:
    return date(2026, 4, day)


def make_picks_df(spark, rows: list[dict]):
    return make_table_df(spark, tables.RECOMMENDATIONS, rows, **PICK_DEFAULTS)


@pytest.mark.parametrize(
    ("best_edges", "slots"),
    [
        ([0.1], [10]),
        ([0.1, 0.2], [5, 5]),
        ([-0.3, -0.1, -0.1], [3, 4, 3]),
        ([0.1] * 11 + [0.2], [1] * 9 + [0, 0, 1]),
    ],
)
def test_remainder_slots_are_allocated_by_highest_edge(spark, best_edges, slots):
    rows = [
        {"prop_type": f"type {n:02}", "edge": edge} for n, edge in enumerate(best_edges)
    ]
    allocations = values(
        ranking.allocate_slots(make_picks_df(spark, rows)), "prop_type", "slots"
    )
    assert [num_slots for _, num_slots in allocations] == slots


def test_unused_slots_are_not_reallocated_and_top_rank_need_not_have_highest_edge(
    spark, as_on_a_cluster
):
    rows = [{"prop_type": "a", "edge": -0.5}, {"prop_type": "c", "edge": None}]
    rows += [{"prop_type": "b", "edge": edge / 10} for edge in (1, 2, 3, 4, 5, 5, 6)]
    ranked_df = ranking.rank_picks(make_picks_df(spark, rows), ["rec_id"])
    assert values(ranked_df, "new_rank", "rec_id", "has_slot") == [
        (rank, rec_id, rank <= 6)
        for rank, rec_id in enumerate([1, 9, 7, 8, 6, 5, 4, 3], 1)
    ]


def write_player_mapping(warehouse, sport: str) -> None:
    mapping = {
        "odds_api_name": "Abo Keth",
        "sport": sport,
        "player_id": 7,
        "verified": False,
    }
    overwrite_table(warehouse, tables.NAME_MAPPINGS, [mapping])


def test_migration_adds_default_sport_and_null_outcomes_to_legacy_picks(
    spark, house, tmp_path
):
    legacy_path = f"{tmp_path}/old"
    current_path = f"{tmp_path}/new"
    make_picks_df(spark, [{}]).drop(
        "sport", "actual_result", "settled_at"
    ).write.parquet(legacy_path)
    make_picks_df(
        spark, [{"rec_id": 2, "sport": "MLB", "actual_result": True}]
    ).write.parquet(current_path)
    migrated_df = migrate_picks(house, [legacy_path, current_path])
    assert migrated_df.columns == list(tables.RECOMMENDATIONS.types)
    assert values(migrated_df, "sport", "actual_result") == [
        ("MLB", True),
        ("NBA", None),
    ]
    migrated_df.write.parquet(f"{tmp_path}/migrated")
    assert_same_rows(migrate_picks(house, [f"{tmp_path}/migrated"]), migrated_df)
