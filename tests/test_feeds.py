"""Test payload parsing. All payloads, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from lineflow.errors import MissingInputError
from lineflow.sources import market_feed, nba_feed, raw_log
from tests.payloads import make_api_call, make_event, make_game_with_quotes
from tests.support import make_raw_log_df, values

EVENTS_JSON = json.dumps([make_event("g")])
INVALID_BODIES = [
    None,
    "",
    "null",
    EVENTS_JSON[:-1],
    EVENTS_JSON + "]",
    EVENTS_JSON + " and more",
    EVENTS_JSON + "} and more",
    EVENTS_JSON + "," + EVENTS_JSON,
    EVENTS_JSON.replace('"', "'"),
    EVENTS_JSON[:-1] + ",]",
    EVENTS_JSON[1:-1],
    EVENTS_JSON + ',"next":2',
    '[],"body":' + EVENTS_JSON,
    EVENTS_JSON + ",1]",
]


def test_parses_only_well_formed_json_with_expected_structure(spark):
    valid_bodies = [
        f" \n{EVENTS_JSON} ",
        EVENTS_JSON.replace('"id"', '"id": "repeated key", "id"'),
    ]
    calls = [make_api_call("events", body) for body in valid_bodies + INVALID_BODIES]
    raw_df = make_raw_log_df(
        spark, *calls, make_api_call("events", EVENTS_JSON, status="error")
    )
    listings_df = market_feed.parse_event_listings(raw_df, ["events"])
    assert values(listings_df, "response_id", "game_id") == [(1, "g"), (2, "g")]

    health_df = raw_log.summarize_endpoint_health(raw_df, required=["events", "odds"])
    assert values(
        health_df, "endpoint", "failed", "usable", "unreadable", "is_missing"
    ) == [
        ("events", 1, 2, len(INVALID_BODIES), False),
        ("odds", 0, 0, 0, True),
    ]


def test_malformed_value_does_not_affect_other_rows(spark):
    outcomes = [
        {"name": "A", "price": "OFF"},
        7,
        {"name": "B", "price": "-110", "point": [1]},
    ]
    body = [
        "notice",
        {"id": "h", "bookmakers": "N/A"},
        make_game_with_quotes(None, "h2h", {"name": "C"}),
        make_game_with_quotes("g", None, {"name": "D"}),
        make_game_with_quotes("g", "h2h", *outcomes, at="TBD"),
    ]
    quotes_df = market_feed.parse_game_quotes(
        make_raw_log_df(spark, make_api_call("odds", body)), ["odds"]
    )
    assert values(
        quotes_df, "position", "outcome_name", "price", "point", "last_update"
    ) == [
        ([4, 0, 0, 0], "A", None, None, None),
        ([4, 0, 0, 1], None, None, None, None),
        ([4, 0, 0, 2], "B", -110, None, None),
    ]


def test_nba_team_and_player_feeds_cast_counts_consistently(spark):
    game = {"PLAYER_ID": 1, "TEAM_ID": 2, "GAME_ID": "003", "GAME_DATE": "2026-04-11"}
    body = [
        game | {"PTS": "101.0", "PLUS_MINUS": "-5.0"},
        game | {"PTS": 7.5, "PLUS_MINUS": 1e20},
    ]
    endpoints = ("nba_api/team_game_logs", "nba_api/player_game_logs")
    raw_df = make_raw_log_df(
        spark,
        *(make_api_call(e, body, season="2025-26", measure="Base") for e in endpoints),
    )
    for parse_feed in (nba_feed.team_logs, nba_feed.player_log_entries):
        assert values(parse_feed(raw_df), "pts", "plus_minus") == [(7, None), (101, -5)]


def test_mixed_markets_are_split_into_game_and_prop_quotes(spark):
    over_outcome = {
        "name": "Over",
        "description": "Abo Keth",
        "price": -115,
        "point": 24.5,
    }
    body = [
        make_game_with_quotes("g", "totals", {"name": "Over"}, {"name": "Under"}),
        make_game_with_quotes(
            "g", "player_points", over_outcome, at="2026-04-12T10:00:00Z"
        ),
    ]
    raw_df = make_raw_log_df(spark, make_api_call("odds", body))
    assert (
        values(market_feed.parse_game_quotes(raw_df, ["odds"]), "market_type")
        == ["totals"] * 2
    )
    props_df = market_feed.parse_prop_quotes(raw_df, ["odds"])
    assert values(props_df, "player_name", "point", "last_update") == [
        ("Abo Keth", Decimal("24.5"), datetime(2026, 4, 12, 10))
    ]


def test_scores_are_matched_by_team_name(spark):
    def make_score_report(game_id: str, *scores: tuple, away: str = "B") -> dict:
        score_records = [
            {"name": name, "score": score} for name, score in scores
        ] or None
        return {
            "id": game_id,
            "home_team": "A",
            "away_team": away,
            "scores": score_records,
        }

    body = [
        make_score_report("corrected", ("B", "0"), ("A", "98"), ("A", "110"))
        | {"completed": True},
        make_score_report("junk", ("A", "N/A"), ("B", "")),
        make_score_report("none"),
        make_score_report("same name", ("A", "3"), away="A"),
    ]
    reports_df = market_feed.parse_score_reports(
        make_raw_log_df(spark, make_api_call("scores", body)), ["scores"]
    )
    assert values(reports_df, "game_id", "home_score", "away_score", "completed") == [
        ("corrected", 110, 0, True),
        ("junk", None, None, False),
        ("none", None, None, False),
        ("same name", 3, None, False),
    ]


def test_latest_payloads_ignore_later_failed_calls(spark):
    raw_df = make_raw_log_df(
        spark,
        make_api_call("odds", "[]", minute=1, page=1),
        make_api_call("odds", "[", minute=1, page=1),
        make_api_call("odds", "[]", minute=0, page=2),
        make_api_call("odds", None, minute=9, status="error", page=2),
    )
    latest_df = raw_log.get_latest_payloads(raw_df)
    assert values(latest_df, "response_id", "newest_of_endpoint") == [
        (2, True),
        (3, False),
    ]
    with pytest.raises(MissingInputError, match="from events$"):
        raw_log.require_endpoints(raw_df, ["odds", "events"])


def test_merge_keeps_first_valid_player_log_entry(spark):
    def make_logs_call(measure: str, *entries: dict) -> dict:
        base_entry = {
            "PLAYER_ID": 1,
            "GAME_ID": "007",
            "GAME_DATE": "2026-04-10T00:00:00",
            "TEAM_ID": 0,
        }
        body = [base_entry | entry for entry in entries]
        return make_api_call(
            "nba_api/player_game_logs", body, season="2025-26", measure=measure
        )

    invalid_entries = [{"PTS": "DNP"}, {"GAME_DATE": "2026-02-30"}, {"PLAYER_ID": "x"}]
    raw_df = make_raw_log_df(
        spark,
        make_logs_call("Base", *invalid_entries, {"PTS": "21"}, {"PTS": 22}),
        make_logs_call(
            "Advanced", {"USG_PCT": 0.25}, {"USG_PCT": 0.5}, {"GAME_ID": "008"}
        ),
    )
    entries_df = nba_feed.player_log_entries(raw_df)
    assert values(entries_df.dropna(subset="reason"), "reason") == [
        "bad_date",
        "bad_value",
        "missing_key",
    ]
    merged_df = nba_feed.merge_player_log_entries(entries_df)
    assert values(merged_df, "nba_game_id", "pts", "usg_pct", "team_id") == [
        ("007", 21, 0.25, None)
    ]
