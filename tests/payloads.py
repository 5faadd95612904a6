"""Builders for synthetic provider API calls used in tests."""

import json
from datetime import timedelta

from tests.support import NOON


def make_api_call(
    endpoint: str, body, minute: int = 0, status: str = "success", **params
) -> dict:
    """Build an API call fetched ``minute`` minutes after noon. A string ``body`` is used as is."""
    return {
        "endpoint": endpoint,
        "params": json.dumps(params),
        "response": body if body is None or isinstance(body, str) else json.dumps(body),
        "fetched_at": NOON + timedelta(minutes=minute),
        "status": status,
    }


def make_event(
    game_id: str | None, start_time: str = "2026-04-12T23:30:00Z", **overrides
) -> dict:
    """Build an events feed record."""
    defaults = {
        "sport_key": "basketball_nba",
        "home_team": "Avon Owls",
        "away_team": "Bree Elks",
    }
    return {"id": game_id, "commence_time": start_time} | defaults | overrides


def make_game_with_quotes(
    game_id: str | None, market: str, *outcomes, at: str | None = None
) -> dict:
    """Build a quote feed record with one bookmaker and one market."""
    markets = [{"key": market, "last_update": at, "outcomes": list(outcomes)}]
    return {"id": game_id, "bookmakers": [{"key": "book", "markets": markets}]}


def make_schedule(game_date: str, *games: tuple[int, str], minute: int = 0) -> dict:
    """Build an MLB schedule call for one date from (game id, state) tuples."""
    teams = {
        "home": {"team": {"id": 10, "abbreviation": "AVO"}},
        "away": {"team": {"id": 20, "abbreviation": "BRE"}},
    }
    game_records = [
        {"gamePk": game_pk, "status": {"abstractGameState": state}, "teams": teams}
        for game_pk, state in games
    ]
    return make_api_call(
        "mlb_api/schedule",
        {"dates": [{"date": game_date, "games": game_records}]},
        minute,
    )


def make_boxscore(game_pk: int, home: dict, away: dict, minute: int = 0) -> dict:
    """Build an MLB boxscore call. Each team maps keys to (player id, plate appearances, hits)."""

    def make_team(team_id: int, batters: dict) -> dict:
        players = {
            key: {
                "person": {"id": player_id},
                "stats": {"batting": {"plateAppearances": pa, "hits": hits}},
            }
            for key, (player_id, pa, hits) in batters.items()
        }
        return {"team": {"id": team_id}, "players": players | {"notice": "junk"}}

    body = {"teams": {"away": make_team(20, away), "home": make_team(10, home)}}
    return make_api_call("mlb_api/boxscore", body, minute, game_pk=str(game_pk))
