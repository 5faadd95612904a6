"""Upsert NBA and MLB teams and players with last-write-wins semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.operators.keyed import compact_changes, upsert
from lineflow.plans import intake, responses
from lineflow.plans.responses import Delivery
from lineflow.session import run_concurrently
from lineflow.sources import mlb_feed, nba_feed, raw_log
from lineflow.sources.raw_log import ARRIVAL_ORDER
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import MLB, NBA, Sport
from lineflow.tables import PLAYERS, TEAMS, Table

_FEEDS = {NBA: nba_feed, MLB: mlb_feed}


def load_teams(house: Warehouse, raw_df: DataFrame, sport: Sport) -> DataFrame:
    """Upsert a sport's teams from raw responses and return the full table."""
    feed = _FEEDS[sport]
    return _upsert_listings(
        house, TEAMS, feed.teams(raw_df), feed.TEAM_COLUMNS, ARRIVAL_ORDER
    )


def load_nba_players(
    house: Warehouse, raw_df: DataFrame, active_only: bool
) -> DataFrame:
    """Upsert NBA players from raw responses and return the full table."""
    players_df = nba_feed.players(raw_df)
    players_df = players_df.filter("is_active") if active_only else players_df
    return _upsert_listings(
        house, PLAYERS, players_df, nba_feed.PLAYER_COLUMNS, ARRIVAL_ORDER
    )


def load_mlb_players(
    house: Warehouse, raw_df: DataFrame, by_season: bool = False
) -> DataFrame:
    """Upsert MLB players from raw roster responses and return the full table.

    With ``by_season``, a later season's roster takes precedence even if it was fetched earlier.
    """
    players_df = mlb_feed.players(raw_df, house.read(TEAMS))
    order_by = ("season", *ARRIVAL_ORDER) if by_season else ARRIVAL_ORDER
    return _upsert_listings(
        house, PLAYERS, players_df, mlb_feed.PLAYER_COLUMNS, order_by
    )


def update_rosters(
    house: Warehouse, batch: Delivery, sport: Sport, season: str | None = None
) -> None:
    """Upsert a sport's new team lists, then its new rosters, optionally for a single ``season``.

    For the NBA, only active players are loaded. Tables with no new responses are not written.
    """
    feed = _FEEDS[sport]
    if batch.usable[feed.TEAM_LISTS]:
        load_teams(house, responses.from_earliest(house, batch, feed.TEAM_LISTS), sport)
    if batch.usable[feed.ROSTERS]:
        calls_df = responses.from_earliest(house, batch, feed.ROSTERS)
        calls_df = raw_log.filter_by_seasons(calls_df, [season]) if season else calls_df
        if sport is NBA:
            load_nba_players(house, calls_df, active_only=True)
        else:
            load_mlb_players(house, calls_df)


def read_for_sport(house: Warehouse, table: Table, sport: Sport) -> DataFrame:
    """Read one sport's rows from a table shared by both sports."""
    return house.read(table).filter(F.col("sport") == sport.code)


def _upsert_listings(
    house: Warehouse,
    table: Table,
    listings_df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    changes_df = compact_changes(
        intake.filter_valid(listings_df), table.key, order_by, [*columns, "fetched_at"]
    )
    merged_df = upsert(house.read(table), changes_df, table.key)
    return run_concurrently(
        house.spark,
        lambda: house.replace(table, merged_df),
        lambda: intake.quarantine_invalid(house, table, listings_df, table.key[0]),
    )[0]
