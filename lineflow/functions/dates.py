"""Game date, timestamp and season helpers, all independent of the session time zone."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineflow.functions.columns import ColumnOrName, column

# The time zone that leagues use to assign game dates.
LEAGUE_TIMEZONE = "America/New_York"

_EPOCH = datetime(1970, 1, 1)


def to_league_time(utc_time: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the league's local time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(LEAGUE_TIMEZONE), utc_time)


def to_game_date(utc_time: ColumnOrName) -> Column:
    """Convert a UTC start time to the game date in the league's time zone."""
    return to_league_time(utc_time).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two UTC timestamps."""
    return (column(end) - column(start)).cast("decimal(20,6)")


def to_instant(utc_time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware ``timestamp``."""
    seconds = seconds_between(utc_literal(_EPOCH), utc_time)
    return F.timestamp_micros((seconds * 1_000_000).cast("bigint"))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return utc_literal(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``timestamp_ntz`` literal."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def basketball_seasons(start: str, end: str) -> list[str]:
    """List the seasons from ``start`` to ``end`` inclusive, formatted like ``2024-25``."""
    seasons = [
        f"{year}-{(year + 1) % 100:02d}"
        for year in _parse_year_range(start, end, "YYYY-YY")
    ]
    if (seasons[0], seasons[-1]) != (start, end):
        raise ValueError(
            f"A season spans two consecutive years; got {start!r} and {end!r}"
        )
    return seasons


def baseball_seasons(start: str, end: str) -> list[str]:
    """List the seasons from ``start`` to ``end`` inclusive, formatted like ``2025``."""
    return [str(year) for year in _parse_year_range(start, end, "YYYY")]


def _parse_year_range(start: str, end: str, season_format: str) -> range:
    for season in (start, end):
        if not re.fullmatch(season_format.replace("Y", "[0-9]"), season):
            raise ValueError(f"Season {season!r} is not of the form {season_format}")
    if start > end:
        raise ValueError(f"Season {start} comes after season {end}")
    return range(int(start[:4]), int(end[:4]) + 1)
