"""Parse matchup strings: ``TEAM vs. OPP`` for home games and ``TEAM @ OPP`` for away games."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineflow.functions.columns import ColumnOrName, column, strip
from lineflow.functions.parsing import null_if_empty

_HOME_SEPARATOR = " vs. "
_AWAY_SEPARATOR = " @ "


def is_home(matchup: ColumnOrName) -> Column:
    """Return whether the first team is the home team; null for an unrecognized format."""
    matchup = column(matchup)
    return F.when(matchup.contains(_HOME_SEPARATOR), True).when(
        matchup.contains(_AWAY_SEPARATOR), False
    )


def parse_opponent(matchup: ColumnOrName) -> Column:
    """Return the trimmed text after the separator; null if it is missing or empty."""
    return _get_team(_split(matchup, limit=2), 1)


def parse_home_away(matchup: ColumnOrName) -> Column:
    """Parse a matchup into a (``home``, ``away``) struct; null unless it has exactly two teams."""
    teams = _split(matchup, limit=-1)
    team = _get_team(teams, 0)
    opponent = _get_team(teams, 1)
    is_home_game = is_home(matchup)
    home_away = F.struct(
        F.when(is_home_game, team).otherwise(opponent).alias("home"),
        F.when(is_home_game, opponent).otherwise(team).alias("away"),
    )
    return F.when(
        (F.size(teams) == 2) & team.isNotNull() & opponent.isNotNull(), home_away
    )


def _split(matchup: ColumnOrName, limit: int) -> Column:
    home_split, away_split = (
        F.split(matchup, re.escape(sep), limit)
        for sep in (_HOME_SEPARATOR, _AWAY_SEPARATOR)
    )
    return F.when(is_home(matchup), home_split).otherwise(away_split)


def _get_team(teams: Column, index: int) -> Column:
    return null_if_empty(strip(F.get(teams, index)))
