"""Parse the NBA statistics feeds into typed rows.

Rows include the arrival order columns and a rejection ``reason``, which is null for valid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs
from lineflow.functions.parsing import (
    is_number,
    null_if_empty,
    parse_int,
    parse_date,
    parse_long,
    parse_double,
    parse_stat,
)
from lineflow.sources.raw_log import ARRIVAL_ORDER, explode_entries, string_fields_ddl
from lineflow.sports import NBA
from lineflow.tables import PLAYER_LOGS, TEAM_SEASON_STATS

TEAM_LISTS, ROSTERS, BOXSCORES, TEAM_RESULTS, TEAM_RATINGS = NBA.stats_endpoints

TEAM_COLUMNS = ("full_name", "abbreviation", "city", "nickname")
PLAYER_COLUMNS = (
    "full_name",
    "player_position",
    "team_id",
    "team_abbreviation",
    "is_active",
)
RATING_COLUMNS = ("pace", "off_rating", "def_rating")

# The provider's box score fields. Decimal fields are mapped to their output column names.
_COUNT_FIELDS = (
    "FGM FGA FG3M FG3A FTM FTA PTS REB OREB DREB AST BLK STL TOV PF PLUS_MINUS".split()
)
_DECIMAL_FIELDS = {
    "MIN": "minutes_played",
    "FG_PCT": "fg_pct",
    "FG3_PCT": "fg3_pct",
    "FT_PCT": "ft_pct",
}
_GAME_FIELDS = ("GAME_ID", "GAME_DATE", "MATCHUP", "TEAM_ID", "WL")


def teams(raw: DataFrame) -> DataFrame:
    """Parse and validate team lists, returning one row per team entry."""
    parsed = explode_entries(
        raw, [TEAM_LISTS], string_fields_ddl("id", *TEAM_COLUMNS)
    ).select(
        parse_long("entry.id").alias("team_id"),
        F.lit(NBA.code).alias("sport"),
        *(f"entry.{name}" for name in TEAM_COLUMNS),
        *ARRIVAL_ORDER,
    )
    return parsed.selectExpr(
        "*",
        """CASE WHEN team_id IS NULL THEN 'missing_key'
                WHEN full_name IS NULL OR abbreviation IS NULL THEN 'missing_value'
           END AS reason""",
    )


def players(raw: DataFrame) -> DataFrame:
    """Parse and validate player lists, returning one row per player entry.

    Players who are not on a roster are included. Team ID 0 means no team and becomes null.
    """
    fields = string_fields_ddl(
        "PERSON_ID",
        "DISPLAY_FIRST_LAST",
        "TEAM_ID",
        "TEAM_ABBREVIATION",
        "POSITION",
        "ROSTERSTATUS",
    )
    parsed = explode_entries(raw, [ROSTERS], fields).select(
        parse_long("entry.PERSON_ID").alias("player_id"),
        F.lit(NBA.code).alias("sport"),
        F.col("entry.DISPLAY_FIRST_LAST").alias("full_name"),
        null_if_empty("entry.POSITION").alias("player_position"),
        F.nullifzero(parse_long("entry.TEAM_ID")).alias("team_id"),
        null_if_empty("entry.TEAM_ABBREVIATION").alias("team_abbreviation"),
        parse_int("entry.ROSTERSTATUS").eqNullSafe(1).alias("is_active"),
        *ARRIVAL_ORDER,
    )
    return parsed.selectExpr(
        "*",
        """CASE WHEN player_id IS NULL THEN 'missing_key'
                WHEN full_name IS NULL THEN 'missing_value' END AS reason""",
    )


def player_log_entries(raw: DataFrame) -> DataFrame:
    """Return one row per ``Base`` or ``Advanced`` log entry; only ``Base`` rows are validated."""
    numeric_fields = ["TEAM_ID", *_DECIMAL_FIELDS, *_COUNT_FIELDS]
    fields = string_fields_ddl(
        "PLAYER_ID", *_GAME_FIELDS, *_DECIMAL_FIELDS, *_COUNT_FIELDS, "USG_PCT"
    )
    all_numeric = F.least(*(is_number(f"entry.{name}") for name in numeric_fields))
    decimal_exprs = (
        f"try_cast(entry.{name} AS double) AS {alias}"
        for name, alias in _DECIMAL_FIELDS.items()
    )
    entries = explode_entries(raw, [BOXSCORES], fields, params=["season", "measure"])
    parsed = entries.filter("measure IN ('Base', 'Advanced')").select(
        "measure",
        parse_long("entry.PLAYER_ID").alias("player_id"),
        *_game_columns(),
        F.nullifzero(parse_long("entry.TEAM_ID")).alias("team_id"),
        *parse_exprs("entry.WL AS wl", *decimal_exprs),
        parse_double("entry.USG_PCT").alias("usg_pct"),
        *(parse_stat(f"entry.{name}").alias(name.lower()) for name in _COUNT_FIELDS),
        *ARRIVAL_ORDER,
        (~all_numeric).alias("has_junk"),
    )
    return parsed.selectExpr(
        "* EXCEPT (has_junk)",
        """CASE WHEN measure != 'Base' THEN NULL
                WHEN player_id IS NULL OR nba_game_id IS NULL OR season IS NULL THEN 'missing_key'
                WHEN game_date IS NULL THEN 'bad_date'
                WHEN has_junk THEN 'bad_value' END AS reason""",
    )


def merge_player_log_entries(log_entries: DataFrame) -> DataFrame:
    """Return the earliest valid ``Base`` entry per player and game, with its usage rate.

    The usage rate comes from the earliest ``Advanced`` entry. A single aggregation selects both,
    which avoids a join between the measures.
    """
    columns = [
        name for name in log_entries.columns if name not in ("measure", "reason")
    ]
    base_columns = [
        name for name in columns if name not in (*PLAYER_LOGS.key, "usg_pct")
    ]
    return (
        log_entries.filter("reason IS NULL")
        .groupBy(*PLAYER_LOGS.key)
        .agg(
            F.min_by(F.struct(*base_columns), _arrival_order_for_measure("Base")).alias(
                "line"
            ),
            F.min_by("usg_pct", _arrival_order_for_measure("Advanced")).alias(
                "usg_pct"
            ),
        )
        .filter("line IS NOT NULL")
        .select(*(f"line.{name}" if name in base_columns else name for name in columns))
    )


def team_logs(raw: DataFrame) -> DataFrame:
    """Parse and validate team game logs, returning one row per team result."""
    fields = string_fields_ddl(*_GAME_FIELDS, "TEAM_ABBREVIATION", "PTS", "PLUS_MINUS")
    parsed = explode_entries(raw, [TEAM_RESULTS], fields, params=["season"]).select(
        parse_long("entry.TEAM_ID").alias("team_id"),
        F.col("entry.TEAM_ABBREVIATION").alias("team_abbreviation"),
        *_game_columns(),
        F.col("entry.WL").alias("wl"),
        parse_stat("entry.PTS").alias("pts"),
        parse_stat("entry.PLUS_MINUS").alias("plus_minus"),
        *ARRIVAL_ORDER,
    )
    return parsed.selectExpr(
        "*",
        """CASE WHEN team_id IS NULL OR nba_game_id IS NULL OR season IS NULL THEN 'missing_key'
                WHEN game_date IS NULL THEN 'bad_date' END AS reason""",
    )


def parse_season_stat_entries(raw: DataFrame) -> DataFrame:
    """Return one row per entry of the ``Advanced`` and ``Opponent`` season measures."""
    fields = string_fields_ddl(
        "TEAM_ID", "TEAM_NAME", *map(str.upper, RATING_COLUMNS), "OPP_PTS"
    )
    entries = explode_entries(raw, [TEAM_RATINGS], fields, params=["season", "measure"])
    parsed = entries.select(
        parse_long("entry.TEAM_ID").alias("team_id"),
        "season",
        "measure",
        F.col("entry.TEAM_NAME").alias("team_name"),
        *(parse_double(f"entry.{name.upper()}").alias(name) for name in RATING_COLUMNS),
        parse_double("entry.OPP_PTS").alias("opp_pts_pg"),
        *ARRIVAL_ORDER,
    )
    return parsed.selectExpr(
        "*", "IF(team_id IS NULL OR season IS NULL, 'missing_key', NULL) AS reason"
    )


def aggregate_season_stats(stat_entries: DataFrame) -> DataFrame:
    """Return the earliest name, latest ratings and latest points allowed per team and season.

    Team seasons without a valid ``Advanced`` entry are dropped.
    """
    advanced_order = _arrival_order_for_measure("Advanced")
    return (
        stat_entries.filter("reason IS NULL")
        .groupBy(*TEAM_SEASON_STATS.key)
        .agg(
            F.min_by("team_name", advanced_order).alias("team_name"),
            F.max_by(F.struct(*RATING_COLUMNS), advanced_order).alias("ratings"),
            F.max_by("opp_pts_pg", _arrival_order_for_measure("Opponent")).alias(
                "opp_pts_pg"
            ),
        )
        .filter("ratings IS NOT NULL")
        .select(*TEAM_SEASON_STATS.key, "team_name", "ratings.*", "opp_pts_pg")
    )


def _game_columns() -> list[Column]:
    return [
        *parse_exprs("entry.GAME_ID AS nba_game_id", "season"),
        parse_date("entry.GAME_DATE").alias("game_date"),
        F.col("entry.MATCHUP").alias("matchup"),
    ]


def _arrival_order_for_measure(measure: str) -> Column:
    """Return a sort key for ``measure``; it is null for other measures, so aggregates skip them."""
    return F.when(F.col("measure") == measure, F.struct(*ARRIVAL_ORDER))
