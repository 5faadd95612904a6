"""Data quality checks and volume reports, since file-based tables enforce no key constraints."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow import tables
from lineflow.functions.columns import parse_exprs
from lineflow.functions.dates import seconds_between
from lineflow.tables import Table

LATE_AFTER_SECONDS = 6 * 3600
# HyperLogLog sketches with 2**14 registers have a standard error under one percent.
_HLL_LG_CONFIG_K = 14


class ForeignKey(NamedTuple):
    """A column that references ``parent``, optionally scoped by the SQL expression ``sport``."""

    table: Table
    column: str
    parent: Table
    sport: str | None = None


class UniqueKey(NamedTuple):
    """Columns that must be unique across the rows matching the SQL predicate ``among``."""

    table: Table
    columns: tuple[str, ...]
    among: str = "true"


FOREIGN_KEYS = (
    ForeignKey(tables.ODDS, "game_id", tables.GAMES),
    ForeignKey(tables.PLAYER_PROPS, "game_id", tables.GAMES),
    ForeignKey(tables.SCORES, "game_id", tables.GAMES),
    ForeignKey(tables.PLAYER_PROPS, "nba_player_id", tables.PLAYERS, "'NBA'"),
    ForeignKey(tables.PLAYER_LOGS, "player_id", tables.PLAYERS, "'NBA'"),
    ForeignKey(tables.PLAYER_PROPS, "mlb_player_id", tables.PLAYERS, "'MLB'"),
    ForeignKey(tables.BATTER_LOGS, "player_id", tables.PLAYERS, "'MLB'"),
    ForeignKey(tables.NAME_MAPPINGS, "player_id", tables.PLAYERS, "sport"),
    ForeignKey(tables.PLAYERS, "team_id", tables.TEAMS, "sport"),
    ForeignKey(tables.TEAM_LOGS, "team_id", tables.TEAMS, "'NBA'"),
)
UNIQUE_KEYS = (
    UniqueKey(tables.ODDS, tables.ODDS.key),
    UniqueKey(tables.GAMES, ("nba_game_id",)),
    UniqueKey(tables.TEAMS, ("abbreviation",), among="sport = 'NBA'"),
    UniqueKey(tables.BATTER_LOGS, tables.BATTER_LOGS.key),
)
DECLARED_TABLES = (
    tables.RAW_RESPONSES,
    *tables.NORMALIZED_TABLES,
    tables.NAME_MAPPINGS,
    tables.RECOMMENDATIONS,
)


def build_integrity_report(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Report the rows checked and the violations for each foreign key and unique key."""
    checks = [
        _check_foreign_key(read_table(key.table), read_table(key.parent), key)
        for key in FOREIGN_KEYS
    ]
    checks += [_check_unique_key(read_table(key.table), key) for key in UNIQUE_KEYS]
    return reduce(DataFrame.unionByName, checks)


def build_key_and_null_report(
    read_table: Callable[[Table], DataFrame],
    tables_to_check: Sequence[Table] = DECLARED_TABLES,
) -> DataFrame:
    """Report each table's duplicate keys and the null count of each required column."""
    checks = [
        _check_unique_key(read_table(table), UniqueKey(table, table.key))
        for table in tables_to_check
    ]
    checks += [
        _check_required_columns(read_table(table), table) for table in tables_to_check
    ]
    return reduce(DataFrame.unionByName, checks)


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Count quarantined rows and their source responses per target table and reason."""
    return quarantine.groupBy("target", "reason").agg(
        *parse_exprs(
            "count(*) AS rejected_rows",
            "count(DISTINCT response_id) AS responses",
            "min(response_id) AS first_response_id",
        )
    )


def summarize_load_volume(props: DataFrame, games: DataFrame) -> DataFrame:
    """Count prop snapshots per sport and prop type, and how many have a resolved player id."""
    series = props.groupBy("game_id", "prop_type", "player_name", "bookmaker").agg(
        *parse_exprs(
            "count(*) AS snapshots",
            "count(coalesce(nba_player_id, mlb_player_id)) AS resolved",
            "max(fetched_at) AS fetched_at",
        )
    )
    return (
        series.join(games.select("game_id", "sport"), "game_id", "left")
        .groupBy("sport", "prop_type")
        .agg(
            *parse_exprs(
                "sum(snapshots) AS prop_rows",
                "count(DISTINCT game_id) AS game_count",
                "count(DISTINCT player_name) AS name_count",
                "count(DISTINCT bookmaker) AS bookmaker_count",
                "sum(resolved) AS resolved_rows",
                "max(fetched_at) AS last_fetched_at",
            )
        )
    )


def estimate_market_coverage(props: DataFrame) -> DataFrame:
    """Estimate distinct games, players and series per bookmaker, by fetch date and for ``all``.

    HyperLogLog sketches are built once per day and then merged for the overall estimate.
    """
    distinct_cols_by_metric = {
        "approx_games": "game_id",
        "approx_players": "player_name",
        "approx_series": "game_id, player_name, prop_type",
    }
    sketch_exprs = (
        f"hll_sketch_agg(xxhash64({columns}), {_HLL_LG_CONFIG_K}) AS {name}"
        for name, columns in distinct_cols_by_metric.items()
    )
    daily_sketches = (
        props.dropna(subset=["bookmaker", "game_id", "player_name", "prop_type"])
        .groupBy("bookmaker", F.col("fetched_at").cast("date").alias("day"))
        .agg(*parse_exprs("count(*) AS quotes", *sketch_exprs))
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in distinct_cols_by_metric
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(string(day), 'all')) AS period")
        .groupBy("bookmaker", "period")
        .agg(*parse_exprs("sum(quotes) AS quotes", *estimate_exprs))
    )


def hourly_quotes(props: DataFrame) -> DataFrame:
    """Aggregate feed metrics per bookmaker and event-time hour, for batch or streaming input."""
    return (
        props.filter("last_update IS NOT NULL AND bookmaker IS NOT NULL")
        .withColumn("delay", seconds_between("last_update", "fetched_at"))
        .groupBy("bookmaker", F.window("last_update", "1 hour").alias("hour"))
        .agg(
            *parse_exprs(
                "count(*) AS quotes",
                "count_if(coalesce(nba_player_id, mlb_player_id) IS NULL) AS unresolved",
                f"count_if(delay > {LATE_AFTER_SECONDS}) AS late",
                "max(bigint(floor(delay))) AS max_delay_seconds",
            )
        )
        .selectExpr(
            "bookmaker", "hour.start AS hour_start", "* EXCEPT (bookmaker, hour)"
        )
    )


def merged_hours(parts: DataFrame) -> DataFrame:
    """Merge partial ``hourly_quotes`` aggregates, regardless of how the snapshots were split."""
    sum_exprs = (f"sum({name}) AS {name}" for name in ("quotes", "unresolved", "late"))
    max_delay_expr = "max(max_delay_seconds) AS max_delay_seconds"
    return parts.groupBy("bookmaker", "hour_start").agg(
        *parse_exprs(*sum_exprs, max_delay_expr)
    )


def _check_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, key: ForeignKey
) -> DataFrame:
    key_exprs = [f"{key.column} AS {key.parent.key[0]}"]
    if key.sport:
        key_exprs.append(f"{key.sport} AS sport")
    grouped_keys = (
        child_df.filter(f"{key.column} IS NOT NULL")
        .selectExpr(*key_exprs)
        .groupBy(*key.parent.key)
    )
    return (
        grouped_keys.count()
        .join(
            parent_df.selectExpr(*key.parent.key, "true AS found"),
            list(key.parent.key),
            "left",
        )
        .selectExpr(
            f"'{key.table.name}.{key.column}' AS check_name",
            "nvl(sum(count), 0) AS rows_checked",
            "nvl(sum(IF(found, 0, count)), 0) AS violations",
        )
    )


def _check_unique_key(df: DataFrame, key: UniqueKey) -> DataFrame:
    non_null_df = df.filter(key.among).dropna(subset=list(key.columns))
    return (
        non_null_df.groupBy(*key.columns)
        .count()
        .selectExpr(
            f"'{key.table.name}.unique' AS check_name",
            "nvl(sum(count), 0) AS rows_checked",
            "nvl(sum(count - 1), 0) AS violations",
        )
    )


def _check_required_columns(df: DataFrame, table: Table) -> DataFrame:
    null_count_exprs = (
        f"'{table.name}.{name}.not_null', count_if({name} IS NULL)"
        for name in sorted(table.required)
    )
    totals = df.selectExpr(
        "count(*) AS rows_checked", f"map({', '.join(null_count_exprs)}) AS gaps"
    )
    checks = totals.selectExpr(
        "rows_checked", "explode(gaps) AS (check_name, violations)"
    )
    return checks.select("check_name", "rows_checked", "violations")
