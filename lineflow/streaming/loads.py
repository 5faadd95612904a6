"""Streaming jobs that incrementally load the raw log into warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.operators.joins import flag_matches, matching, prune_by_batch_values
from lineflow.operators.keyed import compact_changes, upsert
from lineflow.operators.resolution import with_mapped_ids
from lineflow.plans import intake, markets, player_logs, rosters
from lineflow.session import materialize, run_concurrently
from lineflow.sources import market_feed
from lineflow.sources.raw_log import ARRIVAL_ORDER
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import MLB, get_market_endpoints
from lineflow.streaming.runner import Poll, follow, run_stream
from lineflow.streaming.summaries import Summaries
from lineflow.tables import (
    BATTER_LOGS,
    GAMES,
    LISTED_GAMES,
    NAME_MAPPINGS,
    ODDS,
    PLAYER_PROPS,
    PLAYERS,
    RAW_RESPONSES,
)

# Columns retained from each game's earliest and latest listing. The sort columns must come first.
_FIRST_LISTING_COLUMNS = ("first_fetched_at", "first_response_id", "sport")
_LAST_LISTING_COLUMNS = (
    "last_fetched_at",
    "last_response_id",
    *markets.LISTING_COLUMNS,
)


def _merge_listing_summaries(ends: DataFrame) -> DataFrame:
    first = F.min(F.struct(*_FIRST_LISTING_COLUMNS)).alias("first")
    last = F.max(F.struct(*_LAST_LISTING_COLUMNS)).alias("last")
    merged = ends.groupBy(*GAMES.key).agg(
        first, last, F.bool_or("is_new").alias("is_new")
    )
    return merged.select(*GAMES.key, "first.*", "last.*", "is_new")


LISTING_SUMMARIES = Summaries(LISTED_GAMES, _merge_listing_summaries)


def stream_odds(house: Warehouse, raw_path: str, poll: Poll = Poll()) -> DataFrame:
    """Append game quotes to the odds log, deduplicating timestamped snapshots, and return the log.

    Snapshots are deduplicated against the log itself, so duplicates are dropped however late they
    arrive and no separate state is needed. A quote may arrive before its game is listed.
    """

    def append_batch(batch: DataFrame, _: int) -> None:
        markets.append_odds(house, materialize(batch))

    raw = follow(house.spark, raw_path, RAW_RESPONSES, poll)
    quotes = market_feed.parse_game_quotes(raw, get_market_endpoints("odds"))
    run_stream(house, "odds", quotes, append_batch, poll)
    return house.read(ODDS)


def stream_props(house: Warehouse, raw_path: str, poll: Poll = Poll()) -> DataFrame:
    """Append prop quotes for known games, adding mapped player IDs, and return the prop log."""

    def append_batch(batch: DataFrame, _: int) -> None:
        mapped_quotes = with_mapped_ids(
            batch, house.read(GAMES), house.read(NAME_MAPPINGS)
        )
        markets.load_props(
            house, mapped_quotes.selectExpr("* EXCEPT (mapped)", "mapped.*")
        )

    raw = follow(house.spark, raw_path, RAW_RESPONSES, poll)
    quotes = market_feed.parse_prop_quotes(raw, get_market_endpoints("player_props"))
    run_stream(house, "props", quotes, append_batch, poll)
    return house.read(PLAYER_PROPS)


def stream_games(house: Warehouse, raw_path: str, poll: Poll = Poll()) -> DataFrame:
    """Upsert event listings into the games table and return each game with its latest response ID.

    Each game's earliest and latest listings are stored as state, so late-arriving data cannot
    overwrite a newer listing. A micro-batch reads only its own games and rewrites only their
    weekly partitions.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        summaries = materialize(_summarize_listings(batch))
        if summaries.isEmpty():
            return
        existing_games = materialize(
            matching(
                prune_by_batch_values(house.read(GAMES), summaries, "game_id"),
                summaries,
                GAMES.key,
            )
        )
        summaries = flag_matches(summaries, existing_games, GAMES.key, "is_stored")
        summaries = LISTING_SUMMARIES.add(
            house, summaries.withColumn("is_new", ~F.col("is_stored")), batch_id
        )
        changes = materialize(
            LISTING_SUMMARIES.restore(house, summaries, "game_id")
            .join(
                existing_games.selectExpr("game_id", "sport AS stored_sport"),
                "game_id",
                "left",
            )
            .withColumn("sport", F.expr("IF(is_new, sport, stored_sport)"))
        )
        commence_times = existing_games.select("commence_time").union(
            changes.select("commence_time")
        )
        house.rewrite(GAMES, commence_times, lambda df: upsert(df, changes, GAMES.key))

    raw = follow(house.spark, raw_path, RAW_RESPONSES, poll)
    listings = intake.filter_valid(
        market_feed.parse_event_listings(raw, get_market_endpoints("events"))
    )
    run_stream(house, "games", listings, upsert_batch, poll)
    last_response_ids = LISTING_SUMMARIES.read(house).select(
        "game_id", "last_response_id"
    )
    return house.read(GAMES).join(last_response_ids, "game_id", "left")


def stream_batter_logs(
    house: Warehouse, raw_path: str, poll: Poll = Poll()
) -> DataFrame:
    """Load the earliest batting line per known player and finished game; return streamed rows.

    Box scores and schedules may arrive in either order, so both are persisted. Each micro-batch
    recomputes the lines of the games it references. Rows not written by the stream never change.
    """

    def load_batch(batch: DataFrame, _: int) -> None:
        schedule_games, boxscore_games = run_concurrently(
            house.spark,
            lambda: player_logs.note_schedules(house, batch),
            lambda: player_logs.note_boxscores(house, batch),
        )
        _reload_games(
            house, materialize(schedule_games.union(boxscore_games).distinct())
        )

    run_stream(
        house,
        "batter_logs",
        follow(house.spark, raw_path, RAW_RESPONSES, poll),
        load_batch,
        poll,
    )
    return house.read(BATTER_LOGS).filter("streamed")


def _summarize_listings(listings: DataFrame) -> DataFrame:
    prefixes = ("first", "last")
    names = ("fetched_at", "response_id")
    arrival_columns = {
        f"{prefix}_{name}": F.col(name) for prefix in prefixes for name in names
    }
    return compact_changes(
        listings.withColumns(arrival_columns),
        GAMES.key,
        ARRIVAL_ORDER,
        _LAST_LISTING_COLUMNS,
        set_once=_FIRST_LISTING_COLUMNS,
    )


def _reload_games(house: Warehouse, games: DataFrame) -> None:
    batting_lines = materialize(player_logs.batting_lines(house, games))
    _delete_stale_rows(house, games, batting_lines)
    players = rosters.read_for_sport(house, PLAYERS, MLB)
    batting_lines = intake.filter_new_keys(house, BATTER_LOGS, batting_lines)
    batting_lines = materialize(
        intake.flag_orphans(batting_lines, players, ["player_id"], "unknown_player")
    )
    valid_lines = intake.filter_valid(batting_lines).withColumn("streamed", F.lit(True))
    run_concurrently(
        house.spark,
        lambda: intake.append_in_arrival_order(house, BATTER_LOGS, valid_lines),
        lambda: intake.quarantine_invalid(
            house, BATTER_LOGS, batting_lines, "player_id"
        ),
    )


def _delete_stale_rows(
    house: Warehouse, games: DataFrame, batting_lines: DataFrame
) -> None:
    """Delete streamed rows that no longer match the recomputed ``batting_lines``.

    This happens, for example, when an earlier fetch arrives late. It is the only step that
    rewrites existing data; fetches that arrive in order are simply appended.
    """
    columns = [name for name in batting_lines.columns if name in BATTER_LOGS.types]
    streamed_rows = player_logs.of_games(
        house.read(BATTER_LOGS).filter("streamed"), games
    )
    stale_rows = materialize(
        streamed_rows.select(*columns).subtract(batting_lines.select(*columns))
    )
    stale_keys = stale_rows.select(*BATTER_LOGS.key)
    house.rewrite(
        BATTER_LOGS,
        stale_rows,
        lambda df: df.join(stale_keys, stale_keys.columns, "left_anti"),
    )
