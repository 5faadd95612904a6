"""Opening lines, closing lines and line movement.

Opening and closing quotes are found with aggregates, which combine map-side before the shuffle. A
high-profile game's very long series therefore costs no more than a short one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import case_when, parse_exprs
from lineflow.functions.dates import to_game_date
from lineflow.functions.odds import (
    closing_snapshot,
    implied_probability,
    opening_snapshot,
)
from lineflow.functions.parsing import round_to_hundredths
from lineflow.operators.joins import lookup
from lineflow.operators.ordering import with_first_and_previous
from lineflow.sports import SPORTS, sport_code

PROP_SERIES = ("game_id", "player_name", "prop_type", "bookmaker", "outcome")
GAME_SERIES = ("game_id", "bookmaker", "market_type", "outcome_name")

# Summary fields for a series' opening and current quotes. The sort fields must come first.
_OPENING_CURRENT_FIELDS = {
    "opening": ("at", "id", "line"),
    "current": ("at", "id", "line", "price"),
}


def prop_line_movement(props: DataFrame) -> DataFrame:
    """Return the opening and closing quote of each prop series, for batch or streaming input."""
    open_close = (
        _filter_not_null(props, *PROP_SERIES)
        .groupBy(*PROP_SERIES)
        .agg(
            F.count("*").alias("snapshots"),
            opening_snapshot("prop_id", "point", "price").alias("opening"),
            closing_snapshot("prop_id", "point", "price").alias("closing"),
        )
    )
    return open_close.select(
        *PROP_SERIES,
        *parse_exprs(
            "snapshots",
            "opening.point AS opening_line",
            "closing.point AS closing_line",
        ),
        round_to_hundredths(F.expr("closing.point - opening.point")).alias(
            "line_movement"
        ),
        F.col("closing.price").alias("closing_price"),
        implied_probability("opening.price").alias("opening_prob"),
        implied_probability("closing.price").alias("closing_prob"),
        F.col("closing.last_update").alias("closed_at"),
    )


def line_summaries(props: DataFrame) -> DataFrame:
    """Aggregate the snapshots in ``props`` into one ``merged_lines`` summary per prop series."""
    source_cols = {
        "at": "last_update",
        "id": "prop_id",
        "line": "point",
        "price": "price",
    }
    quote_exprs = (
        f"{source_cols[name]} AS {prefix}_{name}"
        for prefix, names in _OPENING_CURRENT_FIELDS.items()
        for name in names
    )
    snapshots = _filter_not_null(props, *PROP_SERIES).selectExpr(
        *PROP_SERIES, "1L AS snapshots", *quote_exprs
    )
    return merged_lines(snapshots)


def merged_lines(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per series, with its opening and current quote.

    The result does not depend on how the snapshots were split, and can be merged again.
    """
    opening_struct, current_struct = (
        f"struct({prefix}_at IS NULL, {', '.join(f'{prefix}_{name}' for name in names)})"
        for prefix, names in _OPENING_CURRENT_FIELDS.items()
    )
    merged = summaries.groupBy(*PROP_SERIES).agg(
        *parse_exprs(
            "sum(snapshots) AS snapshots",
            f"min({opening_struct}) AS opening",
            f"max({current_struct}) AS current",
        )
    )
    return merged.select(
        *PROP_SERIES,
        "snapshots",
        *(
            f"{prefix}.{prefix}_{name}"
            for prefix, names in _OPENING_CURRENT_FIELDS.items()
            for name in names
        ),
        round_to_hundredths(
            F.expr("current.current_line - opening.opening_line")
        ).alias("line_movement"),
        implied_probability("current.current_price").alias("current_prob"),
    )


def detect_game_line_changes(odds: DataFrame) -> DataFrame:
    """Return the game-market snapshots whose price or point differs from the previous snapshot."""
    snapshot_cols = ["odds_id", *GAME_SERIES, "last_update", "price", "point"]
    lagged_odds = with_first_and_previous(
        _filter_not_null(odds.select(*snapshot_cols), *GAME_SERIES),
        GAME_SERIES,
        [F.asc_nulls_last("last_update"), "odds_id"],
        ["price", "point"],
    )
    has_changed = "previous IS NOT NULL AND NOT (price <=> previous.price AND point <=> previous.point)"
    return lagged_odds.filter(has_changed).select(
        *snapshot_cols,
        *parse_exprs(
            "previous.price AS previous_price", "previous.point AS previous_point"
        ),
        round_to_hundredths(F.expr("point - first.point")).alias("point_from_open"),
        (implied_probability("price") - implied_probability("previous.price")).alias(
            "prob_change"
        ),
    )


def compute_bookmaker_margins(props: DataFrame) -> DataFrame:
    """Compute the overround (total implied probability minus one) per bookmaker and prop type."""
    snapshot_keys = (
        "game_id",
        "player_name",
        "prop_type",
        "bookmaker",
        "point",
        "last_update",
    )
    price_pairs = (
        _filter_not_null(props, *snapshot_keys)
        .filter("price != 0 AND outcome IN ('Over', 'Under')")
        .groupBy(*snapshot_keys)
        .agg(
            *parse_exprs(
                "max_by(price, IF(outcome = 'Over', prop_id, NULL)) AS over_price",
                "max_by(price, IF(outcome = 'Under', prop_id, NULL)) AS under_price",
            )
        )
    )
    over_prob = implied_probability("over_price")
    total_prob = over_prob + implied_probability("under_price")
    return (
        _filter_not_null(price_pairs, "over_price", "under_price")
        .groupBy("bookmaker", "prop_type")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(total_prob - 1).alias("avg_margin"),
            F.max(total_prob - 1).alias("max_margin"),
            F.avg(over_prob / total_prob).alias("avg_fair_over"),
        )
    )


def find_best_closing_offers(props: DataFrame, games: DataFrame) -> DataFrame:
    """Return the consensus closing line and best over offer per game, player and prop type."""
    market_keys = ["game_id", "player_id", "prop_type"]
    player_id_cols = [sport.player_id for sport in SPORTS]
    # Aggregate the snapshots first so that only one row per series is joined to the games table.
    series = (
        _filter_not_null(props, "prop_type", "bookmaker")
        .filter("outcome = 'Over'")
        .groupBy("game_id", *player_id_cols, "prop_type", "bookmaker")
        .agg(closing_snapshot("prop_id", "point", "price").alias("closing"))
        .join(games.select("game_id", "sport"), "game_id")
        .withColumn(
            "player_id",
            case_when("sport", {sport.key: sport.player_id for sport in SPORTS}),
        )
    )
    offers = (
        _filter_not_null(series, "player_id")
        .repartition(*market_keys)
        .groupBy(*market_keys, "bookmaker")
        .agg(F.max("closing").alias("closing"))
        .select(*market_keys, "bookmaker", "closing.point", "closing.price")
        .filter("point IS NOT NULL AND price != 0")
    )
    return (
        offers.groupBy(*market_keys)
        .agg(
            *parse_exprs("count(*) AS offers", "median(point) AS consensus_line"),
            round_to_hundredths(F.expr("max(point) - min(point)")).alias("line_range"),
            F.expr("min(struct(point, -price, bookmaker, price)) AS best"),
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.bookmaker AS best_bookmaker",
            "best.point AS best_line",
            "best.price AS best_price",
        )
    )


def compute_closing_spread_results(
    odds: DataFrame, games: DataFrame, scores: DataFrame
) -> DataFrame:
    """Grade each bookmaker's closing home spread and total against the final score."""
    final_scores = _filter_not_null(
        scores.filter("completed"), "home_score", "away_score"
    ).join(games, "game_id")
    final_scores = final_scores.selectExpr(
        "game_id",
        "home_team",
        "try_subtract(home_score, away_score) AS margin",
        "bigint(home_score) + away_score AS total",
    )
    closing_quotes = (
        _filter_not_null(odds, *GAME_SERIES)
        .filter(
            "market_type = 'spreads' OR market_type = 'totals' AND outcome_name = 'Over'"
        )
        .groupBy(*GAME_SERIES)
        .agg(closing_snapshot("odds_id", "point").alias("closing"))
    )
    return (
        closing_quotes.join(final_scores, "game_id")
        .filter("market_type = 'totals' OR outcome_name = home_team")
        .groupBy("game_id", "bookmaker", "margin", "total")
        .agg(
            *parse_exprs(
                "max(IF(market_type = 'spreads', closing.point, NULL)) AS home_spread",
                "max(IF(market_type = 'totals', closing.point, NULL)) AS total_line",
            )
        )
        .selectExpr(
            "game_id",
            "bookmaker",
            "home_spread",
            "total_line",
            "margin",
            """CASE sign(margin + home_spread) WHEN 1 THEN 'home' WHEN -1 THEN 'away'
                    WHEN 0 THEN 'push' END AS spread_result""",
            """CASE sign(total - total_line) WHEN 1 THEN 'over' WHEN -1 THEN 'under'
                    WHEN 0 THEN 'push' END AS total_result""",
        )
    )


def compute_closing_line_value(
    picks: DataFrame, props: DataFrame, games: DataFrame
) -> DataFrame:
    """Compare each pick with its bookmaker's closing over quote for the same game date."""
    quote_keys = ["player_name", "prop_type", "bookmaker"]
    game_dates = games.select(
        "game_id",
        sport_code("sport").alias("sport"),
        to_game_date("commence_time").alias("game_date"),
    )
    closing_quotes = (
        _filter_not_null(props, *quote_keys)
        .filter("outcome = 'Over'")
        .groupBy("game_id", *quote_keys)
        .agg(closing_snapshot("prop_id", "point", "price").alias("closing"))
        .join(game_dates.dropna(), "game_id")
        .groupBy("sport", "game_date", *quote_keys)
        .agg(F.max("closing").alias("closing"))
    )
    line_gain = F.expr("closing.point - line")
    closing_edge = F.col("model_prob") - implied_probability(
        "closing.price", "decimal(12,2)"
    )
    return lookup(picks, closing_quotes, ["sport", "game_date", *quote_keys]).select(
        *parse_exprs("rec_id", "closing.point AS closing_line"),
        implied_probability("closing.price").alias("closing_prob"),
        round_to_hundredths(line_gain).alias("line_gain"),
        F.when(line_gain == 0, closing_edge.try_cast("decimal(6,4)")).alias(
            "closing_edge"
        ),
    )


def _filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to Parquet."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
