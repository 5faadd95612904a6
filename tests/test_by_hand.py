"""Test market, form and monitoring metrics against hand-computed results on synthetic rows."""

from datetime import date, datetime
from decimal import Decimal

from pytest import approx

from lineflow import tables
from lineflow.ml import monitoring
from lineflow.operators import form, hindsight, lines
from lineflow.sports import NBA
from tests.support import make_table_df, values

BASE_QUOTE = {
    "game_id": "g",
    "player_name": "Abo Keth",
    "prop_type": "player_points",
    "bookmaker": "a",
}
OVER_QUOTE = BASE_QUOTE | {"outcome": "Over", "nba_player_id": 7}
GAME = {"game_id": "g", "sport": NBA.key, "home_team": "Avon", "away_team": "Bree"}


def day(day_of_month: int) -> date:
    return date(2026, 3, day_of_month)


def at_hour(hour: int) -> datetime:
    return datetime(2026, 3, 10, hour)


def make_df_from_tuples(
    spark, table: tables.Table, names: str, rows: list[tuple], **common_values
):
    return make_table_df(
        spark, table, [dict(zip(names.split(), row)) for row in rows], **common_values
    )


def make_single_game_df(spark):
    return make_table_df(spark, tables.GAMES, [GAME], commence_time=at_hour(23))


def make_picks_df(spark, names: str, rows: list[tuple]):
    common_values = BASE_QUOTE | {"sport": "NBA", "game_date": day(10)}
    return make_df_from_tuples(
        spark, tables.RECOMMENDATIONS, names, rows, **common_values
    )


def test_prop_line_movement_and_closing_line_value(spark):
    quotes = [
        (at_hour(9), 25.5, 150),
        (at_hour(7), 24, -300),
        (at_hour(9), 26.5, 100),
        (at_hour(8), 30, 100),
    ]
    props_df = make_df_from_tuples(
        spark, tables.PLAYER_PROPS, "last_update point price", quotes, **OVER_QUOTE
    )
    (movement,) = lines.prop_line_movement(props_df).collect()
    assert movement[5:] == (4, 24, 26.5, 2.5, 100, 0.75, 0.5, at_hour(9))

    picks_df = make_picks_df(spark, "line model_prob", [(24, 0.6), (26.5, 0.6)])
    clv_df = lines.compute_closing_line_value(
        picks_df, props_df, make_single_game_df(spark)
    )
    assert values(clv_df, "line_gain", "closing_edge") == [
        (0, Decimal("0.1")),
        (2.5, None),
    ]


def test_bookmaker_margins_and_best_closing_offer(spark):
    quotes = [("a", "Over", 20, -150), ("a", "Under", 20, 100), ("b", "Over", 20, 120)]
    quotes += [("c", "Over", 23, 300), ("d", "Over", 1, 0)]
    names = "bookmaker outcome point price"
    props_df = make_df_from_tuples(
        spark, tables.PLAYER_PROPS, names, quotes, last_update=at_hour(9), **OVER_QUOTE
    )
    (margin,) = lines.compute_bookmaker_margins(props_df).collect()
    assert margin[2:] == approx((1, 0.1, 0.1, 0.6 / 1.1))
    (best_offer,) = lines.find_best_closing_offers(
        props_df, make_single_game_df(spark)
    ).collect()
    assert best_offer[3:] == (3, 20, 3, "b", 20, 120)


def test_game_line_changes_and_closing_spread_results(spark):
    spreads = [(at_hour(6), -3), (at_hour(7), -3), (at_hour(8), -4), (at_hour(9), -5)]
    quotes = [("spreads", "Avon", *quote) for quote in spreads] + [
        ("totals", "Over", at_hour(9), 200)
    ]
    names = "market_type outcome_name last_update point"
    odds_df = make_df_from_tuples(
        spark, tables.ODDS, names, quotes, price=100, **BASE_QUOTE
    )
    changes_df = lines.detect_game_line_changes(odds_df)
    assert values(changes_df, "previous_point", "point_from_open") == [
        (-4, -2),
        (-3, -1),
    ]
    scores_df = make_table_df(
        spark, tables.SCORES, [GAME], home_score=100, away_score=95, completed=True
    )
    (result,) = lines.compute_closing_spread_results(
        odds_df, make_single_game_df(spark), scores_df
    ).collect()
    assert result[2:] == (-5, 200, 5, "push", "under")


def test_team_rest_and_form(spark):
    games = [(1, "a", day(1), 10), (1, "b", day(8), -4), (1, "c", day(9), 1)]
    games += [(2, "d", day(6), 3), (2, "c", day(9), -1)]
    names = "team_id nba_game_id game_date plus_minus"
    logs_df = make_df_from_tuples(
        spark, tables.TEAM_LOGS, names, games, season="2025-26", matchup="A @ B"
    )
    (last_game,) = (
        form.compute_team_rest_and_form(logs_df)
        .filter("team_id = 1 AND nba_game_id = 'c'")
        .collect()
    )
    assert last_game[3:] == (False, 1, True, 1, 3, 3)


def test_defense_by_position_and_player_context(spark):
    log_rows = [
        (7, "a", day(1), 10, 30),
        (8, "a", day(1), 20, 9),
        (7, "b", day(3), None, 20),
    ]
    log_rows += [(7, "c", day(5), 50, 1)]
    common_values = {"season": "2025-26", "matchup": "AVO vs. BRE", "team_id": 1}
    names = "player_id nba_game_id game_date pts minutes_played"
    logs_df = make_df_from_tuples(
        spark, tables.PLAYER_LOGS, names, log_rows, **common_values
    )
    player_defaults = {"sport": "NBA", "full_name": "Abo Keth", "player_position": "G"}
    players_df = make_df_from_tuples(
        spark, tables.PLAYERS, "player_id", [(7,), (8,)], **player_defaults
    )
    defense_df = form.compute_defense_by_position(logs_df, players_df)
    assert values(defense_df, "prior_logs", "pts_allowed") == [
        (0, None),
        (2, 15),
        (3, 15),
    ]

    teams = [
        {"team_id": 1, "pace": 98.0},
        {"team_id": 2, "pace": 103.0, "def_rating": 110.0},
    ]
    team_logs_df = make_table_df(
        spark,
        tables.TEAM_LOGS,
        teams,
        nba_game_id="c",
        game_date=day(5),
        **common_values
    )
    ratings_df = make_table_df(spark, tables.TEAM_SEASON_STATS, teams, **common_values)
    (context,) = (
        form.compute_player_context(logs_df, team_logs_df, ratings_df)
        .filter("nba_game_id = 'c'")
        .collect()
    )
    assert (context.avg_minutes, *context[-4:]) == (25, 2, 98, 103, 110)


def test_point_in_time_features_exclude_late_quotes_and_logs(spark):
    cutoff = datetime(2026, 3, 10, 15, 40)
    after_cutoff = cutoff.replace(microsecond=1)
    quotes = [(cutoff, 20), (after_cutoff, 23)]
    props_df = make_df_from_tuples(
        spark, tables.PLAYER_PROPS, "fetched_at point", quotes, **OVER_QUOTE
    )
    log_rows = [
        (str(n), day(n), 10 * n, cutoff if n < 6 else after_cutoff) for n in range(1, 7)
    ]
    names = "nba_game_id game_date pts fetched_at"
    logs_df = make_df_from_tuples(
        spark, tables.PLAYER_LOGS, names, log_rows, player_id=7, season="2025-26"
    )
    audit_df = hindsight.audit_feature_skew(
        props_df, make_single_game_df(spark), logs_df, NBA
    )
    changes = dict(values(audit_df, "feature", "mean_abs_change"))
    assert (changes["line"], changes["rolling_avg_5g"], changes["rest_days"]) == (
        3,
        10,
        1,
    )
    assert changes["is_home"] is None


def test_auc_delta_against_best_prior_version_and_calibration_bins(spark):
    graded_picks = [
        ("1", 0.5, True),
        ("1", 0.5, False),
        ("2", 0.9, True),
        ("2", 0.55, False),
    ]
    graded_picks += [("3", 0.1, True), ("3", 1, False)]
    picks_df = make_picks_df(
        spark, "model_version model_prob actual_result", graded_picks
    )
    history_df = monitoring.compute_promotion_history(picks_df)
    assert values(history_df, "model_version", "roc_auc", "auc_delta") == [
        ("1", 0.5, None),
        ("2", 1, 0.5),
        ("3", 0, -1),
    ]
    bins_df = monitoring.compute_calibration(
        picks_df.fillna({"implied_prob": 0})
    ).filter("prob_source = 'model'")
    assert values(bins_df, "prob_bin", "hit_rate") == [
        (1, 1),
        (5, approx(1 / 3)),
        (9, 0.5),
    ]


def test_edge_deciles(spark):
    picks_df = make_picks_df(
        spark, "edge actual_result", [(n / 100, n > 16) for n in range(20)]
    )
    deciles = values(
        monitoring.compute_edge_deciles(picks_df), "decile", "hit_rate", "type_hit_rate"
    )
    assert (
        deciles[:3] == [(1, 1, 0.15), (2, 0.5, 0.15), (3, 0, 0.15)]
        and len(deciles) == 10
    )
