from datetime import date

from lineflow.operators import quality
from lineflow.queries import operations
from lineflow.queries.payloads_sql import ENDPOINT_HEALTH
from lineflow.queries.shared_sql import PLAYER_LOG_ENTRIES
from lineflow.sources.warehouse import empty
from lineflow.tables import NAME_MAPPINGS, PLAYER_LOGS, PLAYER_PROPS, PLAYERS, SCORES
from tests.support import connect_duckdb, make_table_df, values


def test_counts_duplicate_keys_and_nulls_in_required_columns(spark):
    scores = make_table_df(
        spark, SCORES, [{"game_id": game} for game in "aaab--"]
    ).replace("-", None)
    report = quality.build_key_and_null_report(lambda _: scores, [SCORES])
    assert values(report, *report.columns) == [
        ("scores.fetched_at.not_null", 6, 0),
        ("scores.game_id.not_null", 6, 2),
        ("scores.unique", 4, 2),
    ]


def test_stored_tables_have_no_nulls_in_required_columns(spark, small_dir):
    report = operations.key_and_null_report(spark, small_dir)
    assert set(values(report.filter("check_name LIKE '%.not_null'"), "violations")) == {
        0
    }


def test_integrity_report_includes_every_check_for_empty_tables(house):
    assert values(quality.build_integrity_report(house.read), "violations") == [0] * 14


def test_quarantine_report_counts_invalid_responses_and_log_entries(spark, odd_dir):
    report = operations.quarantine_report(spark, odd_dir)
    expected = connect_duckdb(odd_dir).sql(f"""
        SELECT 'player_game_logs', fault, count(*) FROM {PLAYER_LOG_ENTRIES}
        WHERE measure = 'Base' AND fault IS NOT NULL GROUP BY ALL
        UNION ALL SELECT 'raw_api_responses', 'unreadable', sum(unreadable) FROM ({ENDPOINT_HEALTH})
    """)
    assert set(expected.fetchall()) <= set(
        values(report, "target", "reason", "rejected_rows")
    )
