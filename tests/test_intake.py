from itertools import pairwise

from lineflow.plans import intake
from lineflow.tables import PLAYER_PROPS
from tests.support import values


def test_skewed_fetch_date_is_split_into_files_by_sort_range(
    spark, house, as_on_a_cluster
):
    quotes_df = spark.range(900).selectExpr(
        "timestampadd(DAY, int(id % 3 = 0), TIMESTAMP_NTZ '2026-04-01 10:00:00') AS fetched_at",
        "id AS response_id",
        "array(0) AS position",
    )
    with house.transaction():
        appended_df = intake.append_in_arrival_order(house, PLAYER_PROPS, quotes_df)
    appended_df = appended_df.selectExpr("*", "input_file_name() AS file")
    rows = values(appended_df, "prop_id", "fetched_at", "response_id", "file")

    assert len(rows) == 900 and rows == sorted(rows, key=lambda row: row[1:3])
    files = [file for *_, file in rows]
    num_file_boundaries = sum(
        previous != current for previous, current in pairwise(files)
    )
    assert num_file_boundaries + 1 == len(set(files)) > 2
