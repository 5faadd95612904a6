from pathlib import Path
from urllib.parse import urlparse

from lineflow.llm import frames
from lineflow.session import materialize
from tests.support import values


def test_releasing_scratch_table_keeps_tables_still_in_use(spark):
    evens_df = frames.broadcast_if_small(
        materialize(spark.range(20)).filter("id % 2 = 0")
    )
    with frames.scratch_tables(spark, "trial") as store:
        multiples_of_three_df = store(spark.range(0, 20, 3).repartition(2))
        joined_df = store(multiples_of_three_df.join(evens_df, "id"))
        assert values(
            joined_df.join(evens_df, "id").join(multiples_of_three_df, "id"), "id"
        ) == [0, 6, 12, 18]

        released_path, retained_path = (
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (multiples_of_three_df, joined_df)
        )
        store.release(multiples_of_three_df)
        assert (released_path.exists(), retained_path.exists()) == (False, True)
        materialized_df = materialize(joined_df.distinct())
    assert not retained_path.exists() and values(materialized_df, "id") == [
        0,
        6,
        12,
        18,
    ]
