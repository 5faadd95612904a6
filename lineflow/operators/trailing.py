"""Point-in-time aggregates over the last N games, for any number of dates in one pass."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.functions.columns import parse_exprs


class TrailingAggregate(NamedTuple):
    """A SQL aggregate of a column over the last ``games`` logs; nulls count towards the window."""

    aggregate: str
    column: str
    games: int


def with_trailing_aggregates(
    days: DataFrame,
    logs: DataFrame,
    key: str,
    order_by: Sequence[str],
    measures: Mapping[str, TrailingAggregate],
) -> DataFrame:
    """Add ``measures`` and ``rest_days`` to ``days``, computed from logs dated strictly earlier.

    ``days`` must be unique on ``key`` and ``game_date``; ``order_by`` sorts logs within a date.

    Only the last N logs of a date can affect later dates, and Spark drops the rest before the
    shuffle. The number of dates therefore bounds a key's window partition, however many logs it
    has. Days and logs are unioned into that window, and each day aggregates the logs preceding it.
    """
    max_lookback = max(measure.games for measure in measures.values())
    desc_order_sql = ", ".join(f"{name} DESC" for name in order_by)
    measure_cols_sql = ", ".join(
        sorted({measure.column for measure in measures.values()})
    )
    recent_logs = logs.selectExpr(
        key,
        "game_date",
        f"struct(game_date, {measure_cols_sql}) AS _log",
        f"row_number() OVER (PARTITION BY {key}, game_date ORDER BY {desc_order_sql}) AS _age",
    ).filter(f"_age <= {max_lookback}")

    # Rows from ``days`` have a null ``_age``, so they sort before the logs of the same date.
    window_sql = f"PARTITION BY {key} ORDER BY game_date, _age DESC NULLS FIRST"
    lag_exprs = (
        f"lag(_log, {offset + 1}) IGNORE NULLS OVER ({window_sql})"
        for offset in range(max_lookback)
    )
    agg_exprs = (
        f"{aggregate}(IF(_back < {games}, _log.{column}, NULL)) AS {name}"
        for name, (aggregate, column, games) in measures.items()
    )
    return (
        days.unionByName(recent_logs, allowMissingColumns=True)
        .withColumn("_earlier", F.expr(f"array({', '.join(lag_exprs)})"))
        .filter("_log IS NULL")
        .selectExpr(*days.columns, "posexplode(_earlier) AS (_back, _log)")
        .groupBy(*days.columns)
        .agg(
            *parse_exprs(
                *agg_exprs, "datediff(game_date, max(_log.game_date)) AS rest_days"
            )
        )
    )
