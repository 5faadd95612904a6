"""Binned range joins of dates to validity intervals, avoiding a join to each key's full history.

A fact is valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive, null if open-ended).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each interval uses the smallest bin width that covers its length, so it spans at most two bins.
# Longer and open-ended intervals share a single bin with the sentinel width 0.
_BIN_WIDTHS_DAYS = (16, 64, 256, 1024)


def join_on_validity_interval(
    days: DataFrame, facts: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row of ``days`` to the facts with the same ``key`` valid on its ``date_col``."""
    length_sql = "datediff(valid_until, valid_from)"
    width_cases = " ".join(
        f"WHEN {length_sql} <= {width} THEN {width}" for width in _BIN_WIDTHS_DAYS
    )
    bins_sql = (
        f"sequence({_bin_index_sql('valid_from')}, {_bin_index_sql('valid_until - 1')})"
    )
    binned_facts = (
        facts.filter("nvl(valid_from < valid_until, true)")
        .withColumn("_width", F.expr(f"CASE {width_cases} ELSE 0 END"))
        .withColumn("_bin", F.explode(F.expr(bins_sql)))
    )
    probes = days.withColumn("_width", F.explode(F.lit([*_BIN_WIDTHS_DAYS, 0])))
    return (
        probes.withColumn("_bin", F.expr(_bin_index_sql(date_col)))
        .join(binned_facts, [key, "_width", "_bin"])
        .filter(f"valid_from <= {date_col} AND nvl({date_col} < valid_until, true)")
        .drop("_width", "_bin")
    )


def with_last_n_valid_until(
    facts: DataFrame, key: str, order_by: Sequence[str], n: int
) -> DataFrame:
    """Add ``valid_until``, a date from which a fact is no longer among its key's last ``n``.

    A fact expires once ``n`` later facts, by ``order_by``, are valid. Only the next ``2 * n`` are
    examined, so if most of them arrive late, the interval may be too long but is never too short.
    """
    next_valid_from_sql = f"""collect_list(valid_from) OVER (PARTITION BY {key} ORDER BY {", ".join(order_by)}
        ROWS BETWEEN 1 FOLLOWING AND {2 * n} FOLLOWING)"""
    return facts.withColumn(
        "valid_until", F.get(F.sort_array(F.expr(next_valid_from_sql)), n - 1)
    )


def _bin_index_sql(date_expr: str) -> str:
    return f"nvl(floor(try_divide(unix_date({date_expr}), _width)), 0)"
