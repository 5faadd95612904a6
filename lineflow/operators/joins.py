"""Many-to-one joins that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow DataFrame (tens of megabytes).
BROADCAST_ROWS = 500_000
# Maximum number of values in an IN filter pushed down to a scan.
MAX_PUSHDOWN_VALUES = 500


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``keys``, using null-safe equality.

    Spark splits a skewed partition only if both join sides come directly from a shuffle. A plain
    join to an aggregate on the same keys reuses the aggregate's partitioning and is never split;
    the null-safe comparison forces a separate shuffle.
    """
    right_keys = [f"_other_{key}" for key in keys]
    join_condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in zip(keys, right_keys)
    )
    right_df = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return df.join(right_df, F.expr(join_condition), how).drop(*right_keys)


def matching(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``other_df``. Keys may repeat on either side; null keys never match."""
    return lookup(df, other_df.select(*keys).dropna().distinct(), keys, "left_semi")


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's keys exist in ``other_df``. Null keys never match."""
    flagged_keys = (
        other_df.select(*keys).dropna().distinct().withColumn(flag_col, F.lit(True))
    )
    return lookup(df, flagged_keys, keys).withColumn(flag_col, F.isnotnull(flag_col))


def prune_by_batch_min(history: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``history`` to ``column`` >= the batch minimum, so the scan skips older data."""
    return history.filter(F.col(column) >= batch.select(F.min(column)).scalar())


def prune_by_batch_values(
    history: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter ``history`` to the rows that may share a ``column`` value with ``batch``.

    A small set of values is pushed down to the scan to skip buckets, files and pages. The result
    may include non-matching rows, so an exact join must follow.
    """
    distinct_values = (
        batch.select(column).dropna().distinct().take(MAX_PUSHDOWN_VALUES + 1)
    )
    if len(distinct_values) > MAX_PUSHDOWN_VALUES:
        return prune_by_batch_min(history, batch, column)
    return history.filter(F.col(column).isin([value for (value,) in distinct_values]))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df``, assumed to be narrow, has few enough rows to broadcast."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow ``df`` and broadcast it if small, to avoid shuffling the other join side."""
    return F.broadcast(df) if is_broadcastable(df) else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is not in ``keys_df`` before any shuffle, if ``keys_df`` is small.

    Otherwise ``df`` is returned unfiltered, so an exact join must follow.
    """
    if keys_df.count() > BROADCAST_ROWS:
        return df
    return df.join(F.broadcast(keys_df.select(key)), key, "left_semi")
