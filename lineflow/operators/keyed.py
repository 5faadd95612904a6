"""Keyed writes: upserts, first-write-wins inserts and snapshot logs.

A batch is always deduplicated with an aggregate before it is joined to the stored table, so
duplicates are combined map-side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineflow.operators.joins import prune_by_batch_min


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _aggregate_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _aggregate_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def compact_changes(
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    update_cols: Sequence[str],
    set_once: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key: ``update_cols`` from its last row and ``set_once`` from its first."""
    agg_exprs = [F.max_by(F.struct(*update_cols), F.struct(*order_by)).alias("_last")]
    agg_exprs += [F.min_by(name, F.struct(*order_by)).alias(name) for name in set_once]
    return batch.groupBy(*keys).agg(*agg_exprs).select(*keys, "_last.*", *set_once)


def upsert(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    set_once: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes``, which must be unique on ``keys``, into ``existing``.

    Values in ``changes``, including nulls, overwrite existing ones, except that ``set_once``
    columns are written only on insert. Columns missing from ``changes`` keep their existing values.
    """
    target_cols = existing.columns
    source_cols = changes.columns
    changed_cols = [
        name for name in target_cols if name in source_cols and name not in keys
    ]

    def build_merge_expr(name: str) -> str:
        if name not in changed_cols:
            return name
        write_condition = (
            "_stored IS NULL" if name in set_once else "_change IS NOT NULL"
        )
        return f"IF({write_condition}, _change.{name}, {name}) AS {name}"

    return (
        existing.withColumn("_stored", F.lit(True))
        .join(
            changes.select(*keys, F.struct(*changed_cols).alias("_change")),
            list(keys),
            "full",
        )
        .selectExpr(*map(build_merge_expr, target_cols))
    )


def get_new_rows(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first batch row for each key not in ``existing`` (first write wins)."""
    return first_per_key(batch, keys, order_by).join(existing, list(keys), "left_anti")


def get_new_snapshots(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows to append to a snapshot log that is unique on fully non-null keys.

    Nulls never compare equal, so a row with a null key column is always new and bypasses the
    shuffle. The scan skips existing rows older than the batch's earliest ``last_update``.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    existing_keys = (
        prune_by_batch_min(existing, batch, "last_update").select(*keys).distinct()
    )
    new_rows = get_new_rows(existing_keys, batch.filter(keys_not_null), keys, order_by)
    return new_rows.unionByName(batch.filter(f"NOT ({keys_not_null})"))


def with_serial_ids(
    df: DataFrame, id_col: str, max_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign ids greater than ``max_id`` that increase with ``order_by``, which must have no ties.

    The ids are not consecutive, so no task needs the row counts of other partitions.
    """
    return df.orderBy(*order_by).withColumn(
        id_col, F.monotonically_increasing_id() + (max_id + 1)
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.expr(
        f"struct({', '.join(name for name in df.columns if name not in keys)})"
    )


def _aggregate_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
