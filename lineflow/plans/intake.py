"""Shared ingestion helpers: referential integrity checks, quarantining and log appends."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.operators.joins import prune_by_batch_values
from lineflow.operators.keyed import first_per_key, with_serial_ids
from lineflow.session import materialize
from lineflow.sources import raw_log
from lineflow.sources.raw_log import ARRIVAL_ORDER
from lineflow.sources.warehouse import Warehouse
from lineflow.tables import QUARANTINE, RAW_RESPONSES, Table


def flag_orphans(
    df: DataFrame, parent_df: DataFrame, join_keys: Sequence[str], reason: str
) -> DataFrame:
    """Set ``reason`` on otherwise valid rows that have no matching key in ``parent_df``."""
    existing_reason = "reason" if "reason" in df.columns else "NULL"
    return (
        df.join(
            parent_df.selectExpr(*join_keys, "true AS _known"), list(join_keys), "left"
        )
        .withColumn(
            "reason", F.expr(f"nvl({existing_reason}, IF(_known, NULL, '{reason}'))")
        )
        .drop("_known")
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping that column."""
    return df.filter("reason IS NULL").drop("reason")


def quarantine_invalid(
    house: Warehouse, target: Table, df: DataFrame, entity_col: str
) -> None:
    """Quarantine the rows with a rejection ``reason``, skipping any already quarantined."""
    record_cols = [
        name for name in df.columns if name not in ("reason", "response_id", "position")
    ]
    invalid_df = df.filter("reason IS NOT NULL").selectExpr(
        f"'{target.name}' AS target",
        "reason",
        "response_id",
        "position",
        f"string({entity_col}) AS entity_id",
        f"to_json(struct({', '.join(record_cols)})) AS record",
    )
    quarantined_df = house.read(QUARANTINE).filter(F.col("target") == target.name)
    house.append(
        QUARANTINE,
        invalid_df.join(quarantined_df, ["response_id", "position"], "left_anti"),
    )


def quarantine_unparseable(
    house: Warehouse, raw_df: DataFrame, endpoints: Collection[str]
) -> None:
    """Quarantine successful responses from ``endpoints`` that cannot be parsed."""
    quarantine_invalid(
        house, RAW_RESPONSES, raw_log.find_unparseable(raw_df, endpoints), "endpoint"
    )


def assign_serial_ids(
    house: Warehouse, table: Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign the table's next serial ids to ``df``. The id is the table's first column.

    The highest stored id is saved as a watermark so that the next lookup can skip older files.
    """
    id_col = next(iter(table.types))
    watermark = house.marks.get(_id_watermark_name(table), 0)
    newer_df = house.read(table).filter(F.col(id_col) > watermark)
    house.marks[_id_watermark_name(table)] = max_id = (
        newer_df.agg(F.max(id_col)).first()[0] or watermark
    )
    return with_serial_ids(df, id_col, max_id, order_by)


def reset_table(house: Warehouse, table: Table) -> None:
    """Truncate a table and reset its serial id watermark."""
    house.clear(table)
    if _id_watermark_name(table) in house.marks:
        house.marks[_id_watermark_name(table)] = 0


def append_in_arrival_order(house: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Append ``df`` with new serial ids in arrival order and return the written rows.

    The id sort also clusters rows by fetch date, so a log partitioned by it needs only one shuffle.
    """
    is_date_partitioned = table.partition_by == ("fetch_date",)
    return house.append(
        table,
        assign_serial_ids(house, table, df, ARRIVAL_ORDER),
        gathered=is_date_partitioned,
    )


def filter_new_keys(house: Warehouse, log_table: Table, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose keys are not in the bucketed ``log_table``.

    Only the Parquet pages for the batch's games are read, and the log side is not shuffled.
    """
    existing_df = prune_by_batch_values(
        house.read(log_table), df, log_table.bucket_by[0]
    )
    # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
    return df.join(existing_df.hint("merge"), list(log_table.bucket_by), "left_anti")


def insert_new(house: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Deduplicate by key, keeping the first arrival, then append and return rows with new keys."""
    new_df = filter_new_keys(
        house, table, materialize(first_per_key(df, table.key, ARRIVAL_ORDER))
    )
    return append_in_arrival_order(house, table, new_df)


def append_missing(house: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Append and return the rows whose keys are not already in the table."""
    return house.append(table, df.join(house.read(table), list(table.key), "left_anti"))


def _id_watermark_name(table: Table) -> str:
    return f"highest id seen in {table.name}"
