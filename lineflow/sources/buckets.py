"""Read and write a table's directories as a bucketed, sorted Spark table.

Joins on the bucket columns then avoid shuffling the stored rows, and filters on the first bucket
column prune buckets and Parquet pages. Spark only gets bucketing metadata from its catalog, so the
directories are registered as partitions of an external table. Each directory name ends with its
bucket count.
"""

import threading
from collections.abc import Mapping, Sequence
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.tables import Table

# Lookups read entire Parquet pages, so keep pages small.
PAGE_ROWS = 2000

_catalog_lock = threading.Lock()


def get_bucket_count(spark: SparkSession, directories: Sequence[str]) -> int:
    """Return the bucket count of ``directories``. New tables get one per shuffle partition."""
    if not directories:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(directories[0].split("/")[0].rpartition("-")[2])


def write(table: Table, df: DataFrame, path: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory, with one file per bucket unless a bucket is very large."""
    bucket_cols = table.bucket_by
    table_name = f"lineflow_write_{uuid4().hex}"
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.hash(*bucket_cols), F.lit(num_buckets))
    )
    writer = bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write
    writer = writer.bucketBy(num_buckets, *bucket_cols).sortBy(*bucket_cols)
    writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS).options(
        **table.write_options
    )
    writer.saveAsTable(
        table_name, "parquet", partitionBy=list(table.partition_by) or None, path=path
    )
    # The table is external, so dropping it removes the catalog entry but keeps the data files.
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read(
    spark: SparkSession,
    table: Table,
    root: str,
    directories: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Read ``directories``, a mapping of paths under ``root`` to their partition values."""
    num_buckets = get_bucket_count(spark, list(directories))
    bucket_cols = ", ".join(table.bucket_by)
    table_name = get_catalog_table_name(table, root, num_buckets)
    columns_ddl = ", ".join(
        f"{column} {data_type}" for column, data_type in table.types.items()
    )
    partition_cols = ("folder", *table.partition_by)

    def partition_clause(directory: str) -> str:
        values = map(_to_sql_literal, (directory, *directories[directory]))
        spec = ", ".join(
            f"{column} = {value}" for column, value in zip(partition_cols, values)
        )
        return f"PARTITION ({spec}) LOCATION {_to_sql_literal(f'{root}/{directory}')}"

    with _catalog_lock:
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, folder string) USING parquet
            PARTITIONED BY ({", ".join(partition_cols)}) LOCATION {_to_sql_literal(root)}
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS"""
        )
        spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(partition_clause, directories))}"
        )
        return spark.table(table_name).filter(F.col("folder").isin(*directories))


def get_catalog_table_name(table: Table, root: str, num_buckets: int) -> str:
    """Return the name of the external table over ``root``. Dropping it deletes no data."""
    return f"lineflow_{table.name}_{num_buckets}_{uuid5(NAMESPACE_URL, root).hex}"


def _to_sql_literal(text: str) -> str:
    """Quote ``text`` for SQL. The catalog disallows empty partition values, so they become NULL."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" if text else "NULL"
    )
