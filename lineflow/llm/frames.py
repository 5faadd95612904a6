"""DataFrame utilities shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.session import new_scratch_path

BROADCAST_BYTES = 32 << 20
_NULL_ID_RANK = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Dictionary encoding does not help with high-cardinality hashes and texts.
    "parquet.enable.dictionary": "false",
}

Materializer = Callable[[DataFrame], DataFrame]


def document_key() -> dict[str, Column]:
    """Return the two columns of the composite key used to identify and sort documents.

    Documents sort by ``doc_id``, nulls last. Different texts with the same id are distinct
    documents, ordered by hash. Rows with the same id and text are the same document.
    """
    return {
        "doc_rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_RANK)),
        "doc_tag": F.xxhash64("doc_id", "text"),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression in ``columns`` with its key."""
    return [column.alias(name) for name, column in columns.items()]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Mapping[str, Column],
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` and add the fields of the struct from ``build_fields``.

    ``keys`` maps the join key columns of ``lookup_df`` to expressions over ``df``. Each key must be
    unique in ``lookup_df``. ``build_fields`` receives the matching row as a struct, or null if
    there is no match. Column names on the two sides cannot collide.
    """
    temp_name = temp_column_name()
    match = F.col(temp_name)
    join_conditions = [expr == match[name] for name, expr in keys.items()]
    joined = df.join(
        lookup_df.select(F.struct("*").alias(temp_name)), join_conditions, "left"
    )
    return expand_struct(joined, build_fields(match)).drop(temp_name)


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, to avoid shuffling the other side of a join.

    The size estimate assumes eight bytes per column, plus ``extra_bytes`` per row for strings and
    arrays.
    """
    row_bytes = F.lit(8 * (len(df.columns) + 2)).cast("long") + extra_bytes
    total_bytes = df.select(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df


class ScratchTables:
    """Temporary compressed Parquet tables in a new shared directory, safe from executor loss."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def __call__(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a scratch table and return a DataFrame that reads it."""
        path = f"{self._folder}/{uuid4().hex}"
        df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, table: DataFrame | None = None) -> None:
        """Delete ``table``, or all tables if omitted. Call this only after the last read."""
        sc = self._spark.sparkContext
        path = self._folder if table is None else self._paths.pop(table)
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[ScratchTables]:
    """Provide scratch tables that are deleted on exit; checkpoint anything needed afterwards.

    No step reuses another's shuffle output, so inside the ``with`` block Spark is configured to
    delete shuffle files as soon as each query ends.
    """
    tables = ScratchTables(spark, purpose)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield tables
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
        tables.release()


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"
