"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame, SparkSession

from lineflow.session import create_small_df
from lineflow.sources.warehouse import Warehouse
from lineflow.tables import RAW_RESPONSES, Table

NOON = datetime(2026, 4, 12, 12)


def get_data_dir(name: str) -> str:
    """Return the path of a generated dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def collect_as_dicts(result) -> list[dict]:
    """Collect the rows of a Spark or DuckDB result as dictionaries."""
    if isinstance(result, DataFrame):
        return result.toArrow().to_pylist()
    if isinstance(result, list):
        return result
    columns = result.columns
    return [dict(zip(columns, row)) for row in result.fetchall()]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(collect_as_dicts(result), key=lambda row: _sort_key(row.values()))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} != {list(expected_row)}"
        mismatches = {
            name: value
            for name, value in expected_row.items()
            if not _is_close(actual_row[name], value)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_schema_and_unique_key(
    schema_path: Path, query_name: str, dtypes: list[tuple], rows: list[dict]
) -> None:
    """Assert that a result matches its query's schema in ``schema_path`` and has no duplicate keys."""
    declared_schema = re.search(
        rf"^{query_name}:(.*\n(?: .*\n)*)", schema_path.read_text(), re.MULTILINE
    )[1]
    columns = re.findall(r"(\*?)(\w+) (\w+(?:\([\d,]+\))?)", declared_schema)
    assert dtypes == [(name, dtype) for _, name, dtype in columns], dtypes
    if key_columns := [name for key_marker, name, _ in columns if key_marker]:
        assert len({tuple(row[name] for name in key_columns) for row in rows}) == len(
            rows
        ), key_columns


def make_table_df(
    spark: SparkSession, table: Table, rows: list[dict], **common_values
) -> DataFrame:
    """Build a DataFrame with the schema of ``table``.

    Omitted columns come from ``common_values``, falling back to a serial id, ``NOON`` or null.
    """
    id_column = next(iter(table.types))

    def fill_defaults(row_number: int, row: dict) -> list:
        defaults = {
            name: NOON
            for name in table.required
            if table.types[name] == "timestamp_ntz"
        }
        if table.types[id_column] == "bigint":
            defaults[id_column] = row_number
        record = defaults | common_values | row
        return [
            _coerce_decimal(record.get(name), dtype)
            for name, dtype in table.types.items()
        ]

    return create_small_df(
        spark, [fill_defaults(*row) for row in enumerate(rows, 1)], table.ddl
    )


def overwrite_table(
    warehouse: Warehouse, table: Table, rows: list[dict], **common_values
) -> None:
    """Overwrite a warehouse table with rows built by ``make_table_df``."""
    with warehouse.transaction():
        warehouse.replace(
            table, make_table_df(warehouse.spark, table, rows, **common_values)
        )


def make_raw_log_df(spark: SparkSession, *calls: dict) -> DataFrame:
    """Build a raw response log with sequential response ids starting at 1."""
    return make_table_df(spark, RAW_RESPONSES, list(calls))


def simulate_job_failure(*_, **__):
    """Raise ``InterruptedError``. Patch this over a job step to make the job fail at that step."""
    raise InterruptedError


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and count the rows output by its scans. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def corrupt_data_pages(table: DataFrame) -> None:
    """Zero out a test table's Parquet data pages, keeping the footers, so any row read fails."""
    for file_uri in table.inputFiles():
        path = Path(unquote(urlparse(file_uri).path))
        data = path.read_bytes()
        footer_size = int.from_bytes(data[-8:-4], "little") + 8
        path.write_bytes(
            data[:4] + bytes(len(data) - footer_size - 4) + data[-footer_size:]
        )
        path.with_name(f".{path.name}.crc").unlink()


def _coerce_decimal(value, dtype: str):
    return (
        Decimal(str(value))
        if value is not None and dtype.startswith("decimal")
        else value
    )


def _sort_key(row) -> tuple:
    return tuple(
        (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
