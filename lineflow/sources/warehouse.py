"""Parquet tables with atomic multi-table commits.

Each write goes to a new folder, ``<table>/write=<id>``, and becomes visible once a numbered commit
file in ``_commits`` references it. A job creates that file as its final step, so a failed job
exposes no partial results. Files are never overwritten or deleted, and appending to a table or
replacing a partition leaves the remaining data untouched.

Writes are layered over the warehouse's base data: a plain ``<table>.parquet`` in the same location
or, failing that, the table in a read-only ``source``. Base data is read in place, not copied.
"""

import json
import operator
import threading
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby
from pathlib import PurePosixPath
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineflow.errors import ConcurrentWriteError, MissingInputError
from lineflow.session import apply_defaults
from lineflow.sources import buckets
from lineflow.sources.files import Folder
from lineflow.tables import Table

# Spark's folder name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition's column values, as strings.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class _TableManifest:
    """A table's own folders, and which of its starting rows still count."""

    folders: list[str] = field(default_factory=list)
    keeps_start: bool = True
    replaced_partitions: list[Partition] = field(default_factory=list)


class Warehouse:
    """Transactional tables at ``location``, optionally using those at ``source`` as base data.

    ``marks`` holds small progress markers, which are committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, location: str, source: str | None = None):
        self.spark = apply_defaults(spark)
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._lock = threading.Lock()
        self._changing = False
        self._source = None
        latest_commit_path = self._folder.last_matching("_commits/*.json")
        self._version = (
            int(PurePosixPath(latest_commit_path).stem) if latest_commit_path else 0
        )
        self._load()
        source = source or self._base["source"]
        if source and Folder(spark, source).location != self.location:
            self._source = Warehouse.existing(spark, source)

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open a warehouse, raising if it is missing so a mistyped path is not read as empty."""
        if not Folder(spark, location).has("."):
            raise MissingInputError(f"There is no folder {location}")
        return cls(spark, location)

    def read(self, table: Table) -> DataFrame:
        """Read the table, including uncommitted writes. A missing table is read as empty."""
        return self._scan(table)

    def read_partitions(self, table: Table, affected_rows: DataFrame) -> DataFrame:
        """Read the partitions that ``affected_rows`` belong to, without listing any others."""
        partitions = _collect_partitions(table, affected_rows)
        return self._scan(table, partitions) if partitions else empty(self.spark, table)

    def partitions(self, table: Table) -> set[Partition]:
        """Return the table's non-empty partitions."""
        manifest = self._contents(table)
        written_partitions = {
            _parse_partition_path(folder) for folder in manifest.folders
        }
        base_df = self._starting_rows(table)
        return (
            written_partitions
            if base_df is None
            else written_partitions | _collect_partitions(table, base_df)
        )

    def write_count(self, table: Table) -> int:
        """Return the number of distinct writes that the table's manifest references."""
        return len({folder.split("/")[0] for folder in self._contents(table).folders})

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's folders that were superseded or never committed."""
        root = f"{self.location}/{table.name}"
        active_folders = set(self._contents(table).folders)
        return [
            f"{root}/{name}"
            for name in self._folders_of(table, "write=*")
            if name not in active_folders
        ]

    @contextmanager
    def transaction(self) -> Iterator["Warehouse"]:
        """Commit all writes in the block atomically, or roll back on error. May be nested.

        Concurrent jobs must modify different tables; otherwise the later commit fails.
        """
        if self._changing:
            yield self
            return
        self._load()
        self._changing = True
        try:
            yield self
            self._commit()
        finally:
            self._changing = False
            self._load()

    def append(self, table: Table, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Append ``df`` to the table and return the written rows.

        Set ``gathered`` to skip the shuffle if ``df`` is already clustered by table partition.
        """
        folders = self._write(table, df, gathered)
        with self._lock:
            manifest = self._contents(table)
            self._tables[table.name] = replace(
                manifest, folders=manifest.folders + folders
            )
        return self._read_folders(table, folders)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        folders = self._write(table, df, alone=True)
        self._tables[table.name] = _TableManifest(folders, keeps_start=False)
        return self.read(table)

    def replace_where(
        self, table: Table, condition: Column, df: DataFrame
    ) -> DataFrame:
        """Replace the rows matching ``condition`` with ``df``, rewriting the whole table."""
        retained_rows = self.read(table).filter(~condition.eqNullSafe(True))
        return self.replace(
            table, retained_rows.unionByName(conform_to_schema(table, df))
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the written rows."""
        folders = self._write(table, df)
        self._swap(
            table, {_parse_partition_path(folder) for folder in folders}, folders
        )
        return self._read_folders(table, folders)

    def rewrite(
        self,
        table: Table,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Read, ``transform`` and overwrite only the partitions ``affected_rows`` belong to."""
        if partitions := _collect_partitions(table, affected_rows):
            self._swap(
                table,
                partitions,
                self._write(table, transform(self._scan(table, partitions))),
            )

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._require_transaction()
        self._tables[table.name] = _TableManifest(keeps_start=False)

    def _contents(self, table: Table) -> _TableManifest:
        return self._tables.get(table.name, _TableManifest())

    def _scan(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        folders, base_df = self._contents(table).folders, self._starting_rows(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_path(folder) in partitions
            ]
            base_df = (
                None
                if base_df is None
                else base_df.filter(_partition_filter(table, partitions))
            )
        dfs = [] if base_df is None else [base_df]
        if folders or not dfs:
            dfs.append(self._read_folders(table, folders))
        return reduce(DataFrame.unionByName, dfs)

    def _starting_rows(self, table: Table) -> DataFrame | None:
        manifest = self._contents(table)
        base_path = f"{table.name}.parquet"
        if not manifest.keeps_start:
            return None
        if self._folder.has(base_path):
            df = self.spark.read.schema(table.ddl).parquet(
                f"{self.location}/{base_path}"
            )
        elif self._source and self._source._holds(table):
            df = self._source.read(table)
        else:
            return None
        replaced = manifest.replaced_partitions
        return df.filter(~_partition_filter(table, replaced)) if replaced else df

    def _holds(self, table: Table) -> bool:
        has_local_data = self._contents(table).folders or self._folder.has(
            f"{table.name}.parquet"
        )
        return bool(has_local_data or self._source and self._source._holds(table))

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return empty(self.spark, table)
        root = f"{self.location}/{table.name}"
        if table.bucket_by:
            df = buckets.read(
                self.spark, table, root, {f: _parse_partition_path(f) for f in folders}
            )
        else:
            reader = self.spark.read.schema(table.ddl).option("basePath", root)
            df = reader.parquet(*(f"{root}/{folder}" for folder in folders))
        # Spark reads empty-string partition values back as null, so restore them.
        string_partition_columns = [
            name for name in table.partition_by if table.types.get(name) == "string"
        ]
        return df.selectExpr(
            *(
                (
                    f"nvl({name}, '') AS {name}"
                    if name in string_partition_columns
                    else name
                )
                for name in table.types
            )
        )

    def _write(
        self, table: Table, df: DataFrame, gathered: bool = False, alone: bool = False
    ) -> list[str]:
        self._require_transaction()
        root = f"{self.location}/{table.name}"
        folder = f"write=w{uuid4().hex}"
        derived_exprs = (f"{sql} AS {name}" for name, sql in table.derived.items())
        df = conform_to_schema(table, df).selectExpr("*", *derived_exprs)
        if table.bucket_by:
            num_buckets = buckets.get_bucket_count(
                self.spark, [] if alone else self._contents(table).folders
            )
            folder += f"-{num_buckets}"
            buckets.write(table, df, f"{root}/{folder}", num_buckets)
        elif table.partition_by:
            # Rebalance to write one file per small partition and split skewed ones across files.
            df = df if gathered else df.hint("rebalance", *table.partition_by)
            writer = df.write.options(**table.write_options)
            writer.partitionBy(*table.partition_by).parquet(f"{root}/{folder}")
        else:
            df.write.options(**table.write_options).parquet(f"{root}/{folder}")
        return self._folders_of(table, folder)

    def _folders_of(self, table: Table, write_glob: str) -> list[str]:
        paths = self._folder.matching(
            f"{table.name}/{write_glob}" + "/*=*" * len(table.partition_by)
        )
        return [path.removeprefix(f"{table.name}/") for path in paths]

    def _swap(
        self, table: Table, partitions: set[Partition], folders: list[str]
    ) -> None:
        with self._lock:
            manifest = self._contents(table)
            retained_folders = [
                folder
                for folder in manifest.folders
                if _parse_partition_path(folder) not in partitions
            ]
            replaced = sorted(
                partitions.union(map(tuple, manifest.replaced_partitions))
            )
            self._tables[table.name] = _TableManifest(
                retained_folders + folders, manifest.keeps_start, replaced
            )

    def _require_transaction(self) -> None:
        if not self._changing:
            raise RuntimeError("Tables change only inside Warehouse.transaction()")

    def _newest_commit(self) -> dict:
        """Read the latest commit. Versions are consecutive, so probe from the last known one."""
        while self._folder.has(_commit_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return {"version": 0, "source": None, "marks": {}, "tables": {}}
        return json.loads(self._folder.read_text(_commit_path(self._version)))

    def _load(self) -> None:
        if self._source:
            self._source._load()
        self._base = self._newest_commit()
        self._tables = {
            name: _TableManifest(**manifest)
            for name, manifest in self._base["tables"].items()
        }
        self.marks: dict[str, object] = dict(self._base["marks"])

    def _commit(self) -> None:
        """Apply this transaction's changes on top of the latest commit, raising on conflict."""
        commit = self._newest_commit()
        tables = {name: asdict(manifest) for name, manifest in self._tables.items()}
        for section, staged in (("tables", tables), ("marks", self.marks)):
            base = self._base[section]
            changed = {
                name: value for name, value in staged.items() if value != base.get(name)
            }
            if conflicts := [
                name for name in changed if commit[section].get(name) != base.get(name)
            ]:
                raise ConcurrentWriteError(
                    f"Another job has changed {', '.join(conflicts)}"
                )
            commit[section] |= changed
        commit["version"] += 1
        commit["source"] = self._source.location if self._source else commit["source"]
        path = _commit_path(commit["version"])
        if not self._folder.create_text(path, json.dumps(commit, indent=1)):
            raise ConcurrentWriteError(
                f"Another job has just committed to {self.location}"
            )


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the schema of ``table``."""
    columns = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the table's schema, filling missing optional columns with null.

    Required columns must be present and non-null.
    """
    input_columns = set(df.columns)
    if missing := table.required - input_columns:
        raise ValueError(f"Rows for {table.name} lack {', '.join(sorted(missing))}")

    def column_expr(name: str) -> str:
        if name in table.required:
            return (
                f"coalesce({name}, raise_error('A row for {table.name} lacks {name}'))"
            )
        return name if name in input_columns else "NULL"

    return df.selectExpr(
        *(f"CAST({column_expr(n)} AS {t}) AS {n}" for n, t in table.types.items())
    )


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _partition_columns(table: Table) -> list[Column]:
    return [F.expr(table.derived.get(name, name)) for name in table.partition_by]


def _partition_filter(table: Table, partitions: Collection[Partition]) -> Column:
    """Build a predicate for ``partitions`` that can be pushed down to the Parquet scan."""
    *parent_columns, leaf_column = _partition_columns(table)
    predicates = []
    for parent_values, group in groupby(
        sorted(partitions), key=lambda values: values[:-1]
    ):
        leaf_predicate = leaf_column.isin([values[-1] for values in group])
        predicates.append(
            reduce(
                operator.and_,
                map(operator.eq, parent_columns, parent_values),
                leaf_predicate,
            )
        )
    return reduce(operator.or_, predicates)


def _collect_partitions(table: Table, df: DataFrame) -> set[Partition]:
    """Collect the distinct partition values of ``df`` to the driver.

    Partitions are sports, dates, endpoints or buckets, so cardinality is low at any row count.
    """
    partition_rows = df.select(*_partition_columns(table)).distinct().collect()
    return {tuple(map(str, values)) for values in partition_rows}


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple("" if value == _HIVE_DEFAULT_PARTITION else value for value in values)
