"""Atomic commits across multiple Parquet tables.

Spark writes each table to a new folder that is not yet visible to readers. A *release* is a small
JSON manifest that lists the folders of every table, and readers use the latest manifest::

    <root>/data/write=<id>/table=<name>/[<partition_column>=<value>/]part-*.parquet
    <root>/_releases/00000007.json

Files are never overwritten or deleted. If a job fails, the previous release remains current, and
unchanged tables and partitions are referenced by the new manifest rather than copied. A store
supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit, spark_partition_id

from binledger.sources.files import SharedPath, generate_folder_name
from binledger.sources.scratch import scratch_folder
from binledger.sources.sieve import bloom_anti_join
from binledger.sources.sizes import is_small

RELEASES_DIR = "_releases"

_WRITERS_PER_PARTITION = 8

# The placeholder Spark uses in folder names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Division(NamedTuple):
    """The date or integer column by which a table is partitioned.

    ``derived_as`` is the SQL expression that computes the column when the input does not have it.
    """

    column: str
    derived_as: str | None = None

    def add_to(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.column, expr(self.derived_as)) if self.derived_as else df
        )

    def folder_name(self, value: object) -> str:
        return f"{self.column}={_NULL_PARTITION if value is None else value}"


BY_MONTH = Division("month")


class StoredTable(NamedTuple):
    """A stored table's schema, data folders and partition spec."""

    ddl: str
    folders: Sequence[str]
    division: Division | None = None

    @property
    def is_scattered(self) -> bool:
        """Whether the table, or any one of its partitions, is fragmented across several folders."""
        return len(set(map(_basename, self.folders))) < len(self.folders)

    def divisions(self) -> dict[str | None, list[str]]:
        """Return the folders of each partition, keyed by partition value as a string."""
        folders_by_value = defaultdict(list)
        for folder in self.folders:
            value = _basename(folder).partition("=")[2]
            folders_by_value[None if value == _NULL_PARTITION else value].append(folder)
        return folders_by_value

    def within(self, values: Collection[object]) -> StoredTable:
        """Return the table pruned to the partitions in ``values``."""
        partition_names = {self.division.folder_name(value) for value in values}
        return self._replace(
            folders=[
                path for path in self.folders if _basename(path) in partition_names
            ]
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.folders and self.division is None:
            return spark.read.schema(self.ddl).parquet(*self.folders)
        empty_df = spark.range(0).select(
            inline(lit(None).cast(f"array<struct<{self.ddl}>>"))
        )
        if not self.folders:
            return empty_df.limit(0)
        folders_by_base_path = defaultdict(list)
        for folder in self.folders:
            folders_by_base_path[folder.rpartition("/write=")[0]].append(folder)
        scans = (
            spark.read.schema(self.ddl).option("basePath", base_path).parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        )
        return reduce(
            DataFrame.unionByName, (scan.select(empty_df.columns) for scan in scans)
        )


class Release:
    """A snapshot of a store: its tables, and ``notes`` metadata that jobs use to track progress."""

    def __init__(
        self, store: Store, number: int, tables: Mapping[str, StoredTable], notes: dict
    ):
        self.store = store
        self.number = number
        self.tables = dict(tables)
        self.notes = dict(notes)

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.store.spark)


class Draft(Release):
    """An uncommitted release. Writes run eagerly but are invisible to readers until published.

    If ``division`` is omitted, a table keeps its existing partitioning. With ``gather=False``,
    large inputs are not shuffled by partition, at the cost of one file per partition per task.
    """

    def replace(
        self,
        name: str,
        df: DataFrame,
        division: Division | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        self.tables[name] = self._write(name, df, division, gather=gather)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, division: Division | None = None
    ) -> DataFrame:
        """Append ``df`` to the table and return only the newly stored rows.

        Only the new rows are written, unless the table is still located outside this store.
        """
        written = self._write(name, df, division)
        self.tables[name] = written._replace(
            folders=[*self._own_folders(name), *written.folders]
        )
        return written.read(self.store.spark)

    def replace_divisions(
        self,
        name: str,
        df: DataFrame,
        division: Division,
        values: Collection[object],
        retained_df: DataFrame | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the partitions in ``values`` with ``df`` and return their stored rows.

        ``retained_df`` holds rows to keep, which come from those partitions and need no shuffle.
        """
        if name in self.tables and self.tables[name].division != division:
            raise ValueError(f"{name} is not stored by {division.column}")
        target_partitions = {division.folder_name(value) for value in values}
        written = self._write(name, df, division, retained_df, gather)
        if (
            unexpected_partitions := {_basename(folder) for folder in written.folders}
            - target_partitions
        ):
            raise ValueError(
                f"rows for {name} fall outside the replaced divisions: {unexpected_partitions}"
            )
        retained_folders = [
            folder
            for folder in self._own_folders(name)
            if _basename(folder) not in target_partitions
        ]
        self.tables[name] = written._replace(
            folders=[*retained_folders, *written.folders]
        )
        return written.read(self.store.spark)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: list[str],
        division: Division | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` on ``key_cols`` and delete the rows in ``removed``.

        Only the affected partitions are read and rewritten, so a row that moves to another
        partition must appear in ``removed`` with its old values. Both DataFrames are read more
        than once; stage them if they are expensive to compute.
        """
        if name not in self.tables:
            self.replace(name, df, division)
            return
        changes_df = (
            df if removed is None else df.unionByName(removed, allowMissingColumns=True)
        )
        division = self.tables[name].division
        if division is None:
            self.replace(
                name,
                df.unionByName(bloom_anti_join(self.read(name), changes_df, key_cols)),
            )
            return
        affected_partitions = distinct_values(
            division.add_to(changes_df), division.column
        )
        retained_df = bloom_anti_join(
            self.read_divisions(name, affected_partitions), changes_df, key_cols
        )
        self.replace_divisions(name, df, division, affected_partitions, retained_df)

    def read_divisions(self, name: str, values: Collection[object]) -> DataFrame:
        """Read only the table's partitions listed in ``values``."""
        return self.tables[name].within(values).read(self.store.spark)

    def split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        division: Division | None = None,
    ) -> None:
        """Overwrite several tables in one pass, routing each row by ``target_table``.

        ``columns_by_table`` maps each table name to its output columns.
        """
        write_path = self.store.data / f"write={generate_folder_name()}"
        df, partition_cols = _prepare_for_write(
            df.withColumn("table", target_table), division
        )
        df.write.partitionBy("table", *partition_cols).parquet(str(write_path))
        for name, columns in columns_by_table.items():
            ddl = _ddl(df.select(*columns, *partition_cols))
            self.tables[name] = _discover_table(
                write_path / f"table={name}", ddl, division
            )

    def take(self, name: str) -> DataFrame:
        """Remove a table from the draft and return its rows."""
        return self.tables.pop(name).read(self.store.spark)

    def _write(
        self,
        name: str,
        df: DataFrame,
        division: Division | None,
        retained_df: DataFrame | None = None,
        gather: bool = True,
    ) -> StoredTable:
        if division is None and name in self.tables:
            division = self.tables[name].division
        folder = self.store.data / f"write={generate_folder_name()}/table={name}"
        df, partition_cols = _prepare_for_write(df, division, gather)
        df = df if retained_df is None else df.unionByName(retained_df)
        df.write.partitionBy(*partition_cols).parquet(str(folder))
        return _discover_table(folder, _ddl(df), division)

    def _own_folders(self, name: str) -> Sequence[str]:
        """Return the table's folders, first copying it into this store if it is external."""
        if name not in self.tables:
            return []
        if not all(
            path.startswith(f"{self.store.root}/") for path in self.tables[name].folders
        ):
            self.replace(name, self.read(name))
        return self.tables[name].folders


class Store:
    """A folder of releases. Without ``root``, a fresh one under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root or scratch_folder(spark))
        self.data = self.root / "data"

    def latest(self) -> Release:
        """Return the latest release, or an empty one numbered 0 if nothing has been published."""
        manifest_path = (self.root / RELEASES_DIR).last_match("*.json")
        return (
            Release(self, 0, {}, {})
            if manifest_path is None
            else self._read(manifest_path)
        )

    def release(self, number: int) -> Release:
        return self._read(self._listing(number))

    def _listing(self, number: int) -> SharedPath:
        return self.root / f"{RELEASES_DIR}/{number:08d}.json"

    def _read(self, path: SharedPath) -> Release:
        manifest = json.loads(path.read_text())
        tables = {
            name: self._from_entry(entry) for name, entry in manifest["tables"].items()
        }
        return Release(self, manifest["number"], tables, manifest["notes"])

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next release and publish it if the block exits without an error."""
        latest = self.latest()
        draft = Draft(self, latest.number + 1, latest.tables, latest.notes)
        yield draft
        entries = {name: self._to_entry(table) for name, table in draft.tables.items()}
        manifest = {"number": draft.number, "notes": draft.notes, "tables": entries}
        self._listing(draft.number).create_text(json.dumps(manifest, indent=1))

    def _to_entry(self, table: StoredTable) -> dict:
        """Build a manifest entry. Paths inside the store are relative, so the store is portable."""
        return {
            "schema": table.ddl,
            "folders": [
                folder.removeprefix(f"{self.root}/") for folder in table.folders
            ],
            "division": table.division and table.division._asdict(),
        }

    def _from_entry(self, entry: dict) -> StoredTable:
        folders = [
            path if ":/" in path else f"{self.root}/{path}" for path in entry["folders"]
        ]
        partition_spec = entry["division"] and Division(**entry["division"])
        return StoredTable(entry["schema"], folders, partition_spec)


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column.

    There is one value per partition, typically a calendar period, so the result is small.
    """
    return [row[0] for row in df.select(column).distinct().collect()]


def _prepare_for_write(
    df: DataFrame, division: Division | None, gather: bool = True
) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame to write and its partition columns.

    Each partition is salted into a few buckets, which avoids both a small file from every task and
    a single-writer bottleneck. The rebalance hint then splits any bucket that is still too large.
    """
    if division is None:
        return df, []
    if not (gather or is_small(df)):
        return division.add_to(df), [division.column]
    num_buckets = 1 if is_small(df) else _WRITERS_PER_PARTITION
    salted_df = division.add_to(df).withColumn(
        "_slice", spark_partition_id() % num_buckets
    )
    return salted_df.hint("rebalance", division.column, "_slice").drop("_slice"), [
        division.column
    ]


def _discover_table(
    folder: SharedPath, ddl: str, division: Division | None
) -> StoredTable:
    names = folder.names()
    if division is None:
        return StoredTable(ddl, [str(folder)] if names else [])
    partition_folders = [
        f"{folder}/{name}" for name in names if name.startswith(f"{division.column}=")
    ]
    return StoredTable(ddl, partition_folders, division)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
