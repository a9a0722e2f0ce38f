"""A dataset as a mapping from table name to DataFrame, independent of storage layout."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from binledger import schema
from binledger.schema import TABLES, Field, Table
from binledger.sources.files import SharedPath, generate_folder_name
from binledger.sources.store import (
    RELEASES_DIR,
    Division,
    Draft,
    Release,
    Store,
    StoredTable,
)

T = TypeVar("T")

BY_PICKUP_MONTH = Division("month", "trunc(dump_date, 'month')")

# Metadata keys tied to a dataset snapshot: the latest run id of each type of change applied to it,
# and the base offset for ids assigned to pickups from the feed.
CHANGES = "changes"
FEED_ID_BASE = "feed_id_base"
_STATE_METADATA_KEYS = (CHANGES, FEED_ID_BASE)


class StaleSource(ValueError):
    """Raised when publishing would overwrite changes in the store that the source is missing."""


class TableDelta(NamedTuple):
    """A row-level change to a stored table: insert ``added`` and delete ``replaced``."""

    name: str
    added: DataFrame
    replaced: DataFrame | None = None

    def write(self, draft: Draft) -> None:
        if self.replaced is None:
            draft.append(self.name, self.added)
        else:
            draft.upsert(
                self.name, self.added, TABLES[self.name].key, removed=self.replaced
            )


class Tables(Mapping[str, DataFrame]):
    """An immutable snapshot of the dataset.

    Iteration and ``in`` exclude derived tables. Indexing also derives the tables of the other
    layout, so ``tables["lease_contract"]`` and ``tables["company_links"]`` always work.
    """

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame] | None = None,
        stored: Mapping[str, StoredTable] | None = None,
        notes: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.unsaved = dict(frames or {})
        self.stored = dict(stored or {})
        self.notes = {
            key: value
            for key, value in (notes or {}).items()
            if key in _STATE_METADATA_KEYS
        }
        self.amendments: list[TableDelta] = []
        self._scans: dict[str, DataFrame] = {}
        self._highest_ids: dict[str, int] = {}

    def __iter__(self) -> Iterator[str]:
        return iter({**self.stored, **self.unsaved})

    def __len__(self) -> int:
        return len({*self.stored, *self.unsaved})

    def __contains__(self, name: object) -> bool:
        return name in self.unsaved or name in self.stored

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.unsaved:
            return self.unsaved[name]
        if name not in self.stored:
            return self._derive(name)
        partition_spec = self.stored[name].division
        df = self._scan(name)
        return (
            df.drop(partition_spec.column)
            if partition_spec and partition_spec.derived_as
            else df
        )

    def replace(self, frames: Mapping[str, DataFrame]) -> Tables:
        """Return a new snapshot with the given tables replaced."""
        snapshot = Tables(
            self.spark, {**self.unsaved, **frames}, self.stored, self.notes
        )
        snapshot.amendments = [
            delta for delta in self.amendments if delta.name not in frames
        ]
        return snapshot

    def amend(self, change: TableDelta) -> Tables:
        """Return a new snapshot with a delta applied. Saving it writes only affected partitions."""
        name, added, replaced = change
        df = self[name]
        unchanged_df = (
            df if replaced is None else df.join(replaced, TABLES[name].key, "left_anti")
        )
        snapshot = self.replace({name: unchanged_df.unionByName(added)})
        if name not in self.unsaved or any(
            delta.name == name for delta in self.amendments
        ):
            snapshot.amendments = [*self.amendments, change]
        if name == "coming_out" and replaced is None:
            # The new ids may collide with the next ids that the feed would assign.
            snapshot.notes.pop(FEED_ID_BASE, None)
        return snapshot

    def unnested(self) -> Tables:
        """Return the dataset with leaders and leases normalized into separate tables."""
        if self.definition("companies") is not schema.NESTED_COMPANIES:
            return self
        names = ["companies", *schema.NESTED_COLUMN_NAMES]
        return self.replace(
            {name: self[name].select(TABLES[name].columns) for name in names}
        )

    @property
    def pickups(self) -> DataFrame:
        """The pickup log with a ``month`` column, for partition pruning if partitioned by month."""
        stored = None if "coming_out" in self.unsaved else self.stored.get("coming_out")
        if stored and stored.division == BY_PICKUP_MONTH:
            return self._scan("coming_out")
        return BY_PICKUP_MONTH.add_to(self["coming_out"])

    @property
    def nested_companies(self) -> DataFrame:
        """``companies`` with ``leader`` and ``lease`` structs, null where a company has none."""
        companies = self["companies"]
        for name, struct_name in schema.NESTED_COLUMN_NAMES.items():
            if name in self:
                struct_col = struct(*TABLES[name].columns[1:]).alias(struct_name)
                nested_df = self[name].select("company_id", struct_col)
                companies = companies.join(nested_df, "company_id", "left")
        return companies

    def definition(self, name: str) -> Table:
        """Return a table's declared schema in this dataset's layout."""
        is_nested = (
            name == "companies" and name in self and "leader" in self[name].columns
        )
        return schema.NESTED_COMPANIES if is_nested else TABLES[name]

    def held_definition(self, name: str) -> Table:
        """Like :meth:`definition`, but reject derived tables, which cannot be modified."""
        if name not in self:
            raise KeyError(f"{name} is not a table of its own in this dataset's layout")
        return self.definition(name)

    def highest_id(self, name: str, subset_df: DataFrame | None = None) -> int:
        """Return a table's maximum serial id, or 0 if it is empty. Cached per snapshot.

        ``subset_df``, a subset of the table, gives a lower bound that lets the Parquet reader skip
        files of older rows.
        """
        if name not in self._highest_ids:
            df = self[name]
            id_col = col(TABLES[name].serial)
            lower_bound = (
                None if subset_df is None else subset_df.agg(F.max(id_col)).first()[0]
            )
            if lower_bound is not None:
                df = df.filter(id_col >= lower_bound)
            self._highest_ids[name] = df.agg(F.max(id_col)).first()[0] or 0
        return self._highest_ids[name]

    @property
    def feed_id_base(self) -> int:
        """The maximum id in the pickup log when the feed was first merged into it."""
        saved_base = self.notes.get(FEED_ID_BASE)
        return self.highest_id("coming_out") if saved_base is None else saved_base

    def children(self, parent: str) -> list[tuple[str, Field]]:
        """Return (table name, field) for each foreign key to ``parent`` in non-derived tables."""
        return [
            (name, field)
            for name, table in TABLES.items()
            for field in table.foreign_keys
            if name in self and field.parent == parent
        ]

    def _scan(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = self.stored[name].read(self.spark)
        return self._scans[name]

    def _derive(self, name: str) -> DataFrame:
        if (
            name in schema.NESTED_COLUMN_NAMES
            and self.definition("companies") is schema.NESTED_COMPANIES
        ):
            struct_name = schema.NESTED_COLUMN_NAMES[name]
            non_null_df = self["companies"].filter(col(struct_name).isNotNull())
            return non_null_df.select("company_id", f"{struct_name}.*")
        if name in schema.LINK_TYPES and "company_links" in self:
            links = self["company_links"].filter(
                col("link_type") == schema.LINK_TYPES[name]
            )
            return links.select(TABLES[name].columns)
        if name == "company_links":
            link_dfs = [
                self[table].withColumn("link_type", lit(link_type))
                for table, link_type in schema.LINK_TYPES.items()
            ]
            return union_all(link_dfs).select(TABLES[name].columns)
        raise KeyError(f"the dataset has no table {name}")


Source = str | os.PathLike | Tables


def read_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a store's latest release, or a folder of ``<table>.parquet`` files or folders.

    Tables are read lazily with their declared schemas. A ``Tables`` instance is returned unchanged,
    so every report and job can accept either a path or tables built by the caller.
    """
    if isinstance(source, Tables):
        return source
    folder = SharedPath(spark, source)
    entries = folder.names()
    if RELEASES_DIR in entries:
        return get_release_tables(Store(spark, str(folder)).latest())
    schemas = dict(TABLES)
    if f"{schema.LEADERS.name}.parquet" not in entries:
        schemas["companies"] = schema.NESTED_COMPANIES
    stored = {
        name: StoredTable(table.ddl, [f"{folder}/{name}.parquet"])
        for name, table in schemas.items()
        if f"{name}.parquet" in entries
    }
    if not stored:
        raise FileNotFoundError(f"{folder} holds neither a release nor any known table")
    return Tables(spark, stored=stored)


@contextmanager
def next_state(
    tables: Tables,
    out_dir: str | None,
    change: str | None = None,
    rebuild: bool = False,
) -> Iterator[Draft]:
    """Yield a draft initialized from ``tables``, so the published release is a complete dataset.

    Outputs of earlier jobs in ``out_dir``, such as statements, are preserved. ``change`` names the
    job's modification to the dataset itself, if any. A job may overwrite its own change, but
    overwriting any other raises :class:`StaleSource` unless ``rebuild`` is set.
    """
    with Store(tables.spark, out_dir).publish() as draft:
        applied = tables.notes.get(CHANGES, {})
        missing = {
            name
            for name, run_id in draft.notes.get(CHANGES, {}).items()
            if applied.get(name) != run_id
        }
        if missing - {change} and not rebuild:
            raise StaleSource(
                f"this would undo {sorted(missing)}; take {out_dir} as the source"
            )
        outputs = {
            name: table
            for name, table in draft.tables.items()
            if name not in schema.STATE_TABLES
        }
        draft.tables = {**tables.stored, **outputs}
        job_metadata = {
            key: value
            for key, value in draft.notes.items()
            if key not in _STATE_METADATA_KEYS
        }
        changes = applied | {change: generate_folder_name()} if change else applied
        draft.notes = {**job_metadata, **tables.notes, CHANGES: changes}
        names_with_deltas = {delta.name for delta in tables.amendments}
        save(
            draft,
            {
                name: df
                for name, df in tables.unsaved.items()
                if name not in names_with_deltas
            },
        )
        for delta in tables.amendments:
            delta.write(draft)
        yield draft


def write_tables(tables: Tables, out_dir: str | None, rebuild: bool = False) -> Tables:
    """Publish ``tables`` as one release, writing only what changed, and return the stored tables.

    Pass ``rebuild`` to overwrite a dataset that jobs have changed since ``tables`` were read.
    """
    with next_state(tables, out_dir, "write tables", rebuild) as draft:
        return get_release_tables(draft)


def get_release_tables(release: Release) -> Tables:
    """Return the tables of a release, or the current tables of a draft."""
    return Tables(release.store.spark, stored=release.tables, notes=release.notes)


def save(draft: Draft, frames: Mapping[str, DataFrame]) -> None:
    """Overwrite multiple tables in a draft concurrently."""
    run_concurrently(partial(draft.replace, name, df) for name, df in frames.items())


def run_concurrently(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    # Each action gets its own copy of the caller's job group and staging context.
    thread_targets = [
        inheritable_thread_target(SparkSession.active())(action) for action in actions
    ]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def row_counts(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each named table, including empty ones."""
    count = F.count("*").alias("row_count")
    return union_all(
        tables[name].agg(lit(name).alias("table_name"), count) for name in names
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)
