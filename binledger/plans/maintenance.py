"""Maintenance jobs for long-lived stores: compaction and detection of expired data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from binledger.sources.store import Store
from binledger.sources.tables import save


def compact_store(spark: SparkSession, source: str) -> None:
    """Compact tables that appends have fragmented across many folders, without changing any rows.

    A stream adds folders with every micro-batch. Stop it before compacting and restart it afterwards.
    """
    with Store(spark, source).publish() as draft:
        fragmented_tables = [
            name for name, table in draft.tables.items() if table.is_scattered
        ]
        save(draft, {name: draft.read(name) for name in fragmented_tables})


def expired_folders(
    spark: SparkSession, source: str, keep_releases: int = 2
) -> DataFrame:
    """List each ``folder`` not referenced by the store's latest releases; nothing is deleted.

    Run this only when no job is writing to the store, or unpublished folders will be listed too.
    """
    store = Store(spark, source)
    latest_number = store.latest().number
    retained_releases = map(
        store.release,
        range(latest_number, max(latest_number - max(keep_releases, 1), 0), -1),
    )
    tables = (
        table for release in retained_releases for table in release.tables.values()
    )
    referenced_dirs = {
        path.partition("/table=")[0] for table in tables for path in table.folders
    }
    write_dirs = {
        f"{store.data}/{name}"
        for name in store.data.names()
        if name.startswith("write=")
    }
    return spark.createDataFrame(
        [(path,) for path in sorted(write_dirs - referenced_dirs)], "folder string"
    )
