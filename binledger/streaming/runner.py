"""Process a table as a stream, publishing one store release per micro-batch.

Messages may arrive arbitrarily late and none may be dropped, so a watermark could never evict
operator state. Instead, the jobs keep their state in tables on shared storage, and a micro-batch
rewrites only the partitions it affects.

Each release records the id of the micro-batch that produced it. If Spark replays that micro-batch
after a restart, it is skipped, so every row is applied exactly once. The source's other tables are
assumed to be static for as long as the store is in use.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.sources.files import SharedPath
from binledger.sources.scratch import stage, temporary_staging
from binledger.sources.store import (
    RELEASES_DIR,
    Division,
    Draft,
    Store,
    distinct_values,
)
from binledger.sources.tables import Tables, get_release_tables


class Pace(NamedTuple):
    """Trigger settings. Without ``every``, the stream stops after reading all available files.

    Attributes:
        files_per_batch: the maximum number of files per micro-batch.
        every: a trigger interval such as ``"5 minutes"``, to poll for new files indefinitely.
    """

    files_per_batch: int = 1000
    every: str | None = None


CATCH_UP = Pace()


def stream_table(
    job_name: str,
    tables: Tables,
    name: str,
    out_dir: str | None,
    apply_batch: Callable[[Draft, DataFrame], None],
    pace: Pace,
) -> Tables:
    """Pass each micro-batch of table ``name`` to ``apply_batch``, and return the stored tables."""
    return _run(job_name, _read_stream(tables, name, pace), out_dir, apply_batch, pace)


def stream_releases(
    job_name: str,
    source: Store,
    out_dir: str | None,
    apply_snapshot: Callable[[Draft, Tables], None],
    pace: Pace,
) -> Tables:
    """Pass a store's latest snapshot to ``apply_snapshot`` whenever new releases are published."""
    manifests = source.spark.readStream.text(
        str(source.root / RELEASES_DIR), wholetext=True
    )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        apply_snapshot(draft, get_release_tables(source.latest()))

    return _run(job_name, manifests, out_dir, apply_batch, pace)


def read_matching_partitions(
    draft: Draft, df: DataFrame, division: Division, *names: str
) -> Tables:
    """Return the named tables pruned to the partitions in ``df``. No other files are opened."""
    existing_names = [name for name in names if name in draft.tables]
    partitions = (
        distinct_values(division.add_to(df), division.column) if existing_names else []
    )
    return Tables(
        draft.store.spark,
        stored={n: draft.tables[n].within(partitions) for n in existing_names},
    )


def _run(
    job_name: str,
    stream: DataFrame,
    out_dir: str | None,
    apply_batch: Callable[[Draft, DataFrame], None],
    pace: Pace,
) -> Tables:
    spark = stream.sparkSession
    store = Store(spark, out_dir)
    checkpoint = store.root / f"{job_name}-checkpoint"
    if store.latest().number and not checkpoint.is_folder():
        raise ValueError(
            f"{store.root} belongs to another job, or has lost {checkpoint}"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.latest().notes.get("micro_batch", -1):
            with temporary_staging(spark), store.publish() as draft:
                draft.notes["micro_batch"] = batch_id
                apply_batch(draft, batch)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.latest().number:
        with store.publish() as draft:
            apply_batch(draft, spark.createDataFrame([], stream.schema))
    return get_release_tables(store.latest())


def add_to_totals(
    draft: Draft, name: str, additions: DataFrame, key: list[str], division: Division
) -> None:
    """Add counts and sums to the stored totals by ``key``, rewriting only affected partitions."""
    if name not in draft.tables:
        draft.replace(name, additions, division)
        return
    sum_exprs = [
        F.sum(c).cast(dtype).alias(c) for c, dtype in additions.dtypes if c not in key
    ]
    additions = stage(division.add_to(additions))
    partitions = distinct_values(additions, division.column)
    totals = (
        draft.read_divisions(name, partitions)
        .unionByName(additions)
        .groupBy(key)
        .agg(*sum_exprs)
    )
    draft.replace_divisions(name, totals, division, partitions)


def _read_stream(tables: Tables, name: str, pace: Pace) -> DataFrame:
    table = None if name in tables.unsaved else tables.stored.get(name)
    if table is None or table.division or len(table.folders) != 1:
        raise ValueError(
            f"{name} must be one file or one folder that new files arrive in"
        )
    (path,) = table.folders
    if not SharedPath(tables.spark, path).is_folder():
        # The file source accepts a folder or a glob pattern, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = tables.spark.readStream.schema(table.ddl)
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(path)
