"""Run the replay as a single resumable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from binledger.plans.build import load_dataset
from binledger.replay.pickups import replay_pickups
from binledger.replay.registers import replay_registers
from binledger.schema import JOURNALS, REJECTED_TABLES
from binledger.sources.scratch import temporary_staging
from binledger.sources.store import Draft, Release, Store
from binledger.sources.tables import (
    CHANGES,
    Source,
    Tables,
    next_state,
    read_tables,
    save,
    get_release_tables,
    union_all,
)

# Target table for each feed that has no ``target`` column.
_TARGETS = {"pickup_feed": "coming_out", "company_requests": "companies"}


def replay_all_writes(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply all pending messages from the three feeds in time order and return outcome counts.

    A raw export is first loaded using the rules of ``build_site_dataset``. Each message uses the
    ids, prices and sizes in effect when it was sent, and each batch of new pickups is atomic.
    Senders cannot know generated ids, so messages never match rows with a generated id.

    Only the final state is published. Completed phases are checkpointed alongside it, so an
    interrupted run resumes after the last completed phase.
    """
    store = Store(spark, out_dir)
    checkpoint_store = Store(
        spark, str(store.root / f"replay-{store.latest().number + 1}")
    )
    final_tables = get_release_tables(
        _run_phases(read_tables(spark, source), checkpoint_store)
    )
    with next_state(final_tables, str(store.root), "replay feeds") as draft:
        published = get_release_tables(draft)
    outcome = coalesce("reason", lit("applied")).alias("outcome")
    messages = union_all(
        published[journal.name].select(
            lit(feed).alias("feed"),
            (lit(_TARGETS[feed]) if feed in _TARGETS else col("target")).alias(
                "target"
            ),
            (col("op") if "op" in journal.columns else lit("insert")).alias("op"),
            outcome,
        )
        for feed, journal in JOURNALS.items()
    )
    return messages.groupBy(messages.columns).agg(count("*").alias("messages"))


def _run_phases(source: Tables, checkpoint_store: Store) -> Release:
    source_folders = {
        name: list(table.folders) for name, table in source.stored.items()
    }
    if (
        source.unsaved
        or checkpoint_store.latest().notes.get("origin") != source_folders
    ):
        with checkpoint_store.publish() as draft:
            draft.tables, draft.notes = dict(source.stored), {
                "origin": source_folders,
                "phases_done": 0,
            }
            draft.notes[CHANGES] = source.notes.get(CHANGES, {})
            save(draft, source.unsaved)
    phases = (_load_if_raw, replay_registers, replay_pickups)
    for phase in phases[checkpoint_store.latest().notes["phases_done"] :]:
        with temporary_staging(source.spark), checkpoint_store.publish() as draft:
            phase(draft, get_release_tables(draft))
            draft.notes["phases_done"] += 1
    return checkpoint_store.latest()


def _load_if_raw(draft: Draft, tables: Tables) -> None:
    if not all(name in tables for name in REJECTED_TABLES.values()):
        load_dataset(draft, tables)
