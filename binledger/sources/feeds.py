"""The three change feeds, and the journals that make processing them idempotent.

A job writes every processed message to the feed's journal, in the same release as the changed
tables and with a ``reason`` if it was rejected. A job that reads that release as its source
processes only the messages that are not yet in the journal.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from binledger.schema import JOURNALS, TABLES
from binledger.sources.store import Division, Draft
from binledger.sources.tables import Tables


def get_pending_messages(
    tables: Tables, feed: str, condition: Column | None = None
) -> DataFrame:
    """Return the feed's deduplicated, unprocessed messages that match ``condition``."""
    return filter_unprocessed(
        feed,
        tables[feed] if condition is None else tables[feed].filter(condition),
        tables,
    )


def filter_unprocessed(
    feed: str, messages_df: DataFrame, *snapshots: Tables
) -> DataFrame:
    """Deduplicate messages and drop those in the feed's journal in any of ``snapshots``."""
    pending_df = messages_df.distinct()
    journal_name = JOURNALS[feed].name
    for snapshot in snapshots:
        if journal_name in snapshot:
            # This filter is pushed down to the Parquet reader, which skips older journal files.
            recent_df = snapshot[journal_name].filter(
                col("seq") >= messages_df.agg(F.min("seq")).scalar()
            )
            pending_df = pending_df.join(recent_df.select("seq"), "seq", "left_anti")
    return pending_df


def get_processed_messages(
    tables: Tables, feed: str, condition: Column
) -> DataFrame | None:
    """Return matching journal entries with their ``reason``, or ``None`` if there is no journal."""
    journal_name = JOURNALS[feed].name
    return tables[journal_name].filter(condition) if journal_name in tables else None


def is_change(op: str, *table_names: str) -> Column:
    return (col("op") == op) & col("target").isin(*table_names)


def get_pending_master_changes(tables: Tables, op: str, *table_names: str) -> DataFrame:
    """Return the pending ``master_changes`` messages for the given operation and tables."""
    return get_pending_messages(tables, "master_changes", is_change(op, *table_names))


def target_row_id(table_names: Iterable[str], prefix: str = "") -> Column:
    """Select the id column that corresponds to a ``master_changes`` message's ``target`` table."""
    id_exprs = [
        when(col("target") == name, col(prefix + TABLES[name].serial))
        for name in table_names
    ]
    return coalesce(*id_exprs)


def record(
    draft: Draft, feed: str, judged: DataFrame, division: Division | None = None
) -> DataFrame:
    """Append messages with their ``reason`` to the journal, and return them as stored."""
    journal = JOURNALS[feed]
    stored_df = draft.append(journal.name, judged.select(journal.columns), division)
    return stored_df.select(journal.columns)


def get_rejected_messages(tables: Tables, feed: str) -> DataFrame:
    """Return the feed's rejected or skipped messages with their ``reason``."""
    return tables[JOURNALS[feed].name].filter(isnotnull("reason"))
