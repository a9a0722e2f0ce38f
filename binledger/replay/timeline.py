"""Global ordering of messages across all feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from binledger.sources.feeds import get_pending_messages
from binledger.sources.tables import Tables

# Ties on ``sent_at`` are broken by this feed order, then by ``seq``.
FEED_ORDER = ("master_changes", "company_requests", "pickup_feed")


def with_turns(tables: Tables, feed: str) -> DataFrame:
    """Return the feed's pending messages with ``turn``, their global sort key.

    A null ``turn`` denotes the stored state before the replay.
    """
    turn = struct("sent_at", lit(FEED_ORDER.index(feed)).alias("feed"), "seq")
    return get_pending_messages(tables, feed).withColumn("turn", turn)


def in_turn_order(messages: DataFrame) -> DataFrame:
    """Replace ``seq`` with ``turn`` for operators that order by ``seq`` (any sortable type works)."""
    return messages.withColumn("seq", col("turn"))


def is_change(target: str, *ops: str) -> Column:
    """Return a ``master_changes`` predicate matching any of ``ops`` on the ``target`` table."""
    return (col("target") == target) & col("op").isin(*ops)
