"""Jobs that write the pickup log."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from binledger.functions.dates import in_month
from binledger.functions.money import total
from binledger.operators.pickup_feed import (
    is_op,
    validate_messages,
    extract_new_pickups,
    pickup_changes,
    reject_failed_batches,
    reject_unmatched,
    side,
    with_applied_edits,
    with_pickup_ids,
)
from binledger.operators.pricing import price_pickups, get_tariffs
from binledger.operators.screening import accepted
from binledger.operators.skew import skew_join
from binledger.schema import BILLING_DAY, JOURNALS, PICKUPS
from binledger.sources.feeds import get_processed_messages, get_pending_messages, record
from binledger.sources.scratch import stage, stage_if_large
from binledger.sources.sieve import bloom_join
from binledger.sources.store import Draft, Store
from binledger.sources.tables import (
    BY_PICKUP_MONTH,
    FEED_ID_BASE,
    TableDelta,
    Source,
    Tables,
    next_state,
    read_tables,
    run_concurrently,
    get_release_tables,
    union_all,
)


def ingest_pickup_batches(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Append new pickups with defaults, ids and prices, rejecting any batch with an invalid row.

    Returns every insert with its ``status``: ``inserted``, ``invalid``, or ``rolled_back`` if
    another insert in its batch is invalid. A batch may span several runs. If the invalid row
    arrives in a later run, the batch's previously inserted pickups are deleted and also returned.
    """
    tables = read_tables(spark, source)
    inserts = stage(
        validate_messages(
            tables, get_pending_messages(tables, "pickup_feed", is_op("insert"))
        )
    )
    validated = reject_failed_batches(_with_same_batch_inserts(tables, inserts))
    with next_state(tables, out_dir, "insert pickups") as draft:
        draft.notes[FEED_ID_BASE] = tables.feed_id_base
        rolled_back_dfs = []
        if "was_stored" in validated.columns:
            to_roll_back = validated.filter(col("was_stored") & isnotnull("reason"))
            rolled_back_dfs.append(_roll_back_inserts(draft, tables, to_roll_back))
            validated = validated.filter(isnull("was_stored"))
        journal = record(draft, "pickup_feed", validated)
        pickups = with_pickup_ids(
            tables, price_pickups(tables, extract_new_pickups(accepted(journal)))
        )
        draft.append("coming_out", pickups.select(PICKUPS.columns))
    rejected = union_all([journal.filter(isnotnull("reason")), *rolled_back_dfs])
    status = when(col("reason") == "rolled_back", "rolled_back").otherwise("invalid")
    return union_all(
        [
            pickups.select(
                "seq", "batch_id", lit("inserted").alias("status"), *PICKUPS.columns
            ),
            rejected.select("seq", "batch_id", status.alias("status")),
        ]
    )


def _with_same_batch_inserts(tables: Tables, validated: DataFrame) -> DataFrame:
    """Add previously processed inserts from the same batches, with a ``was_stored`` flag."""
    if (
        processed := get_processed_messages(tables, "pickup_feed", is_op("insert"))
    ) is None:
        return validated
    same_batch = stage(
        skew_join(
            processed, validated.select("batch_id").distinct(), "batch_id", "left_semi"
        )
    )
    return union_all([validated, same_batch.withColumn("was_stored", isnull("reason"))])


def _roll_back_inserts(
    draft: Draft, tables: Tables, rolled_back: DataFrame
) -> DataFrame:
    """Delete the pickups created by these inserts and update their journal entries."""
    journal = JOURNALS["pickup_feed"]
    messages = stage(rolled_back.select(journal.columns))
    if not messages.isEmpty():
        ids = with_pickup_ids(tables, messages).select(PICKUPS.key)
        stored = stage(bloom_join(tables["coming_out"], ids, PICKUPS.key))
        draft.upsert("coming_out", stored.limit(0), PICKUPS.key, removed=stored)
        draft.upsert(journal.name, messages, ["seq"])
    return messages


def apply_messages(draft: Draft, tables: Tables, messages: DataFrame) -> DataFrame:
    """Apply ``messages`` to the pickup log, record them in the journal, and return the changes.

    A late-arriving message never overrides one with a higher ``seq``. If the log is partitioned by
    month, only partitions with changed pickups are rewritten.
    """
    validated = stage(validate_messages(tables, stage_if_large(messages)))
    changes = stage(
        pickup_changes(tables, with_applied_edits(tables, accepted(validated)))
    )
    draft.notes[FEED_ID_BASE] = tables.feed_id_base
    changed_rows = changes.filter(~col("before").eqNullSafe(col("after")))
    delta = TableDelta(
        "coming_out", side(changed_rows, "after"), side(changed_rows, "before")
    )
    run_concurrently(
        [
            partial(delta.write, draft),
            partial(record, draft, "pickup_feed", reject_unmatched(validated, changes)),
        ]
    )
    return changes


def update_pickups(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed's payments and corrections, and return the affected pickups.

    Every update reprices its pickup at the current tariff, even if it only marks it as paid.
    """
    tables = read_tables(spark, source)
    with next_state(tables, out_dir, "update pickups") as draft:
        changes = apply_messages(
            draft, tables, get_pending_messages(tables, "pickup_feed", is_op("update"))
        )
    return changes.select(
        "after.*", col("before.total_amount").alias("old_amount"), "updates"
    )


def merge_pickup_feed(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes, validated per message, and return the updated log."""
    tables = read_tables(spark, source)
    with next_state(tables, out_dir, "merge pickups") as draft:
        apply_messages(draft, tables, get_pending_messages(tables, "pickup_feed"))
    return get_release_tables(draft)["coming_out"]


def backfill_amounts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Backfill null pickup amounts, reporting the reason for any that cannot be priced."""
    tables = read_tables(spark, source)
    pickups = tables["coming_out"]
    is_unpriced = isnull("total_amount")
    tariffs = get_tariffs(tables).withColumn("has_container", lit(True))
    outcome = (
        when(isnull("has_container"), "no_container")
        .when(isnull("has_category"), "no_category")
        .when(isnull("price"), "no_price")
        .when(isnull("value"), "no_volume")
        .otherwise("priced")
    )
    backfilled = stage(
        skew_join(pickups.filter(is_unpriced), tariffs, "trash_can_id", "left")
        .withColumn("total_amount", col("charge"))
        .select(*PICKUPS.columns, outcome.alias("outcome"))
    )
    with next_state(tables, out_dir, "backfill amounts") as draft:
        draft.replace(
            "coming_out",
            pickups.filter(~is_unpriced).unionByName(backfilled.drop("outcome")),
        )
    return backfilled.select("coming_out_id", "total_amount", "outcome")


def store_pickups_by_month(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: date = BILLING_DAY,
) -> DataFrame:
    """Write the pickup log partitioned by month, and summarise each month from the written data.

    The month of ``as_of`` is still open, so its partition is reloaded from the source after the
    long-running full copy finishes. Pickups with a null date go to a separate partition.
    """
    tables = read_tables(spark, source)
    with next_state(tables, out_dir) as draft:
        draft.replace("coming_out", tables["coming_out"], BY_PICKUP_MONTH)
    stored = rewrite_month(spark, source, str(draft.store.root), as_of)
    return stored.pickups.groupBy("month").agg(
        count("*").alias("pickups"),
        total("total_amount").alias("amount"),
        F.min("coming_out_id").alias("first_id"),
        F.max("coming_out_id").alias("last_id"),
    )


def rewrite_month(
    spark: SparkSession, source: Source, out_dir: str, as_of: date
) -> Tables:
    """Overwrite only the pickup log partition for the month of ``as_of`` with the source rows."""
    pickups = read_tables(spark, source).pickups.filter(in_month(as_of))
    with Store(spark, out_dir).publish() as draft:
        draft.replace_divisions(
            "coming_out", pickups, BY_PICKUP_MONTH, [as_of.replace(day=1)]
        )
    return get_release_tables(draft)
