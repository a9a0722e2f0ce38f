"""Convert pickup feed messages into changes to the pickup log.

In a message, a null field means omitted and the string ``NULL`` means an explicit null. The
sender's amount is only an estimate: every inserted or updated pickup is priced at the current tariff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, struct, when

from binledger.operators.inserts import apply_defaults
from binledger.operators.pricing import price_pickups
from binledger.operators.screening import (
    Fault,
    accepted,
    first_violation,
    reject,
    reject_orphans,
    reject_existing,
    cast_to_schema,
    build_value_rules,
)
from binledger.operators.skew import skew_join
from binledger.operators.updates import collapse_updates, build_patched_columns
from binledger.schema import PICKUP_FEED, PICKUPS
from binledger.sources.feeds import get_processed_messages
from binledger.sources.scratch import stage, stage_if_large
from binledger.sources.sieve import bloom_join
from binledger.sources.sizes import is_small
from binledger.sources.tables import FEED_ID_BASE, Tables, union_all

PAYLOAD_COLUMNS = ["dump_date", "trash_can_id", "is_paid"]


def is_op(*ops: str) -> Column:
    return col("op").isin(*ops)


def build_message_rules(messages: DataFrame) -> list[Fault]:
    """Build the message validation rules that need no table lookup."""
    return [
        *build_value_rules(PICKUP_FEED, messages),
        Fault("trash_can_id", "missing", is_op("insert") & isnull("trash_can_id")),
        Fault(
            "coming_out_id",
            "missing",
            is_op("update", "delete") & isnull("coming_out_id"),
        ),
    ]


def reject_malformed(messages: DataFrame) -> DataFrame:
    """Reject malformed messages. ``total_amount`` is not validated because it is never used."""
    rules = [
        rule for rule in build_message_rules(messages) if rule.column != "total_amount"
    ]
    unknown_op = Fault("op", "unknown", ~is_op("insert", "update", "delete"))
    return reject(messages, first_violation([unknown_op, *rules]))


def validate_messages(tables: Tables, messages: DataFrame) -> DataFrame:
    """Set a ``reason`` on each message that is malformed or references an unknown container."""
    return reject_orphans(tables, reject_malformed(messages), PICKUPS.foreign_keys)


def reject_failed_batches(validated_inserts: DataFrame) -> DataFrame:
    """Roll back the valid inserts that share their ``batch_id`` with a rejected one."""
    failed_batches = (
        validated_inserts.filter(isnotnull("reason")).select("batch_id").distinct()
    )
    return reject_existing(
        validated_inserts, col("batch_id"), failed_batches, "rolled_back"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Cast valid messages to the feed schema and list their supplied fields in ``set_columns``."""
    set_columns = array(*(when(isnotnull(name), name) for name in PAYLOAD_COLUMNS))
    return cast_to_schema(
        PICKUP_FEED,
        messages.drop("total_amount").withColumn("set_columns", set_columns),
    )


def extract_new_pickups(messages: DataFrame) -> DataFrame:
    """Parse valid insert messages and apply defaults, without assigning prices or ids."""
    return apply_defaults(
        PICKUPS, parse_messages(messages.filter(is_op("insert"))), col("sent_at")
    )


def with_pickup_ids(tables: Tables, pickups: DataFrame) -> DataFrame:
    """Assign deterministic ids to new pickups: the original log's maximum id plus ``seq``."""
    return pickups.withColumn("coming_out_id", col("seq") + tables.feed_id_base)


def with_applied_edits(tables: Tables, messages: DataFrame) -> DataFrame:
    """Append the journal's edits to the pickups that valid messages edit, flagged ``is_applied``."""
    is_edit = is_op("update", "delete")
    if (processed := get_processed_messages(tables, "pickup_feed", is_edit)) is None:
        return messages
    edited_keys = stage_if_large(
        messages.filter(is_edit).select(PICKUPS.key).distinct()
    )
    applied = stage(bloom_join(accepted(processed), edited_keys, PICKUPS.key))
    return union_all([messages, applied.withColumn("is_applied", lit(True))])


def collapse_edits(messages: DataFrame) -> DataFrame:
    """Collapse valid update and delete messages into one row per pickup."""
    edits = parse_messages(messages.filter(is_op("update", "delete")))
    first_delete = F.min(when(is_op("delete"), col("seq"))).alias("deleted_by")
    return collapse_updates(edits, PICKUPS.key, PAYLOAD_COLUMNS, first_delete)


def pickup_changes(tables: Tables, messages: DataFrame) -> DataFrame:
    """Compute the net changes from valid messages, with one row per affected pickup.

    ``before`` and ``after`` are full row images; ``before`` is null for inserts and ``after`` is
    null for deletes. ``updates`` counts the pickup's messages, and ``deleted_by`` is the ``seq``
    of its first delete. Senders cannot know the id generated for an insert, so updates and
    deletes apply only to pickups in the original log.
    """
    edits = stage_if_large(collapse_edits(messages))
    pickup_id = col("coming_out_id")
    pickup_log = tables["coming_out"]
    is_first_merge = tables.notes.get(FEED_ID_BASE) is None
    if not is_first_merge:
        pickup_log = pickup_log.filter(pickup_id <= tables.feed_id_base)
    if is_large := not is_small(pickup_log):
        # The id bounds are pushed down to the Parquet reader, which skips out-of-range pickups.
        min_id, max_id = (
            edits.agg(agg_fn(pickup_id)).scalar() for agg_fn in (F.min, F.max)
        )
        pickup_log = pickup_log.filter(pickup_id.between(min_id, max_id))
    edited = stage_if_large(bloom_join(pickup_log, edits, PICKUPS.key))
    if is_first_merge and is_large:
        # New pickup ids start from the maximum id, which can be found here without a full scan.
        tables.highest_id("coming_out", edited)
    pickup = struct(*PICKUPS.columns)
    edited = (
        edited.withColumn("before", pickup)
        .withColumns(build_patched_columns(PAYLOAD_COLUMNS))
        .select("coming_out_id", *PAYLOAD_COLUMNS, "before", "updates", "deleted_by")
    )
    inserted = with_pickup_ids(tables, extract_new_pickups(messages)).select(
        "coming_out_id", *PAYLOAD_COLUMNS
    )
    changed = price_pickups(
        tables, edited.unionByName(inserted, allowMissingColumns=True)
    )
    after = when(isnull("deleted_by"), pickup).alias("after")
    return changed.select("coming_out_id", "before", after, "updates", "deleted_by")


def side(changes: DataFrame, image_col: str) -> DataFrame:
    """Return the non-null ``before`` or ``after`` row images of the changed pickups."""
    return changes.filter(isnotnull(image_col)).select(f"{image_col}.*")


def reject_unmatched(validated: DataFrame, changes: DataFrame) -> DataFrame:
    """Reject updates and deletes whose target pickup does not exist or was already deleted."""
    existing = changes.filter(isnotnull("before"))
    targets = existing.select(
        "coming_out_id", "deleted_by", lit(True).alias("is_stored")
    )
    reason = (
        when(is_op("insert"), None)
        .when(isnull("is_stored"), "not_found")
        .when(col("seq") > col("deleted_by"), "already_deleted")
    )
    joined = skew_join(validated, targets, "coming_out_id", "left")
    return reject(joined, reason).select(validated.columns)
