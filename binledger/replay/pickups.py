"""Replay ``pickup_feed`` against the resolved container and price history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from binledger.functions.money import charge
from binledger.operators.ordered import OrderedScan, as_of_join
from binledger.operators.pickup_feed import (
    PAYLOAD_COLUMNS,
    is_op,
    extract_new_pickups,
    parse_messages,
    reject_malformed,
    reject_failed_batches,
    with_pickup_ids,
)
from binledger.operators.screening import accepted, reject
from binledger.operators.skew import skew_join
from binledger.operators.updates import trace_updates
from binledger.replay.identity import with_row_number
from binledger.replay.timeline import with_turns
from binledger.schema import PICKUPS
from binledger.sources.feeds import record
from binledger.sources.scratch import stage, stage_if_large
from binledger.sources.sieve import bloom_filter_candidates, bloom_filter_misses
from binledger.sources.sizes import is_small
from binledger.sources.store import Draft
from binledger.sources.tables import Tables, run_concurrently, union_all

_ID, _CONTAINER = "coming_out_id", "trash_can_id"

# Intermediate tables written by ``replay_registers`` and used only by this phase.
_HISTORY_TABLES = (
    "container_tenures",
    "container_versions",
    "container_fates",
    "price_versions",
)


def replay_pickups(draft: Draft, tables: Tables) -> None:
    """Write the final pickup log and its journal from the output of ``replay_registers``.

    Most pickups are unaffected by messages or container id changes. A Bloom filter separates them
    out so they are copied from the stored log to the final one without a shuffle.
    """
    messages = stage(reject_malformed(with_turns(tables, "pickup_feed")))
    resolved = with_row_number(messages, tables["container_tenures"], _CONTAINER)
    is_unknown = isnotnull(_CONTAINER) & isnull("row")
    validated = stage(reject(resolved, when(is_unknown, f"{_CONTAINER}:unknown")))
    inserts = reject_failed_batches(validated.filter(is_op("insert")))
    writes = validated.filter(~is_op("insert"))
    target_ids = accepted(writes).select(_ID)
    candidates = stage_if_large(
        bloom_filter_candidates(tables["coming_out"], target_ids, [_ID])
    )
    replayed = _replay_writes(tables, candidates, _key_by_container_row(writes))

    latest_writes = (
        accepted(replayed)
        .groupBy(_ID)
        .agg(F.max(struct("turn", "op", "after")).alias("last"))
    )
    updated = latest_writes.filter(col("last.op") == "update").select(
        _ID, "last.turn", "last.after.*"
    )
    inserted = with_pickup_ids(
        tables, extract_new_pickups(_key_by_container_row(inserts))
    ).select(updated.columns)
    priced = _price_at_turn(tables, stage(updated.unionByName(inserted)))
    unchanged = candidates.join(latest_writes.select(_ID), _ID, "left_anti")
    non_candidates = bloom_filter_misses(tables["coming_out"], target_ids, [_ID])
    pickup_log = _cascade_container_changes(
        tables, union_all([non_candidates, unchanged, priced])
    )

    outcomes = replayed.select("seq", struct("reason").alias("outcome"))
    reason = when(isnull("outcome"), "not_found").otherwise(col("outcome.reason"))
    journal = union_all([inserts, reject(writes.join(outcomes, "seq", "left"), reason)])
    run_concurrently(
        [
            partial(draft.replace, "coming_out", pickup_log, gather=False),
            partial(record, draft, "pickup_feed", journal),
        ]
    )
    for name in _HISTORY_TABLES:
        del draft.tables[name]


def _key_by_container_row(validated: DataFrame) -> DataFrame:
    return accepted(validated).withColumn(_CONTAINER, col("row")).drop("row")


def _replay_writes(tables: Tables, stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the writes to ``stored`` pickups, each with its resulting ``after`` state.

    A pickup is removed by its first delete, or when its current container is deleted. Later
    writes get a rejection ``reason``.
    """
    scan = OrderedScan(writes, [_ID], ["turn"])
    versions = trace_updates(scan, stored, parse_messages(writes), _ID, PAYLOAD_COLUMNS)
    container_row = col("before")[_CONTAINER].alias("row")
    versions = stage(versions.select(_ID, "seq", "turn", "op", "after", container_row))
    container_deleted_at = when(col("deleted_at") < col("turn"), col("deleted_at"))
    pickup_deleted_at = coalesce(
        container_deleted_at, when(is_op("delete"), col("turn"))
    )
    first_deletes = (
        skew_join(versions, tables["container_fates"], "row", "left")
        .groupBy(_ID)
        .agg(F.min(pickup_deleted_at).alias("ended_at"))
    )
    reason = when(col("turn") > col("ended_at"), "already_deleted")
    return stage(reject(skew_join(versions, first_deletes, _ID), reason))


def _price_at_turn(tables: Tables, pickups: DataFrame) -> DataFrame:
    enriched = as_of_join(
        pickups, tables["container_versions"], _CONTAINER, ["turn"], ["after"]
    )
    enriched = stage(
        enriched.select(*pickups.columns, "after.category_id", "after.value")
    )
    priced = as_of_join(
        enriched, tables["price_versions"], "category_id", ["turn"], ["tariff"]
    )
    return stage(
        priced.withColumn("total_amount", charge("tariff.price")).select(
            PICKUPS.columns
        )
    )


def _cascade_container_changes(tables: Tables, pickup_log: DataFrame) -> DataFrame:
    """Drop pickups of deleted containers and remap the rest to their final container ids."""
    final_states = tables["container_fates"].withColumnRenamed("row", _CONTAINER)
    if is_small(final_states):
        return _apply_container_final_states(tables, pickup_log, final_states)
    remapped = _apply_container_final_states(
        tables,
        bloom_filter_candidates(pickup_log, final_states, [_CONTAINER]),
        final_states,
    )
    return remapped.unionByName(
        bloom_filter_misses(pickup_log, final_states, [_CONTAINER])
    )


def _apply_container_final_states(
    tables: Tables, pickup_log: DataFrame, final_states: DataFrame
) -> DataFrame:
    joined = skew_join(
        pickup_log, final_states, _CONTAINER, "left", sampled=tables["coming_out"]
    )
    active_pickups = joined.filter(isnull("deleted_at"))
    return active_pickups.withColumn(
        _CONTAINER, coalesce("final_id", _CONTAINER)
    ).select(PICKUPS.columns)
