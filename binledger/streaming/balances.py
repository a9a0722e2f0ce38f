"""Streaming jobs that maintain each tenant's monthly bills and outstanding debt."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from binledger.functions.money import total_or_zero
from binledger.operators.attribution import (
    is_unpaid,
    monthly_tenant_totals,
    tenant_totals,
)
from binledger.operators.monthly_reports import publish_lines, find_stale_months
from binledger.operators.pickup_feed import (
    is_op,
    validate_messages,
    pickup_changes,
    side,
    with_applied_edits,
)
from binledger.operators.screening import accepted
from binledger.operators.skew import skew_join
from binledger.schema import JOURNALS, PICKUPS
from binledger.sources.feeds import record, filter_unprocessed
from binledger.sources.scratch import stage
from binledger.sources.store import BY_MONTH, Division, Draft, Store
from binledger.sources.tables import (
    BY_PICKUP_MONTH,
    Source,
    Tables,
    read_tables,
    run_concurrently,
    union_all,
)
from binledger.streaming.runner import (
    CATCH_UP,
    Pace,
    add_to_totals,
    stream_table,
    stream_releases,
    read_matching_partitions,
)

_JOURNAL = JOURNALS["pickup_feed"].name
_BUCKETS = 32
_BY_TENANT_BUCKET = Division("bucket", f"pmod(hash(id), {_BUCKETS})")

# Ranges of consecutive ids share a bucket, because writes at any time mostly target recent pickups.
_BY_PICKUP_BUCKET = Division(
    "bucket", f"int(pmod(shiftright(coming_out_id, 20), {_BUCKETS}))"
)


def stream_monthly_bills(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each tenant's monthly bills as pickups arrive, including backdated ones.

    For an export, new files are added to the bills incrementally. A store can also rewrite pickups,
    so each of its releases triggers a recomputation of the changed months.
    """
    tables = read_tables(spark, source)
    table_name = "live_bills"

    def compute_bills(snapshot: Tables, pickups: DataFrame) -> DataFrame:
        totals = monthly_tenant_totals(snapshot, pickups)
        return totals.select("id", "month", "pickups", col("amount").alias("bill"))

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        batch_bills = compute_bills(tables, BY_PICKUP_MONTH.add_to(batch))
        add_to_totals(draft, table_name, batch_bills, ["id", "month"], BY_MONTH)

    def apply_snapshot(draft: Draft, snapshot: Tables) -> None:
        stale_months = find_stale_months(snapshot, draft, [table_name])
        pickups = snapshot.pickups.filter(col("month").isin(*stale_months))
        publish_lines(
            draft, {table_name: compute_bills(snapshot, pickups)}, stale_months
        )

    if (
        not isinstance(source, Tables)
        and (store := Store(spark, str(source))).latest().number
    ):
        return stream_releases("stored-bills", store, out_dir, apply_snapshot, pace)[
            table_name
        ]
    return stream_table("bills", tables, "coming_out", out_dir, apply_batch, pace)[
        table_name
    ]


def stream_company_debt(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update each tenant's debt as pickups, payments, corrections and deletions arrive.

    The stored log is never rewritten. ``pickup_changes`` holds the latest state of each pickup
    affected by the feed, and each micro-batch applies a delta to ``debts``. An affected pickup is
    recomputed from all its messages, so the result is independent of arrival order. Messages and
    changes are bucketed by pickup id, and a micro-batch reads only the buckets it affects.
    """
    tables = read_tables(spark, source)
    id_expr = f"if(op = 'insert', seq + {tables.feed_id_base}, coming_out_id)"
    partition_spec = Division(
        "bucket", _BY_PICKUP_BUCKET.derived_as.replace("coming_out_id", id_expr)
    )

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        state = read_matching_partitions(
            draft, batch, partition_spec, _JOURNAL, "pickup_changes"
        )
        validated_df = validate_messages(
            tables, filter_unprocessed("pickup_feed", batch, tables, state)
        )
        accepted_df = accepted(
            record(draft, "pickup_feed", validated_df, partition_spec)
        )
        messages = with_applied_edits(tables, _with_earlier_writes(state, accepted_df))
        changes = stage(pickup_changes(tables, messages))
        debt_delta = _compute_debt_delta(tables, state, changes)
        run_concurrently(
            [
                partial(
                    add_to_totals, draft, "debts", debt_delta, ["id"], _BY_TENANT_BUCKET
                ),
                partial(
                    draft.upsert,
                    "pickup_changes",
                    changes,
                    PICKUPS.key,
                    _BY_PICKUP_BUCKET,
                ),
            ]
        )

    debts = stream_table("debts", tables, "pickup_feed", out_dir, apply_batch, pace)[
        "debts"
    ]
    return debts.filter(col("unpaid_pickups") > 0)


def current_pickups(spark: SparkSession, source: Source, store_dir: str) -> DataFrame:
    """Return the pickup log merged with all changes processed by :func:`stream_company_debt`."""
    changes = Store(spark, store_dir).latest().read("pickup_changes")
    unchanged_df = read_tables(spark, source)["coming_out"].join(
        changes, PICKUPS.key, "left_anti"
    )
    return unchanged_df.unionByName(side(changes, "after"))


def _with_earlier_writes(state: Tables, messages: DataFrame) -> DataFrame:
    """Union new valid messages with earlier accepted non-insert messages for the same pickups."""
    if _JOURNAL not in state:
        return messages
    affected_keys = messages.filter(~is_op("insert")).select(PICKUPS.key).distinct()
    previous_edits = accepted(state[_JOURNAL]).filter(~is_op("insert"))
    return messages.unionByName(
        skew_join(previous_edits, affected_keys, PICKUPS.key, "left_semi")
    )


def _compute_debt_delta(tables: Tables, state: Tables, changes: DataFrame) -> DataFrame:
    """Compute the delta to each tenant's stored debt. The first run includes the whole log."""
    added, removed = [side(changes, "after")], []
    if "pickup_changes" in state:
        previous_changes = state["pickup_changes"].join(
            changes, PICKUPS.key, "left_semi"
        )
        removed.append(side(previous_changes, "after"))
        changes = changes.join(previous_changes, PICKUPS.key, "left_anti")
    else:
        added.append(tables["coming_out"])
    removed.append(side(changes, "before"))
    signed_df = union_all(
        [
            union_all(added).withColumn("sign", lit(1)),
            union_all(removed).withColumn("sign", lit(-1)),
        ]
    )
    return (
        tenant_totals(tables, signed_df.filter(is_unpaid()), "sign")
        .groupBy("id")
        .agg(
            F.sum(col("pickups") * col("sign")).alias("unpaid_pickups"),
            total_or_zero(col("debt") * col("sign")).alias("debt"),
        )
    )
