"""Jobs that publish results partitioned by month, so each month can be overwritten independently."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from binledger.functions.dates import to_date_column, in_month, month_start
from binledger.functions.money import coalesce_zero, total_or_zero
from binledger.operators.attribution import (
    is_unpaid,
    monthly_tenant_totals,
    tenant_totals,
)
from binledger.operators.monthly_reports import (
    publish_lines,
    build_report_lines,
    find_stale_months,
    summarise,
)
from binledger.operators.pickup_feed import (
    validate_messages,
    pickup_changes,
    side,
    with_applied_edits,
)
from binledger.operators.screening import accepted
from binledger.plans.pickups import apply_messages
from binledger.schema import BILLING_DAY
from binledger.sources.feeds import get_pending_messages
from binledger.sources.scratch import stage
from binledger.sources.store import BY_MONTH, Store
from binledger.sources.tables import (
    BY_PICKUP_MONTH,
    Source,
    Tables,
    next_state,
    read_tables,
    get_release_tables,
)

MONTHLY_REPORTS = ("bills", "workshop_volumes", "recycling")


def close_month(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: date = BILLING_DAY,
) -> DataFrame:
    """Merge the pending pickup writes, then issue the statements for the month of ``as_of``.

    A statement contains the tenant's ``bill``, its ``unpaid`` portion and the ``earlier_debt``.
    Rerunning a month overwrites only that month's partition of ``statements``.
    """
    tables = read_tables(spark, source)
    with next_state(tables, out_dir, "merge pickups") as draft:
        apply_messages(draft, tables, get_pending_messages(tables, "pickup_feed"))
        statements_df = _build_statements(get_release_tables(draft), as_of).withColumn(
            "month", month_start(as_of)
        )
        issued_df = draft.replace_divisions(
            "statements", statements_df, BY_MONTH, [as_of.replace(day=1)]
        )
    return issued_df.drop("month")


def _build_statements(tables: Tables, as_of: date) -> DataFrame:
    is_outstanding = is_unpaid() & (col("dump_date") <= to_date_column(as_of))
    pickups_df = tables.pickups.filter(in_month(as_of) | is_outstanding)
    is_current = col("is_current")
    return (
        tenant_totals(
            tables, pickups_df.withColumn("is_current", in_month(as_of)), "is_current"
        )
        .groupBy("id")
        .agg(
            total_or_zero("amount", is_current).alias("bill"),
            total_or_zero("debt", is_current).alias("unpaid"),
            total_or_zero("debt", ~is_current).alias("earlier_debt"),
            bool_or(is_current).alias("is_billed"),
        )
        .filter("is_billed")
        .drop("is_billed")
    )


def restate_bills(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Return the monthly bills changed by pending late-arriving, corrected and deleted pickups.

    Publishes ``restated_bills``: the stored log's bills with the changed ones upserted. Adjustments
    use only the affected pickups. Each run starts from the log, so the job is idempotent.
    """
    tables = read_tables(spark, source)
    key_cols = ["id", "month"]

    def aggregate_bills(pickups_df: DataFrame, output_col: str) -> DataFrame:
        return monthly_tenant_totals(tables, pickups_df).select(
            *key_cols, coalesce_zero("amount").alias(output_col)
        )

    accepted_df = accepted(
        validate_messages(tables, get_pending_messages(tables, "pickup_feed"))
    )
    changes_df = stage(
        pickup_changes(tables, with_applied_edits(tables, stage(accepted_df)))
    )
    reversals_df = side(changes_df, "before").withColumn(
        "total_amount", -col("total_amount")
    )
    deltas_df = BY_PICKUP_MONTH.add_to(
        side(changes_df, "after").unionByName(reversals_df)
    )
    adjustments_df = aggregate_bills(deltas_df, "adjustment").filter(
        col("adjustment") != 0
    )
    with next_state(tables, out_dir) as draft:
        original_df = draft.replace(
            "restated_bills", aggregate_bills(tables.pickups, "bill"), BY_MONTH
        )
        restated_df = stage(
            adjustments_df.join(original_df, key_cols, "left").select(
                *key_cols,
                coalesce_zero("bill").alias("bill_before"),
                coalesce_zero(coalesce_zero("bill") + col("adjustment")).alias(
                    "bill_after"
                ),
                col("adjustment").cast("decimal(21,2)"),
            )
        )
        upserts_df = restated_df.select(*key_cols, col("bill_after").alias("bill"))
        draft.upsert("restated_bills", upserts_df, key_cols)
    return restated_df


def publish_monthly_reports(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    republish: Collection[date] = (),
    months_per_release: int = 12,
) -> DataFrame:
    """Publish the bill, workshop and recycling reports for every month, and return a summary.

    Runs are incremental: they process only months that are missing, have changed input or contain
    a date in ``republish``. Pickups are aggregated once, regardless of the number of releases.
    """
    tables = read_tables(spark, source)
    store = Store(spark, out_dir)
    forced_months = dict.fromkeys(day.replace(day=1) for day in republish)
    pending_months = forced_months | find_stale_months(
        tables, store.latest(), MONTHLY_REPORTS
    )
    report_lines = build_report_lines(tables, pending_months, MONTHLY_REPORTS)
    for months in list(batched(sorted(pending_months), months_per_release)) or [()]:
        with store.publish() as draft:
            publish_lines(
                draft, report_lines, {month: pending_months[month] for month in months}
            )
    return summarise(draft, MONTHLY_REPORTS)
