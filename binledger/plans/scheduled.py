"""Scheduled job that ingests a delivery of pickup messages and refreshes reports incrementally."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from binledger.functions.dates import to_date_column
from binledger.operators.monthly_reports import (
    REPORT_TOTAL_COLUMNS,
    publish_lines,
    build_report_lines,
    find_stale_months,
    summarise,
)
from binledger.plans.pickups import apply_messages
from binledger.schema import PICKUP_FEED
from binledger.sources.feeds import filter_unprocessed
from binledger.sources.scratch import temporary_staging
from binledger.sources.tables import (
    BY_PICKUP_MONTH,
    next_state,
    read_tables,
    get_release_tables,
)


def keep_reports_current(
    spark: SparkSession, source: str, delivery: str, run_day: date | None = None
) -> DataFrame:
    """Merge a delivery of pickup messages into a store, and refresh its reports up to ``run_day``.

    ``delivery`` is a Parquet path with the ``pickup_feed`` schema. ``run_day`` defaults to today.
    The resulting log matches a single merge of all messages, regardless of how they are split into
    deliveries or how late they arrive. Bills, debt, workshop volumes and recycling are recomputed
    only for the months that changed, and are published in the same release as the log.

    Returns the ``line_count`` and ``total`` of each report per month, up to and including the month
    of ``run_day``.
    """
    run_day = run_day or date.today()
    tables = read_tables(spark, source)
    messages = spark.read.schema(PICKUP_FEED.ddl).parquet(delivery)
    with temporary_staging(spark), next_state(tables, source, "merge pickups") as draft:
        if draft.tables["coming_out"].division != BY_PICKUP_MONTH:
            draft.replace(
                "coming_out", tables["coming_out"], BY_PICKUP_MONTH, gather=False
            )
        apply_messages(
            draft,
            get_release_tables(draft),
            filter_unprocessed("pickup_feed", messages, tables),
        )
        merged = get_release_tables(draft)
        stale_months = find_stale_months(merged, draft, REPORT_TOTAL_COLUMNS)
        months_to_refresh = {
            month: version
            for month, version in stale_months.items()
            if month <= run_day
        }
        publish_lines(
            draft,
            build_report_lines(merged, months_to_refresh, REPORT_TOTAL_COLUMNS),
            months_to_refresh,
        )
    summary = summarise(draft, REPORT_TOTAL_COLUMNS).filter(
        col("month") <= to_date_column(run_day)
    )
    return summary.select(to_date_column(run_day).alias("run_day"), *summary.columns)
