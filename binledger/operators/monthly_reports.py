"""Incremental monthly reports, recomputed only for the months whose input changed.

A release records a *version* for each published month: a digest of its input files.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when

from binledger.functions.money import from_hundredths, to_hundredths, total
from binledger.operators.attribution import (
    containers,
    is_recyclable,
    is_unpaid,
    join_tenants,
    join_company_links,
)
from binledger.operators.skew import skew_join
from binledger.sources.files import SharedPath, generate_folder_name
from binledger.sources.scratch import stage
from binledger.sources.store import BY_MONTH, Draft, Release, distinct_values
from binledger.sources.tables import (
    BY_PICKUP_MONTH,
    Tables,
    run_concurrently,
    union_all,
)

# Maps each report to the column summed in its summary.
REPORT_TOTAL_COLUMNS = {
    "bills": "bill",
    "workshop_volumes": "volume",
    "recycling": "volume",
    "debt": "debt",
}

_DIMENSION_TABLES = (
    "trash_cans",
    "trash_cans_companies",
    "companies",
    "workshops",
    "price_list",
)
_VERSIONS_TABLE = "month_versions"


def find_stale_months(
    tables: Tables, release: Release, reports: Collection[str]
) -> dict[date, str]:
    """Return the current version of each month whose reports are missing or out of date.

    If the pickup log is partitioned by month, a pickup change invalidates only its own month. A
    month that no longer has any pickups is also stale.
    """
    published_versions = {
        date.fromisoformat(day): v
        for day, v in release.notes.get(_VERSIONS_TABLE, {}).items()
    }
    shared_inputs = [
        sorted(reports),
        [_table_fingerprint(tables, name) for name in _DIMENSION_TABLES],
    ]
    pickup_log = None if "coming_out" in tables.unsaved else tables.stored["coming_out"]
    if pickup_log and pickup_log.division == BY_PICKUP_MONTH:
        inputs_by_month = {
            date.fromisoformat(day): paths
            for day, paths in pickup_log.divisions().items()
            if day
        }
    else:
        months = filter(None, distinct_values(tables.pickups, "month"))
        inputs_by_month = dict.fromkeys(
            months, _table_fingerprint(tables, "coming_out")
        )
    versions = {
        month: sha256(
            repr([shared_inputs, inputs_by_month.get(month)]).encode()
        ).hexdigest()[:16]
        for month in sorted({*published_versions, *inputs_by_month})
    }
    return {
        month: version
        for month, version in versions.items()
        if published_versions.get(month) != version
    }


def build_report_lines(
    tables: Tables, months: Collection[date], reports: Collection[str]
) -> dict[str, DataFrame]:
    """Build the lines of ``reports``, keyed by table name, from one staged pass over ``months``."""
    totals = stage(
        _aggregate_line_totals(
            tables, tables.pickups.filter(col("month").isin(*months))
        )
    )
    tenant_totals = join_tenants(tables, totals)
    workshop_totals = totals.join(tables["workshops"], "workshop_id")
    category_totals = totals.join(tables["price_list"], "category_id")
    lines = {
        "bills": tenant_totals.select(
            "month", "id", "short_name", col("amount").alias("bill")
        ),
        "debt": tenant_totals.filter("owes").select(
            "month", "id", "short_name", "debt"
        ),
        "workshop_volumes": workshop_totals.select(
            "month", "workshop_id", "name", "volume"
        ),
        "recycling": category_totals.select(
            "month", "category_id", "category_name", "volume"
        ),
    }
    return {f"{report}_by_month": lines[report] for report in reports}


def publish_lines(
    draft: Draft, lines: Mapping[str, DataFrame], months: Mapping[date, str | None]
) -> None:
    """Overwrite each report table's partitions for ``months`` and record any supplied versions."""
    versions = {str(month): version for month, version in months.items() if version}
    draft.notes[_VERSIONS_TABLE] = draft.notes.get(_VERSIONS_TABLE, {}) | versions
    month_filter = col("month").isin(*months)
    write = partial(
        draft.replace_divisions, division=BY_MONTH, values=months, gather=False
    )
    run_concurrently(
        partial(write, name, df.filter(month_filter)) for name, df in lines.items()
    )


def summarise(release: Release, reports: Collection[str]) -> DataFrame:
    """Return ``line_count`` and ``total`` for each ``month`` and ``report`` that has lines."""
    lines = union_all(
        release.read(f"{report}_by_month").select(
            "month",
            lit(report).alias("report"),
            col(REPORT_TOTAL_COLUMNS[report]).alias("value"),
        )
        for report in reports
    )
    return lines.groupBy("month", "report").agg(
        count("*").alias("line_count"), total("value").alias("total")
    )


def _aggregate_line_totals(tables: Tables, pickups: DataFrame) -> DataFrame:
    """Compute monthly totals per company, workshop and recyclable category, with one id per row.

    The totals per container and month can have as many rows as the input, so they include only the
    reported measures. All three dimensions share a single join and aggregation.
    """
    cents = to_hundredths("total_amount")
    container_totals = pickups.groupBy("trash_can_id", "month").agg(
        count("*").alias("pickups"),
        F.sum(cents).alias("amount"),
        F.sum(when(is_unpaid(), cents)).alias("debt"),
        bool_or(is_unpaid()).alias("owes"),
    )
    container_sizes = containers(tables).withColumn("size", to_hundredths("value"))
    dimension_keys = union_all(
        [
            join_company_links(tables, container_sizes.select("trash_can_id")),
            container_sizes.select("trash_can_id", "size", "workshop_id"),
            container_sizes.filter(is_recyclable()).select(
                "trash_can_id", "size", "category_id"
            ),
        ]
    )
    is_billed = isnotnull("company_id")
    links = tables["trash_cans_companies"]
    return (
        skew_join(
            dimension_keys, container_totals, "trash_can_id", sampled=links, hashed=True
        )
        .groupBy("month", "category_id", "workshop_id", "company_id")
        .agg(
            from_hundredths(F.sum(when(is_billed, col("amount")))).alias("amount"),
            from_hundredths(F.sum(when(is_billed, col("debt")))).alias("debt"),
            bool_or(is_billed & col("owes")).alias("owes"),
            from_hundredths(F.sum(col("size") * col("pickups"))).alias("volume"),
        )
    )


def _table_fingerprint(tables: Tables, name: str) -> object:
    """Return a fingerprint for change detection. Unsaved tables always count as changed."""
    if name in tables.unsaved:
        return generate_folder_name()
    folders = tables.stored[name].folders if name in tables else []
    return [(folder, SharedPath(tables.spark, folder).stamp()) for folder in folders]
