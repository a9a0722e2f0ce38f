"""Approximate aggregates over the full pickup log, using fixed-size sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    transform,
    year,
)

from binledger.operators.attribution import (
    container_totals,
    containers,
    get_valid_links,
    monthly_tenant_totals,
    filter_by_existing_parent,
)
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage
from binledger.sources.store import Store
from binledger.sources.tables import Source, Tables, read_tables

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate active containers and tenants per month, and tenants over the trailing 12 months.

    Publishes one row of sketches per month as ``activity_sketches`` and computes the result from
    those alone. :func:`active_between` merges them for any other range of months.
    """
    with Store(spark, out_dir).publish() as draft:
        sketches = draft.replace(
            "activity_sketches", _build_monthly_sketches(read_tables(spark, source))
        )
    window_end_months = transform(
        sequence(lit(0), lit(11)), lambda n: add_months("month", n)
    )
    trailing_counts = (
        sketches.select(explode(window_end_months).alias("month"), "companies")
        .groupBy("month")
        .agg(
            _estimate_distinct_count(hll_union_agg("companies")).alias("companies_12m")
        )
    )
    estimates = {
        name: _estimate_distinct_count(col(name))
        for name in ("containers", "companies")
    }
    return sketches.withColumns(estimates).join(trailing_counts, "month")


def active_between(
    spark: SparkSession, store_dir: str, start_month: date, end_month: date
) -> DataFrame:
    """Estimate activity over an inclusive month range from sketches, without reading the log."""
    sketches = Store(spark, store_dir).latest().read("activity_sketches")
    return sketches.filter(
        col("month").between(start_month.replace(day=1), end_month)
    ).agg(
        coalesce(F.sum("pickups"), lit(0)).alias("pickups"),
        *(
            _estimate_distinct_count(hll_union_agg(name)).alias(name)
            for name in ("containers", "companies")
        ),
    )


def _build_monthly_sketches(tables: Tables) -> DataFrame:
    dated_pickups = tables.pickups.filter(isnotnull("dump_date"))
    activity = container_totals(tables, dated_pickups, "month").select(
        "trash_can_id", "month", "pickups"
    )
    activity = stage(activity)
    container_sketches = activity.groupBy("month").agg(
        F.sum("pickups").alias("pickups"),
        hll_sketch_agg("trash_can_id", SKETCH_BITS).alias("containers"),
    )
    tenant_sketches = (
        skew_join(
            get_valid_links(tables, "trash_cans_companies", "companies"),
            activity,
            "trash_can_id",
        )
        .groupBy("month")
        .agg(hll_sketch_agg("company_id", SKETCH_BITS).alias("companies"))
    )
    return container_sketches.join(tenant_sketches, "month", "left")


def _estimate_distinct_count(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 pickup charge for each category and year."""
    tables = read_tables(spark, source)
    priced_pickups = (
        tables["coming_out"]
        .select("trash_can_id", "dump_date", "total_amount")
        .dropna()
    )
    categorised_containers = filter_by_existing_parent(
        tables, containers(tables), "price_list"
    )
    quantiles = percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        skew_join(priced_pickups, categorised_containers, "trash_can_id")
        .groupBy("category_id", year("dump_date").alias("year"))
        .agg(count("*").alias("pickups"), quantiles.alias("quantiles"))
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )


def approx_busiest_tenants(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Return the tenants that account for at least ``min_share`` of a month's billed pickups.

    The counts are exact: attributing pickups to tenants already requires aggregating by container,
    after which a sketch would save no work.
    """
    tables = read_tables(spark, source)
    tenant_counts = stage(
        monthly_tenant_totals(tables, tables.pickups).select("month", "id", "pickups")
    )
    monthly_counts = tenant_counts.groupBy("month").agg(
        F.sum("pickups").alias("month_pickups")
    )
    # Safe to broadcast: one row per calendar month, regardless of log size.
    joined = tenant_counts.join(broadcast(monthly_counts), "month")
    return joined.filter(col("pickups") / col("month_pickups") >= min_share)
