"""Estimate each tenant's share of the volume in a shared container.

Pickups do not record per-tenant usage. The estimate assumes that a tenant uses shared containers in
proportion to its volume per dedicated (single-tenant) container. For a tenant with few dedicated
containers, that rate is shrunk towards the average of peers that produce the same waste types, or
towards the site average if it has no such peers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    when,
)

from binledger.functions.dates import AsOf, month_start
from binledger.functions.money import TOTAL_TYPE, coalesce_zero, total
from binledger.operators.attribution import (
    container_totals,
    get_container_users,
    get_valid_links,
)
from binledger.operators.ordered import preceding, preceding_sum
from binledger.operators.skew import skew_join
from binledger.schema import BILLING_DAY
from binledger.sources.scratch import stage
from binledger.sources.tables import Source, Tables, read_tables

# Weight of the peer prior, as an equivalent number of dedicated containers.
_PEER_WEIGHT = 1

# Usage rates are scaled to this many integer units per cubic metre, so running sums are exact.
_FIXED_POINT_SCALE = 10**8


def estimate_shared_usage(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Estimate each user's ``share`` of every shared container; shares sum to 1 per container.

    ``basis`` names the best available data for the tenant: ``own_containers``, ``waste_types`` or
    ``site_average``. ``estimated_volume`` and ``fair_amount`` apply the share to the month of
    ``as_of``, and ``full_amount`` is what each user is currently billed. A container's fair amounts
    sum to ``full_amount`` to the cent. The estimate uses the full pickup history through that month.
    """
    tables = read_tables(spark, source)
    users = stage(get_container_users(tables))
    containers = stage(_aggregate_container_usage(tables, users, as_of))
    usage_rates = stage(
        _estimate_tenant_usage_rates(tables, containers.filter("users = 1"))
    )
    shared = skew_join(
        users, containers.filter("users > 1").drop("company_id"), "trash_can_id"
    )
    units = (col("level") * _FIXED_POINT_SCALE).cast("decimal(28,0)") + 1
    weighted = stage(
        skew_join(shared, usage_rates, "company_id").withColumn("units", units)
    )
    unit_totals = weighted.groupBy("trash_can_id").agg(
        F.sum("units").cast("double").alias("all_units")
    )
    weighted = preceding(
        weighted, ["trash_can_id"], ["company_id"], units_before=preceding_sum("units")
    )
    share = col("units") / col("all_units")

    def prorate_amount(cumulative_units: Column) -> Column:
        return (cumulative_units / col("all_units") * col("month_amount")).cast(
            TOTAL_TYPE
        )

    units_before = col("units_before")
    fair_amount = prorate_amount(units_before + col("units")) - prorate_amount(
        units_before
    )
    return skew_join(weighted, unit_totals, "trash_can_id", sampled=users).select(
        "trash_can_id",
        col("company_id").alias("id"),
        "users",
        "basis",
        share.alias("share"),
        (share * col("month_volume")).alias("estimated_volume"),
        col("month_amount").alias("full_amount"),
        fair_amount.cast(TOTAL_TYPE).alias("fair_amount"),
    )


def _aggregate_container_usage(
    tables: Tables, users: DataFrame, as_of: AsOf
) -> DataFrame:
    """Return the user count, lowest company ID, volumes and amount of each container in use."""
    pickups = tables.pickups.filter(col("month") <= month_start(as_of))
    is_current = col("month") == month_start(as_of)
    usage = (
        container_totals(tables, pickups, "month")
        .groupBy("trash_can_id")
        .agg(
            (F.sum("volume").cast("double") / count("*")).alias("usual_volume"),
            total("volume", is_current).alias("month_volume"),
            total("amount", is_current).alias("month_amount"),
        )
    )
    return (
        users.groupBy("trash_can_id")
        .agg(count("*").alias("users"), F.min("company_id").alias("company_id"))
        .join(usage, "trash_can_id", "left")
        .withColumns(
            {name: coalesce_zero(name) for name in ("month_volume", "month_amount")}
        )
    )


def _estimate_tenant_usage_rates(
    tables: Tables, dedicated_containers: DataFrame
) -> DataFrame:
    """Estimate each tenant's volume per container per active month, along with its ``basis``."""
    volume = greatest("usual_volume", lit(0.0))
    dedicated_usage = dedicated_containers.groupBy("company_id").agg(
        count("*").alias("owned"), F.sum(volume).alias("own_volume")
    )
    declared = get_valid_links(tables, "waste_companies")
    type_rates = (
        skew_join(declared, dedicated_usage, "company_id")
        .groupBy("waste_id")
        .agg(avg(col("own_volume") / col("owned")).alias("type_level"))
    )
    peer_rates = (
        skew_join(declared, type_rates, "waste_id")
        .groupBy("company_id")
        .agg(avg("type_level").alias("peer_level"))
    )
    prior = coalesce(
        "peer_level", dedicated_containers.agg(avg(volume)).scalar(), lit(0.0)
    )
    usage_rate = (col("own_volume") + _PEER_WEIGHT * prior) / (
        col("owned") + _PEER_WEIGHT
    )
    basis = (
        when(col("owned") > 0, "own_containers")
        .when(isnotnull("peer_level"), "waste_types")
        .otherwise("site_average")
    )
    return (
        tables["companies"]
        .select("company_id")
        .join(dedicated_usage, "company_id", "left")
        .fillna(0)
        .join(peer_rates, "company_id", "left")
        .select("company_id", usage_rate.alias("level"), basis.alias("basis"))
    )
