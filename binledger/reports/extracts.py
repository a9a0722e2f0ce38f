"""Row-level extracts for tracing report figures back to their source records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, datediff, lit, try_divide

from binledger.functions.dates import AsOf, to_date_column, in_month
from binledger.operators.attribution import containers, is_recyclable, is_unpaid
from binledger.operators.pricing import get_tariffs
from binledger.operators.skew import skew_join
from binledger.reports.debt import get_charges
from binledger.reports.volumes import busiest_workshop
from binledger.schema import BILLING_DAY, RECYCLABLE_CATEGORIES
from binledger.sources.tables import Source, read_tables


def tenant_list(spark: SparkSession, source: Source) -> DataFrame:
    """List every company as an accounting counterparty, with id, name, legal form and tax id."""
    return read_tables(spark, source)["companies"].select(
        col("company_id").alias("id"),
        col("short_name").alias("name"),
        col("control_method").alias("legal_form"),
        col("inn").alias("tax_id"),
        lit("tenant").alias("role"),
    )


def tenant_addressees(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tenant's billing name: its short name, falling back to full name and then id."""
    fallback_name = concat(lit("Tenant "), col("company_id").cast("string"))
    return read_tables(spark, source)["companies"].select(
        col("company_id").alias("id"),
        coalesce("short_name", "full_name", fallback_name).alias("addressee"),
    )


def month_pickups(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the pickups in the ``as_of`` month, as covered by the monthly reports."""
    return read_tables(spark, source).pickups.filter(in_month(as_of)).drop("month")


def same_month_pickups(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return pickups in the same calendar month of any year (the ``cost_share`` denominator)."""
    return (
        read_tables(spark, source)
        .pickups.filter(in_month(as_of, any_year=True))
        .drop("month")
    )


def unpaid_pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per pickup marked unpaid, whether or not it is billed to a tenant."""
    return read_tables(spark, source)["coming_out"].filter(is_unpaid())


def pickups_booked_ahead(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return pickups dated after ``as_of``, which can count as debt before they take place."""
    days_ahead = datediff("dump_date", to_date_column(as_of)).alias("days_ahead")
    future_pickups = read_tables(spark, source)["coming_out"].filter(
        col("dump_date") > to_date_column(as_of)
    )
    return future_pickups.select(
        "coming_out_id", "dump_date", to_date_column(as_of).alias("as_of"), days_ahead
    )


def recyclable_pickups(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = BILLING_DAY,
    categories: tuple[int, int] = RECYCLABLE_CATEGORIES,
) -> DataFrame:
    """Return the month's recyclable waste pickups, with their category and volume."""
    tables = read_tables(spark, source)
    recycling_containers = containers(tables).filter(is_recyclable(categories))
    pickups = skew_join(
        month_pickups(spark, tables, as_of), recycling_containers, "trash_can_id"
    )
    return pickups.select(
        "coming_out_id", "dump_date", "trash_can_id", "category_id", "value"
    )


def pickup_details(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich pickups with container, category and workshop details, dropping unmatched rows."""
    tables = read_tables(spark, source)
    with_workshop = skew_join(containers(tables), tables["workshops"], "workshop_id")
    container_details = skew_join(with_workshop, tables["price_list"], "category_id")
    return skew_join(tables["coming_out"], container_details, "trash_can_id").select(
        "coming_out_id",
        "dump_date",
        "category_name",
        "value",
        col("number").alias("workshop_number"),
        "total_amount",
    )


def tenant_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per pickup and billed tenant."""
    tables = read_tables(spark, source)
    charges = get_charges(tables, tables["coming_out"])
    return charges.select("id", "coming_out_id", "dump_date", "total_amount", "is_paid")


def container_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each container's current pickup charge, before and after rounding to cents."""
    unrounded = (col("price") * col("value")).alias("unrounded")
    return get_tariffs(read_tables(spark, source)).select(
        "trash_can_id", unrounded, "charge"
    )


def pickup_tariffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pickup's stored amount with current price, volume and charge; null if unknown."""
    tables = read_tables(spark, source)
    with_tariffs = skew_join(
        tables["coming_out"], get_tariffs(tables), "trash_can_id", "left"
    )
    return with_tariffs.select(
        "coming_out_id", "total_amount", "price", "value", "charge"
    )


def charge_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return how much repricing would change each pickup's charge, as an amount and a fraction."""
    drift = col("charge") - col("total_amount")
    fraction = F.round(try_divide(drift, col("total_amount")), 4).cast("decimal(20,4)")
    return pickup_tariffs(spark, source).select(
        "coming_out_id", drift.alias("drift"), fraction.alias("drift_fraction")
    )


def busiest_workshop_containers(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the containers at the month's busiest workshop; empty if there is no such workshop."""
    tables = read_tables(spark, source)
    busiest_workshop_id = (
        busiest_workshop(spark, tables, as_of).select("workshop_id").scalar()
    )
    return containers(tables).filter(col("workshop_id") == busiest_workshop_id)
