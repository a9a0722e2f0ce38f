"""Tenant debt reports. A pickup counts as debt only if it is explicitly marked unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnotnull, lit, when

from binledger.functions.dates import AsOf, to_date_column, month_index
from binledger.functions.money import total_or_zero
from binledger.operators.attribution import (
    container_totals,
    is_unpaid,
    get_valid_links,
    monthly_tenant_totals,
    join_tenants,
    join_company_links,
    roll_up,
    tenant_totals,
)
from binledger.operators.skew import two_sided_skew_join, skew_join
from binledger.schema import BILLING_DAY
from binledger.sources.feeds import get_pending_master_changes
from binledger.sources.tables import Source, Tables, read_tables

# Aging buckets as (name, maximum age in days). Older debt falls into OLDEST_AGING_BUCKET.
AGING_BUCKETS = (("days_0_30", 30), ("days_31_60", 60), ("days_61_90", 90))
OLDEST_AGING_BUCKET = "days_over_90"


def get_charges(tables: Tables, pickups: DataFrame) -> DataFrame:
    """Return one row per pickup and billed tenant (``id``, ``short_name``)."""
    tenant_names = tables["companies"].select("company_id", "short_name")
    users = skew_join(
        get_valid_links(tables, "trash_cans_companies", "trash_cans"),
        tenant_names,
        "company_id",
    )
    return two_sided_skew_join(pickups, users, "trash_can_id").withColumnRenamed(
        "company_id", "id"
    )


def unpaid_bills(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per unpaid pickup and tenant that owes it, regardless of date."""
    tables = read_tables(spark, source)
    return (
        get_charges(tables, tables["coming_out"].filter(is_unpaid()))
        .withColumnsRenamed({"dump_date": "date", "total_amount": "bill"})
        .orderBy("id", "date", "coming_out_id")
        .select("id", "short_name", "date", "bill", lit("not paid").alias("status"))
    )


def company_debt(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tenant's all-time unpaid total; null if none of its unpaid pickups is priced."""
    tables = read_tables(spark, source)
    totals = tenant_totals(tables, tables.pickups.filter(is_unpaid()))
    return totals.select("id", "short_name", "debt").orderBy("id")


def debt_aging(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each tenant's debt by aging bucket; future-dated pickups go in the first bucket."""
    tables = read_tables(spark, source)
    age_days = datediff(to_date_column(as_of), "dump_date")
    bucket = when(age_days.isNull(), "undated")
    for name, max_days in AGING_BUCKETS:
        bucket = bucket.when(age_days <= max_days, name)
    unpaid = tables.pickups.filter(is_unpaid()).withColumn(
        "band", bucket.otherwise(OLDEST_AGING_BUCKET)
    )
    bucket_names = [*dict(AGING_BUCKETS), OLDEST_AGING_BUCKET, "undated"]
    return (
        tenant_totals(tables, unpaid, "band")
        .groupBy("id")
        .agg(
            *(
                total_or_zero("debt", col("band") == name).alias(name)
                for name in bucket_names
            ),
            total_or_zero("debt").alias("debt"),
            F.min("first_date").alias("oldest_date"),
        )
    )


def unpaid_streaks(
    spark: SparkSession, source: Source, min_months: int = 3
) -> DataFrame:
    """Find each tenant's runs of at least ``min_months`` consecutive months with unpaid pickups."""
    tables = read_tables(spark, source)
    monthly_debts = monthly_tenant_totals(tables, tables.pickups.filter(is_unpaid()))
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("month"))
    return (
        monthly_debts.withColumn("streak", month_index("month") - row_number)
        .groupBy("id", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            total_or_zero("debt").alias("debt"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def debt_lost_by_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the debt per tenant that pending company and container deletes would remove."""
    tables = read_tables(spark, source)

    def flag_pending_deletes(table: str, key: str, flag_column: str) -> DataFrame:
        ids = get_pending_master_changes(tables, "delete", table).select(key).distinct()
        return ids.withColumn(flag_column, lit(True))

    container_debts = container_totals(tables, tables.pickups.filter(is_unpaid())).join(
        flag_pending_deletes("trash_cans", "trash_can_id", "container_named"),
        "trash_can_id",
        "left",
    )
    tenant_debts = roll_up(
        join_company_links(tables, container_debts), "company_id", "container_named"
    ).join(
        flag_pending_deletes("companies", "company_id", "company_named"),
        "company_id",
        "left",
    )
    has_pending_delete = coalesce("company_named", "container_named", lit(False))
    return (
        join_tenants(tables, tenant_debts)
        .groupBy("id", isnotnull("company_named").alias("company_deleted"))
        .agg(
            F.sum(when(has_pending_delete, col("pickups"))).alias("lost_pickups"),
            total_or_zero("debt", has_pending_delete).alias("lost_debt"),
            total_or_zero("debt", ~has_pending_delete).alias("remaining_debt"),
        )
        .filter(col("lost_pickups") > 0)
    )
