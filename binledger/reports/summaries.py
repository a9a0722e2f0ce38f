"""Control totals: intermediate report aggregates for reconciliation against other ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count, desc, least, lit, month, year

from binledger.functions.dates import AsOf, in_month
from binledger.functions.money import coalesce_zero, total
from binledger.operators.attribution import (
    container_totals,
    pickup_totals,
    roll_up,
    tenant_totals,
)
from binledger.operators.ordered import preceding, preceding_sum
from binledger.reports.billing import cost_share, aggregate_by_name
from binledger.reports.debt import company_debt
from binledger.reports.volumes import aggregate_emptied_containers
from binledger.schema import BILLING_DAY, NORMALISED_TABLES
from binledger.sources.scratch import stage
from binledger.sources.tables import Source, read_tables, row_counts


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the thirteen normalised tables, in either layout."""
    return row_counts(
        read_tables(spark, source), [table.name for table in NORMALISED_TABLES]
    )


def log_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sum of all stored pickup amounts; null if there are none."""
    return read_tables(spark, source)["coming_out"].agg(
        total("total_amount").alias("amount")
    )


def monthly_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return pickup count and amount by year and month; both keys are null for undated pickups."""
    return (
        read_tables(spark, source)["coming_out"]
        .groupBy(year("dump_date").alias("year"), month("dump_date").alias("month"))
        .agg(count("*").alias("pickups"), total("total_amount").alias("amount"))
    )


def daily_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each day's pickup count with the same day a month earlier, clamped to month end."""
    pickup_dates = read_tables(spark, source)["coming_out"].select("dump_date").dropna()
    counts = pickup_dates.groupBy("dump_date").agg(count("*").alias("pickups"))
    return (
        counts.withColumn("compared_date", add_months("dump_date", -1))
        .join(counts.toDF("compared_date", "compared_pickups"), "compared_date", "left")
        .select("dump_date", "pickups", "compared_date", "compared_pickups")
        .fillna(0)
    )


def container_pickup_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count logged pickups per container id, including ids missing from ``trash_cans``."""
    return pickup_totals(read_tables(spark, source).pickups).select(
        "trash_can_id", "pickups"
    )


def container_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count container ids by their number of pickups; a null container id counts as 0."""
    counts = container_pickup_counts(spark, source)
    return counts.groupBy("pickups").agg(count("trash_can_id").alias("containers"))


def container_costs(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each container's cost for the month; 0 if it had no priced pickups."""
    tables = read_tables(spark, source)
    totals = pickup_totals(tables.pickups.filter(in_month(as_of)))
    costs = tables["trash_cans"].join(totals, "trash_can_id", "left")
    return costs.select("trash_can_id", coalesce_zero("amount").alias("amount"))


def workshop_category_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return all-time volume and amount per workshop and category; null where no value is known."""
    tables = read_tables(spark, source)
    totals = roll_up(
        container_totals(tables, tables.pickups), "workshop_id", "category_id"
    )
    return totals.select("workshop_id", "category_id", "volume", "amount")


def workshop_ranking(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Rank workshop ids by descending volume for the month, excluding null ids and volumes."""
    volumes = roll_up(
        aggregate_emptied_containers(read_tables(spark, source), as_of), "workshop_id"
    )
    known_volumes = stage(volumes.select("workshop_id", "volume").dropna())
    with_sort_key = known_volumes.withColumn("descending", -col("volume"))
    ranked = preceding(
        with_sort_key, [], ["descending", "workshop_id"], above=preceding_sum(lit(1))
    )
    return ranked.select((col("above") + 1).alias("num"), "workshop_id", "volume")


def largest_debtors(spark: SparkSession, source: Source) -> DataFrame:
    """Return all tenants with unpaid pickups, ordered by descending debt and then by id."""
    return company_debt(spark, source).orderBy(desc("debt"), "id")


def bills_by_name(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the month's pickup count and amount per tenant name, as used by name-based reports."""
    return aggregate_by_name(read_tables(spark, source), in_month(as_of)).drop(
        "name_key"
    )


def tier_sizes(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the number of tenant names and their total share per cost tier for the month."""
    shares = cost_share(spark, source, as_of, strict_year=True)
    return shares.groupBy("status").agg(
        count("*").alias("names"), total("part").alias("part")
    )


def recently_billed_tenants(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the distinct tenants billed in the ``as_of`` month or the previous month."""
    tables = read_tables(spark, source)
    current = tenant_totals(tables, tables.pickups.filter(in_month(as_of)))
    previous = tenant_totals(
        tables, tables.pickups.filter(in_month(as_of, months_back=1))
    )
    return current.unionByName(previous).select("id", "short_name").distinct()


def bills_side_by_side(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY, how: str = "full"
) -> DataFrame:
    """Return the two bills ``bill_change_strict`` compares per tenant name; null where missing."""
    tables = read_tables(spark, source)
    previous = aggregate_by_name(tables, in_month(as_of, months_back=1)).alias(
        "previous"
    )
    current = aggregate_by_name(tables, in_month(as_of)).alias("current")
    return previous.join(current, "name_key", how).select(
        least("previous.name", "current.name").alias("name"),
        col("previous.amount").alias("previous_bill"),
        col("current.amount").alias("current_bill"),
    )


def previous_bills_compared(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Compare bills for names billed in the previous month, to identify newly inactive tenants."""
    return bills_side_by_side(spark, source, as_of, "left")


def current_bills_compared(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Compare bills for names billed in the ``as_of`` month, to identify newly active tenants."""
    return bills_side_by_side(spark, source, as_of, "right")
