"""Spark SQL temporary views for the tables, company profiles and monthly bills."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from binledger.functions.dates import AsOf
from binledger.reports.billing import monthly_bills
from binledger.reports.tenants import company_profiles
from binledger.schema import BILLING_DAY, TABLES
from binledger.sources.tables import Source, Tables, read_tables

CALL_LIST_SQL = """
    SELECT bills.id, bills.short_name, bills.bill,
           coalesce(people.recipients, 0) AS recipients, people.contract, people.contact_num
    FROM companies_bill AS bills
    LEFT JOIN (
        SELECT id, contract, count(*) AS recipients, min(contact_num) AS contact_num
        FROM companies_info
        GROUP BY id, contract
    ) AS people ON people.id = bills.id
"""


def register_views(tables: Tables, as_of: AsOf = BILLING_DAY) -> None:
    """Create or replace a temporary view for each table, ``companies_info`` and ``companies_bill``.

    Views are not materialised. With ``as_of=current_date()``, bills use the date at query time.
    """
    for name in TABLES:
        # A dataset may omit tables, especially the feeds and their journals.
        with suppress(KeyError):
            tables[name].createOrReplaceTempView(name)
    company_profiles(tables.spark, tables).createOrReplaceTempView("companies_info")
    monthly_bills(tables.spark, tables, as_of).createOrReplaceTempView("companies_bill")


def run_sql(
    spark: SparkSession,
    source: Source,
    statement: str = "SELECT * FROM companies_bill",
    as_of: AsOf = BILLING_DAY,
) -> DataFrame:
    """Run a Spark SQL statement against the registered tables and views."""
    register_views(read_tables(spark, source), as_of)
    return spark.sql(statement)


def query_registered_views(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each bill for the month with its recipient count and first contact number."""
    return run_sql(spark, source, CALL_LIST_SQL, as_of)
