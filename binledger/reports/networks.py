"""Graph reports on tenants and ids linked by shared containers, shared contacts and rekeys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct

from binledger.functions.money import total, total_or_zero
from binledger.operators.attribution import (
    get_container_users,
    is_unpaid,
    get_valid_links,
    pickup_totals,
    tenant_totals,
)
from binledger.operators.graph import (
    connected_components_from_groups,
    resolve_chains,
    find_nearest_sources,
)
from binledger.operators.skew import skew_join
from binledger.sources.feeds import target_row_id
from binledger.sources.scratch import stage
from binledger.sources.tables import Source, read_tables

LARGE_DEBT = Decimal("50000.00")


def shared_container_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tenant's connected component by shared containers, with its size and debt.

    All users of a container belong to the same component. A container's debt is attributed only
    to the user with the lowest id, so each pickup is counted once.
    """
    tables = read_tables(spark, source)
    users = stage(get_container_users(tables).select("company_id", "trash_can_id"))
    components = connected_components_from_groups(users.toDF("member", "group")).toDF(
        "id", "component"
    )
    debts = (
        users.groupBy("trash_can_id")
        .agg(F.min("company_id").alias("id"))
        .join(pickup_totals(tables.pickups.filter(is_unpaid())), "trash_can_id")
        .groupBy("id")
        .agg(total("debt").alias("debt"))
    )
    tenants = stage(
        tables["companies"]
        .select(col("company_id").alias("id"))
        .join(components, "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    component_totals = (
        tenants.join(debts, "id", "left")
        .groupBy("component")
        .agg(
            F.min("id").alias("group_id"),
            count("*").alias("group_size"),
            total_or_zero("debt").alias("group_debt"),
        )
    )
    return skew_join(tenants, component_totals, "component").drop("component")


def debtor_affiliates(
    spark: SparkSession, source: Source, debt_threshold: Decimal = LARGE_DEBT
) -> DataFrame:
    """Return tenants connected to a large debtor through shared contacts, with the hop count."""
    tables = read_tables(spark, source)
    debts = tenant_totals(tables, tables.pickups.filter(is_unpaid()))
    debtors = debts.filter(col("debt") >= debt_threshold).select(
        col("id").alias("member")
    )
    contacts = get_valid_links(tables, "contacts_companies", "companies", "contacts")
    memberships = contacts.select("company_id", "contact_id").toDF("member", "group")
    return find_nearest_sources(memberships, debtors).toDF("id", "hops", "debtor_id")


def resolve_rekey_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each rekeyed company or container id to its final id, flagging cycles.

    Only the first rekey request for an id is used, and the ids need not exist in any table.
    """
    rekeys = read_tables(spark, source)["master_changes"].filter(col("op") == "rekey")
    master_tables = ("companies", "trash_cans")
    requests = rekeys.select(
        "seq",
        "target",
        target_row_id(master_tables).alias("old"),
        target_row_id(master_tables, "new_").alias("new"),
    )
    edges = (
        requests.dropna()
        .groupBy("target", "old")
        .agg(min_by("new", "seq").alias("new"))
    )

    def build_node(id_column: str) -> Column:
        return struct("target", col(id_column).alias("id"))

    paths = resolve_chains(
        edges.select(build_node("old").alias("node"), build_node("new").alias("next"))
    )
    return paths.select(
        "node.target",
        col("node.id").alias("old_id"),
        col("end.id").alias("final_id"),
        col("hops").cast("int").alias("hops"),
        isnull("end").alias("loops"),
    )
