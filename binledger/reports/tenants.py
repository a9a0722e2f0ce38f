"""Tenant reports: company profiles, workshop occupancy and waste types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
)

from binledger.functions.money import coalesce_zero, total
from binledger.functions.text import fold_case_and_accents
from binledger.operators.attribution import (
    containers,
    get_valid_links,
    filter_by_existing_parent,
    join_company_links,
    pickup_totals,
)
from binledger.operators.id_sets import pack_ids, union_id_sets, unpack_ids
from binledger.operators.inserts import fill_default_hazard_class
from binledger.operators.skew import skew_join
from binledger.schema import TABLES
from binledger.sources.tables import Source, Tables, read_tables


def company_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per tenant and contact, with the tenant's leader and lease number.

    Tenants missing a leader, a lease or a contact are excluded; ``incomplete_profiles`` lists them.
    """
    tables = read_tables(spark, source)
    tenants = tables.nested_companies.filter(
        isnotnull("leader") & isnotnull("lease")
    ).select(
        "company_id",
        "short_name",
        "inn",
        "is_subsidiary",
        col("leader.full_name").alias("leader"),
        "leader.job_title",
        col("lease.num").alias("contract"),
    )
    contact_details = tables["contacts"].select(
        "contact_id",
        col("full_name").alias("contact"),
        col("tel_num").alias("contact_num"),
    )
    contacts = skew_join(
        get_valid_links(tables, "contacts_companies"), contact_details, "contact_id"
    )
    return (
        skew_join(contacts, tenants, "company_id")
        .select(*tenants.columns, "contact", "contact_num")
        .withColumnRenamed("company_id", "id")
        .orderBy("id", "contact_num", "contact")
    )


def workshop_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List tenants and the workshops they occupy, ordered by tenant name and then door number."""
    tables = read_tables(spark, source)
    tenant_workshops = skew_join(
        get_valid_links(tables, "workshops_companies"),
        tables["workshops"],
        "workshop_id",
    )
    tenant_names = tables["companies"].select("company_id", "short_name")
    return (
        skew_join(tenant_workshops, tenant_names, "company_id")
        .withColumn("name_key", fold_case_and_accents("short_name"))
        .orderBy("name_key", "number", "company_id", "workshop_id")
        .select("short_name", "number", "name")
    )


def tenant_dossier(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per tenant with its contacts, workshops, waste types, containers and debt."""
    tables = read_tables(spark, source)
    container_stats = containers(tables).join(
        pickup_totals(tables.pickups), "trash_can_id", "left"
    )
    usage = (
        join_company_links(tables, container_stats)
        .groupBy("company_id")
        .agg(
            count("*").alias("containers"),
            total("value").alias("capacity"),
            F.max("last_date").alias("last_pickup"),
            total("debt").alias("debt"),
        )
    )
    empty_array = array().cast("array<bigint>")
    id_array_columns = ("contact_ids", "workshop_ids", "waste_ids")
    return (
        tables.nested_companies.join(usage, "company_id", "left")
        .join(
            _collect_linked_ids(tables, "contacts_companies", "contacts"),
            "company_id",
            "left",
        )
        .join(
            _collect_linked_ids(tables, "workshops_companies", "workshops"),
            "company_id",
            "left",
        )
        .join(
            _collect_linked_ids(tables, "waste_companies", "type_of_waste"),
            "company_id",
            "left",
        )
        .select(
            col("company_id").alias("id"),
            "short_name",
            col("leader.full_name").alias("leader"),
            col("lease.num").alias("contract"),
            *(coalesce(name, empty_array).alias(name) for name in id_array_columns),
            coalesce("containers", lit(0)).alias("containers"),
            coalesce_zero("capacity").alias("capacity"),
            "last_pickup",
            coalesce_zero("debt").alias("debt"),
        )
    )


def _collect_linked_ids(
    tables: Tables, link_table: str, parent_table: str
) -> DataFrame:
    key = TABLES[parent_table].serial
    sorted_ids = sort_array(collect_list(key)).alias(f"{key}s")
    return (
        get_valid_links(tables, link_table, parent_table)
        .groupBy("company_id")
        .agg(sorted_ids)
    )


def workshop_hazard_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise tenant waste hazards and disposal requirements per workshop; class 1 is worst."""
    tables = read_tables(spark, source)
    occupants = get_valid_links(tables, "workshops_companies", "companies")
    declared_waste = filter_by_existing_parent(
        tables, tables["waste_companies"], "type_of_waste"
    )
    waste_id_sets = skew_join(
        occupants, pack_ids(declared_waste, "waste_id", by="company_id"), "company_id"
    )
    waste_types = fill_default_hazard_class(tables["type_of_waste"])
    hazards = (
        skew_join(
            unpack_ids(union_id_sets(waste_id_sets, "workshop_id"), "waste_id"),
            waste_types,
            "waste_id",
        )
        .groupBy("workshop_id")
        .agg(
            count("*").alias("waste_types"),
            F.min("hazard_class").alias("worst_class"),
            count_if("must_be_neutralized").alias("to_neutralize"),
            count_if(~col("can_be_buried")).alias("not_buriable"),
        )
    )
    tenant_counts = occupants.groupBy("workshop_id").agg(count("*").alias("tenants"))
    return (
        tables["workshops"]
        .select("workshop_id")
        .join(tenant_counts, "workshop_id", "left")
        .join(hazards, "workshop_id", "left")
        .fillna(0, ["tenants", "waste_types", "to_neutralize", "not_buriable"])
    )
