"""Jobs that change ids and cascade the changes to every referencing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
)

from binledger.operators.cascades import validate_rekeys, apply_rekeys
from binledger.operators.screening import accepted, parent_id
from binledger.operators.skew import skew_join
from binledger.schema import MERGED_COMPANIES, TABLES
from binledger.sources.feeds import record, get_pending_master_changes
from binledger.sources.store import Draft
from binledger.sources.tables import (
    Source,
    Tables,
    next_state,
    read_tables,
    save,
    get_release_tables,
    union_all,
)

# Maps each count column in the merge report to its link table.
_LINK_COUNTS = {
    "containers": "trash_cans_companies",
    "workshops": "workshops_companies",
    "waste_types": "waste_companies",
    "contacts": "contacts_companies",
}


def rekey_companies(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Change company ids, and return every request with its ``status`` and updated link counts.

    The status is ``not_found``, ``bad_id``, ``conflict`` if an earlier request has the same old or
    new id, or otherwise ``applied``.
    """
    tables = read_tables(spark, source)
    with next_state(tables, out_dir, "rekey companies") as draft:
        journal = _record_rekeys(draft, tables, "companies")
        save(draft, apply_rekeys(tables, "companies", accepted(journal)).unsaved)
    count_columns = {
        "container_links": "trash_cans_companies",
        "other_links": "company_links",
    }
    applied = accepted(journal)
    for count_column, name in count_columns.items():
        link_counts = (
            tables[name].groupBy("company_id").agg(count("*").alias(count_column))
        )
        applied = applied.join(link_counts, "company_id", "left")
    status = coalesce("reason", lit("applied")).alias("status")
    return (
        union_all([applied, journal.filter(isnotnull("reason"))])
        .select("seq", "company_id", "new_company_id", status, *count_columns)
        .fillna(0, list(count_columns))
    )


def rekey_containers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Change container ids, cascade to links and pickups, and return the affected pickups."""
    tables = read_tables(spark, source)
    with next_state(tables, out_dir, "rekey containers") as draft:
        applied = accepted(_record_rekeys(draft, tables, "trash_cans"))
        save(draft, apply_rekeys(tables, "trash_cans", applied).unsaved)
    id_mapping = applied.select("trash_can_id", "new_trash_can_id")
    return skew_join(tables["coming_out"], id_mapping, "trash_can_id").select(
        "coming_out_id",
        col("trash_can_id").alias("old_trash_can_id"),
        col("new_trash_can_id").alias("trash_can_id"),
        "total_amount",
    )


def rekey_registers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Change company and container ids in one release, and return the links between them."""
    tables = rekeyed = read_tables(spark, source)
    with next_state(tables, out_dir, "rekey registers") as draft:
        for name in ("companies", "trash_cans"):
            applied = accepted(_record_rekeys(draft, tables, name))
            rekeyed = apply_rekeys(rekeyed, name, applied)
        save(draft, rekeyed.unsaved)
    return draft.read("trash_cans_companies")


def merge_duplicate_companies(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate companies by tax id, merging each group into the company with the smallest id.

    The survivor inherits all of the group's links, and the leader and lease of the first member
    that has one. ``merged_companies`` maps each merged id to its survivor. Returns one row per
    survivor.
    """
    tables = read_tables(spark, source)
    company_tax_ids = tables["companies"].select("company_id", "inn").dropna()
    tax_id_groups = company_tax_ids.groupBy("inn").agg(
        F.min("company_id").alias("survivor"), count("*").alias("holders")
    )
    members = skew_join(
        company_tax_ids, tax_id_groups.filter("holders > 1").drop("holders"), "inn"
    )
    with next_state(tables, out_dir, "merge companies") as draft:
        duplicates = members.filter(col("company_id") != col("survivor"))
        duplicates = draft.append(MERGED_COMPANIES, duplicates)
        flat_tables = tables.unnested()
        merged = {
            name: _merge_dependent_rows(flat_tables, name, duplicates)
            for name, _ in flat_tables.children("companies")
        }
        merged["companies"] = flat_tables["companies"].join(
            duplicates, "company_id", "left_anti"
        )
        save(draft, merged)
    return _summarise_survivors(get_release_tables(draft), duplicates)


def _record_rekeys(draft: Draft, tables: Tables, name: str) -> DataFrame:
    validated = validate_rekeys(
        tables, name, get_pending_master_changes(tables, "rekey", name)
    )
    return record(draft, "master_changes", validated)


def _merge_dependent_rows(
    tables: Tables, name: str, duplicates: DataFrame
) -> DataFrame:
    """Reassign a child table's rows to the surviving companies and deduplicate by key.

    Rows with an incomplete key cannot collide, so they are reassigned but not deduplicated.
    """
    table = TABLES[name]
    survivors = duplicates.select("company_id", "survivor")
    reassigned = skew_join(tables[name], survivors, "company_id", "left").withColumns(
        {
            "as_stored": struct(table.columns),
            "company_id": coalesce("survivor", "company_id"),
        }
    )
    company_key, *other_keys = map(parent_id, table.foreign_keys)
    has_full_key = company_key.isNotNull() & (
        coalesce(*other_keys).isNotNull() if other_keys else True
    )
    first_row = min_by(struct(table.columns), "as_stored").alias("row")
    deduplicated = (
        reassigned.filter(has_full_key)
        .groupBy(company_key, *other_keys)
        .agg(first_row)
        .select("row.*")
    )
    return deduplicated.unionByName(
        reassigned.filter(~has_full_key).select(table.columns)
    )


def _summarise_survivors(merged: Tables, duplicates: DataFrame) -> DataFrame:
    survivors = duplicates.groupBy("inn", "survivor").agg(
        sort_array(collect_list("company_id")).alias("merged_ids")
    )
    all_links = union_all(
        merged[name]
        .dropna(subset=TABLES[name].key)
        .select("company_id", lit(kind).alias("kind"))
        for kind, name in _LINK_COUNTS.items()
    )
    counts = all_links.groupBy("company_id").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in _LINK_COUNTS)
    )
    company_details = merged.nested_companies.select(
        "company_id",
        col("leader.full_name").alias("leader"),
        col("lease.num").alias("contract"),
    )
    return (
        survivors.withColumnRenamed("survivor", "company_id")
        .join(company_details, "company_id")
        .join(counts, "company_id", "left")
        .select("inn", "company_id", "merged_ids", "leader", "contract", *_LINK_COUNTS)
        .fillna(0, list(_LINK_COUNTS))
    )
