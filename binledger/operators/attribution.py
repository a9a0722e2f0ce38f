"""Attribute pickups to the tenants that pay for them.

A pickup references only its container. It is attributed in full to every existing company linked to
that container, so a shared container is billed to each of its users and an unlinked one to nobody.

Pickups are pre-aggregated per container before any join. Partial aggregation reduces even a hot
container to a few rows per scan task, and the link join fans out totals instead of pickups. Every
aggregation here computes all standard measures; the optimiser prunes those a report does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from binledger.functions.money import TOTAL_TYPE
from binledger.operators.skew import skew_join
from binledger.schema import RECYCLABLE_CATEGORIES, TABLES
from binledger.sources.tables import Tables

_PICKUP_MEASURES = (
    "count(*) AS pickups",
    "count_if(total_amount IS NULL) AS unpriced",
    "count_if(NOT is_paid) AS unpaid_pickups",
    "sum(total_amount) AS amount",
    "sum(total_amount) FILTER (WHERE NOT is_paid) AS debt",
    "min(dump_date) AS first_date",
    "max(dump_date) AS last_date",
)
_COMBINED_MEASURES = (
    *(f"sum({name}) AS {name}" for name in ("pickups", "unpriced", "unpaid_pickups")),
    *(
        f"cast(sum({name}) AS {TOTAL_TYPE}) AS {name}"
        for name in ("amount", "debt", "volume")
    ),
    "min(first_date) AS first_date",
    "max(last_date) AS last_date",
)


def is_unpaid() -> Column:
    """Return a predicate for unpaid pickups; rows with a null ``is_paid`` are excluded."""
    return ~col("is_paid")


def is_recyclable(category_range: tuple[int, int] = RECYCLABLE_CATEGORIES) -> Column:
    return col("category_id").between(*category_range)


def containers(tables: Tables) -> DataFrame:
    return tables["trash_cans"].select(
        "trash_can_id", "category_id", "value", "workshop_id"
    )


def get_valid_links(tables: Tables, name: str, *parents: str) -> DataFrame:
    """Return a link table's distinct, non-null id pairs whose ids exist in ``parents``."""
    pairs = tables[name].select(TABLES[name].key).dropna()
    for parent in parents:
        pairs = filter_by_existing_parent(tables, pairs, parent)
    return pairs.distinct()


def filter_by_existing_parent(
    tables: Tables, rows: DataFrame, parent: str
) -> DataFrame:
    """Keep the rows whose foreign key exists in the ``parent`` table."""
    key = TABLES[parent].serial
    return skew_join(rows, tables[parent].select(key), key, "left_semi")


def get_container_users(tables: Tables) -> DataFrame:
    """Return the distinct container-company links for which both sides exist."""
    return get_valid_links(tables, "trash_cans_companies", "trash_cans", "companies")


def pickup_totals(pickups: DataFrame, *by: str) -> DataFrame:
    """Aggregate the counts, amounts and date range of ``pickups`` per container id and ``by``."""
    return pickups.groupBy("trash_can_id", *by).agg(*map(expr, _PICKUP_MEASURES))


def container_totals(tables: Tables, pickups: DataFrame, *by: str) -> DataFrame:
    """Return :func:`pickup_totals` for existing containers, with their attributes and ``volume``.

    The ``by`` columns must have low cardinality per container, such as month or day.
    """
    totals = pickup_totals(pickups, *by).join(containers(tables), "trash_can_id")
    return totals.withColumn("volume", (col("value") * col("pickups")).cast(TOTAL_TYPE))


def roll_up(totals: DataFrame, *by: str | Column) -> DataFrame:
    """Aggregate container totals to a coarser grain."""
    return totals.groupBy(*by).agg(*map(expr, _COMBINED_MEASURES))


def join_company_links(tables: Tables, per_container: DataFrame) -> DataFrame:
    """Fan out each container's rows to every linked ``company_id``, including orphaned ids."""
    name = "trash_cans_companies"
    return skew_join(
        get_valid_links(tables, name),
        per_container,
        "trash_can_id",
        sampled=tables[name],
    )


def join_tenants(tables: Tables, per_company: DataFrame) -> DataFrame:
    """Inner join to companies, adding ``short_name`` and renaming ``company_id`` to ``id``.

    Call this after aggregating, when even the largest tenant has too few rows to skew the join.
    """
    company_names = tables["companies"].select("company_id", "short_name")
    return per_company.join(company_names, "company_id").withColumnRenamed(
        "company_id", "id"
    )


def tenant_totals(tables: Tables, pickups: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``pickups`` per tenant (``id``, ``short_name``) and ``by``."""
    linked_totals = join_company_links(tables, container_totals(tables, pickups, *by))
    return join_tenants(tables, roll_up(linked_totals, "company_id", *by))


def monthly_tenant_totals(tables: Tables, pickups: DataFrame) -> DataFrame:
    """Return :func:`tenant_totals` per ``month``, excluding pickups with a null ``dump_date``."""
    return tenant_totals(tables, pickups.filter(col("dump_date").isNotNull()), "month")
