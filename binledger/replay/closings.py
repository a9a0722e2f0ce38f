"""Deletes from master tables with immutable ids. Only unreferenced rows can be deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from binledger.operators.cascades import without_rows
from binledger.operators.ordered import preceding, preceding_sum
from binledger.operators.screening import (
    accepted,
    reject,
    reject_not_found,
    reject_duplicates,
)
from binledger.operators.skew import skew_join
from binledger.replay.timeline import is_change
from binledger.schema import CONTAINERS, TABLES, WASTE_LINKS, WORKSHOP_LINKS
from binledger.sources.feeds import target_row_id
from binledger.sources.scratch import stage
from binledger.sources.tables import Tables, union_all

FIXED_ID_TABLES = ("contacts", "workshops", "type_of_waste", "price_list")

_ROW_KEY = ["target", "id"]


def get_delete_requests(tables: Tables, changes: DataFrame) -> DataFrame:
    """Return ``(seq, turn, target, id)`` per delete, with a ``reason`` if the row is not stored."""
    validated = union_all(
        reject_not_found(tables, name, changes.filter(is_change(name, "delete")))
        for name in FIXED_ID_TABLES
    )
    row_id = target_row_id(FIXED_ID_TABLES).alias("id")
    return validated.select("seq", "turn", "target", row_id, "reason")


def get_link_references(tables: Tables, company_final_states: DataFrame) -> DataFrame:
    """Return reference count deltas for linked workshops and waste types.

    Each link contributes +1 at the start and -1 when its company is deleted.
    """
    deleted_companies = company_final_states.select(
        col("row").alias("company_id"), "deleted_at"
    ).dropna()
    deltas = []
    for table in (WORKSHOP_LINKS, WASTE_LINKS):
        field = table.foreign_keys[1]
        key_columns = [lit(field.parent).alias("target"), col(field.name).alias("id")]
        deleted_links = skew_join(tables[table.name], deleted_companies, "company_id")
        deltas.append(
            deleted_links.select(
                *key_columns, col("deleted_at").alias("turn"), lit(-1).alias("uses")
            )
        )
        deltas.append(tables[table.name].select(*key_columns, lit(1).alias("uses")))
    return union_all(deltas)


def get_container_references(versions: DataFrame) -> DataFrame:
    """Return reference count deltas for the workshops and categories of containers.

    Each container change contributes -1 for the old values and +1 for the new ones.
    """
    deltas = [
        struct(
            lit(field.parent).alias("target"),
            col(state)[field.name].alias("id"),
            lit(delta).alias("uses"),
        )
        for field in CONTAINERS.foreign_keys
        for state, delta in (("before", -1), ("after", 1))
    ]
    return versions.select("turn", inline(array(*deltas))).filter(isnotnull("id"))


def resolve_deletes(requests: DataFrame, references: DataFrame) -> DataFrame:
    """For each row, accept the first delete at which its running reference count is zero."""
    valid_requests = accepted(requests)
    deltas = references.groupBy(*_ROW_KEY, "turn").agg(F.sum("uses").alias("uses"))
    deltas = skew_join(
        deltas, valid_requests.select(_ROW_KEY).distinct(), _ROW_KEY, "left_semi"
    )
    running_counts = preceding(
        stage(union_all([valid_requests, deltas])),
        _ROW_KEY,
        ["turn"],
        in_use=preceding_sum("uses"),
    )
    validated = reject(
        running_counts.filter(isnotnull("seq")), when(col("in_use") > 0, "blocked")
    )
    validated = reject_duplicates(
        stage(validated), [struct(_ROW_KEY)], col("turn"), "not_found"
    )
    return union_all(
        [validated.select(requests.columns), requests.filter(isnotnull("reason"))]
    )


def apply_deletes(tables: Tables, deletes: DataFrame) -> Tables:
    """Apply the accepted deletes and cascade them to dependent rows."""
    for name in FIXED_ID_TABLES:
        deleted = accepted(deletes).filter(col("target") == name)
        tables = without_rows(
            tables, name, deleted.select(col("id").alias(TABLES[name].serial))
        )
    return tables


def reject_after_delete(
    messages: DataFrame,
    deletes: DataFrame,
    table_name: str,
    referenced_id: Column,
    reason: str,
) -> DataFrame:
    """Reject messages whose ``referenced_id`` was deleted from ``table_name`` at an earlier turn."""
    deleted = accepted(deletes).filter(col("target") == table_name).select("id", "turn")
    joined = skew_join(
        messages.withColumn("_id", referenced_id),
        deleted.toDF("_id", "_gone"),
        "_id",
        "left",
    )
    return reject(joined, when(col("_gone") < col("turn"), reason)).drop("_id", "_gone")
