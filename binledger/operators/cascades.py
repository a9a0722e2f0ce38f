"""Cascade deletes and primary key updates to referencing rows.

Cascades are one level deep, because no affected foreign key column is itself referenced by another
table. They do not apply write rules: nothing is repriced and audit timestamps are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from binledger.operators.screening import (
    parent_id,
    reject,
    reject_not_found,
    reject_duplicates,
    reject_existing,
    require_accepted,
)
from binledger.operators.skew import skew_join
from binledger.schema import TABLES, Field
from binledger.sources.scratch import stage
from binledger.sources.tables import Tables, union_all


def get_existing_keys(tables: Tables, name: str, keys: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that exist in the table."""
    key = TABLES[name].key
    return keys.select(key).distinct().join(tables[name].select(key), key, "left_semi")


def delete_blockers(tables: Tables, name: str, keys: DataFrame) -> DataFrame | None:
    """Return child rows that block deleting ``keys``, with ``table_name`` and parent ``row_id``.

    Returns ``None`` if no foreign key restricts deletes from the table.
    """
    ids = get_existing_keys(tables, name, keys)
    blockers = [
        skew_join(
            _with_parent_id(tables[child], field),
            ids.toDF("_parent"),
            "_parent",
            "left_semi",
        )
        .withColumnRenamed("_parent", "row_id")
        .withColumn("table_name", lit(child))
        for child, field in tables.children(name)
        if field.restricts
    ]
    return union_all(blockers) if blockers else None


def delete_cascade(tables: Tables, name: str, keys: DataFrame) -> Tables:
    """Delete the rows with these keys and their child rows; raise ``RuleViolation`` if blocked.

    Keys missing from the table are ignored, so orphaned rows that reference them are kept.
    """
    tables.held_definition(name)
    keys_to_delete = stage(get_existing_keys(tables, name, keys))
    if (blockers := delete_blockers(tables, name, keys_to_delete)) is not None:
        require_accepted(
            blockers.withColumn("reason", lit("in use")), f"delete from {name}"
        )
    return without_rows(tables, name, keys_to_delete)


def without_rows(tables: Tables, name: str, keys_to_delete: DataFrame) -> Tables:
    """Cascade a delete without validation. Keys must exist, be distinct and have no blockers."""
    remaining = {name: tables[name].join(keys_to_delete, TABLES[name].key, "left_anti")}
    for child, field in tables.children(name):
        if not field.restricts:
            child_df = _with_parent_id(tables[child], field)
            remaining[child] = skew_join(
                child_df, keys_to_delete.toDF("_parent"), "_parent", "left_anti"
            )
    return tables.replace(
        {n: df.select(tables[n].columns) for n, df in remaining.items()}
    )


def validate_rekeys(tables: Tables, name: str, requests: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on the ``(seq, <id>, new_<id>)`` requests that cannot be applied.

    The whole batch is validated against the existing ids, so requests cannot be chained.
    """
    key = TABLES[name].serial
    old_id, new_id = col(key), col(f"new_{key}")
    validated = reject_not_found(tables, name, requests)
    validated = reject(validated, when(new_id.isNull() | (new_id < 0), "bad_id"))
    validated = reject_existing(validated, new_id, tables[name].select(key), "bad_id")
    return reject_duplicates(stage(validated), [old_id, new_id], col("seq"), "conflict")


def rekey_cascade(tables: Tables, name: str, mapping: DataFrame) -> Tables:
    """Apply and cascade an ``(<id>, new_<id>)`` mapping; raise ``RuleViolation`` on a collision.

    Ids missing from the table are ignored.
    """
    key = TABLES[name].serial
    pairs = (
        mapping.select(key, f"new_{key}")
        .distinct()
        .join(tables[name], key, "left_semi")
    )
    requests = pairs.withColumn("seq", struct(key, f"new_{key}"))
    accepted = require_accepted(
        stage(validate_rekeys(tables, name, requests)), f"rekey {name}"
    )
    return apply_rekeys(tables, name, accepted)


def apply_rekeys(tables: Tables, name: str, mapping: DataFrame) -> Tables:
    """Apply and cascade an ``(<id>, new_<id>)`` mapping that is known to have no collisions."""
    id_field = next(field for field in TABLES[name].fields if field.serial)
    new_ids = mapping.select(id_field.name, f"new_{id_field.name}").toDF(
        "_parent", "_new"
    )
    return tables.replace(
        {
            table: skew_join(
                _with_parent_id(tables[table], field), new_ids, "_parent", "left"
            )
            .withColumn(field.name, coalesce("_new", field.name))
            .select(tables[table].columns)
            for table, field in [(name, id_field), *tables.children(name)]
        }
    )


def _with_parent_id(df: DataFrame, field: Field) -> DataFrame:
    return df.withColumn("_parent", parent_id(field))
