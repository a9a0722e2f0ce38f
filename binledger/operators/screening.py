"""Judging rows against the declared rules.

Rows are never dropped here. Each step gives a ``reason`` to the offending rows that have none yet,
so the order of the steps is the order of precedence and a row without a reason is accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from binledger.functions.dates import parse_date
from binledger.functions.text import fold_case_and_accents
from binledger.operators.skew import skew_join
from binledger.schema import TABLES, Field, Table
from binledger.sources.tables import Tables


class RuleViolation(ValueError):
    """A write that must succeed as a whole has an offending row; nothing was changed."""


class Fault(NamedTuple):
    """A rule on one column. ``found`` is true for the rows that break it."""

    column: str
    rule: str
    found: Column


def build_value_rules(table: Table, rows: DataFrame) -> list[Fault]:
    """The rules that can be tested on a row alone, for the columns that ``rows`` has."""
    types = dict(rows.dtypes)
    faults = []
    for field in table.leaf_fields():
        if field.name.partition(".")[0] not in types:
            continue
        sent_type = types.get(field.name, field.type)
        value = _strict_cast(table, field, sent_type)
        if sent_type != field.type:
            unreadable = (
                _raw_value(table, field, sent_type).isNotNull() & value.isNull()
            )
            faults.append(Fault(field.name, _conversion_rule(field), unreadable))
        if field.is_id:
            faults.append(
                Fault(field.name, "missing", is_applicable(field) & value.isNull())
            )
        if field.unsigned:
            faults.append(Fault(field.name, "negative", value < 0))
        if field.limit:
            faults.append(Fault(field.name, "too_long", length(value) > field.limit))
    return faults


def cast_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Convert columns to their declared types; a value that does not fit becomes null."""
    types = dict(rows.dtypes)
    loose = [
        field
        for field in table.fields
        if types.get(field.name, field.type) != field.type
    ]
    return rows.withColumns(
        {f.name: _strict_cast(table, f, types[f.name]) for f in loose}
    )


def is_applicable(field: Field) -> Column:
    """Whether the field has meaning in a row."""
    return col("link_type") == field.link_type if field.link_type else lit(True)


def parent_id(field: Field) -> Column:
    """The id that a row holds in ``field``; null where the field has no meaning."""
    return when(is_applicable(field), col(field.name))


def row_key(table: Table) -> Column:
    return col(table.key[0]) if len(table.key) == 1 else struct(*table.key)


def row_identifier_columns(table: Table) -> list[Column]:
    """``table_name`` and ``row_id``, by which a finding points to its row."""
    return [lit(table.name).alias("table_name"), col(table.columns[0]).alias("row_id")]


def normalise_unique_value(field: Field) -> Column:
    """The value by which a unique field collides: text ignores case and accents."""
    return (
        fold_case_and_accents(field.name) if field.type == "string" else col(field.name)
    )


def first_violation(faults: Iterable[Fault]) -> Column:
    """``<column>:<rule>`` of the first fault found in a row; null if it has none."""
    found = [when(fault.found, f"{fault.column}:{fault.rule}") for fault in faults]
    return coalesce(*found, lit(None).cast("string"))


def list_violations(
    rows: DataFrame, faults: Iterable[Fault], *shown: Column | str
) -> DataFrame:
    """One row of ``shown``, ``column_name`` and ``rule`` for each fault found, in a single pass."""
    faults = list(faults)
    findings = [
        when(
            f.found,
            struct(lit(f.column).alias("column_name"), lit(f.rule).alias("rule")),
        )
        for f in faults
    ]
    faulty = rows.filter(first_violation(faults).isNotNull())
    listed = faulty.select(*shown, inline(array(*findings)))
    return listed.filter(isnotnull("rule"))


def accepted(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(isnull("reason")).drop("reason")
        if "reason" in rows.columns
        else rows
    )


def reject(rows: DataFrame, reason: Column) -> DataFrame:
    """Give ``reason``, where it is not null, to the rows that have none yet."""
    earlier = ["reason"] if "reason" in rows.columns else []
    return rows.withColumn("reason", coalesce(*earlier, reason))


def reject_uncastable(table: Table, rows: DataFrame) -> DataFrame:
    """Refuse rows with a value that cannot be converted to its declared type."""
    faults = [
        fault
        for fault in build_value_rules(table, rows)
        if fault.rule.startswith("bad_")
    ]
    return reject(rows, first_violation(faults))


def reject_unknown(
    rows: DataFrame, value: Column, known: DataFrame, reason: str
) -> DataFrame:
    """Refuse rows whose non-null ``value`` is not in ``known``, one column of distinct values."""
    offends = isnotnull("_value") & isnull("_found")
    return reject(_join_lookup(rows, value, known), when(offends, reason)).drop(
        "_value", "_found"
    )


def reject_existing(
    rows: DataFrame, value: Column, taken: DataFrame, reason: str
) -> DataFrame:
    """Refuse rows whose ``value`` is in ``taken``, one column of distinct values."""
    offends = isnotnull("_found")
    return reject(_join_lookup(rows, value, taken), when(offends, reason)).drop(
        "_value", "_found"
    )


def reject_not_found(tables: Tables, name: str, rows: DataFrame) -> DataFrame:
    """Refuse rows that do not carry the key of a stored row of the table."""
    key = row_key(TABLES[name])
    rows = reject(rows, when(key.isNull(), "not_found"))
    return reject_unknown(rows, key, tables[name].select(key), "not_found")


def reject_orphans(
    tables: Tables, rows: DataFrame, fields: Iterable[Field], reason: str | None = None
) -> DataFrame:
    """Refuse rows that name a parent which ``tables`` does not hold."""
    for field in fields:
        parents = tables[field.parent].select(field.name)
        rows = reject_unknown(
            rows, parent_id(field), parents, reason or f"{field.name}:unknown"
        )
    return rows


def reject_duplicates(
    rows: DataFrame, values: Sequence[Column], order: Column, reason: str
) -> DataFrame:
    """Of the accepted rows that share any of ``values``, refuse all but the first by ``order``.

    All values are judged on the same rows: one that loses on one value still holds its others.
    Nulls never collide.
    """
    contenders = accepted(rows)
    for value in values:
        repeated = (
            contenders.filter(value.isNotNull())
            .groupBy(value.alias("_value"))
            .agg(F.min(order).alias("_first"), count("*").alias("_holders"))
            .filter(col("_holders") > 1)
        )
        rows = skew_join(rows.withColumn("_value", value), repeated, "_value", "left")
        rows = reject(rows, when(order > col("_first"), reason)).drop(*repeated.columns)
    return rows


def require_accepted(judged: DataFrame, action: str) -> DataFrame:
    """The rows without their ``reason``; raises :class:`RuleViolation` if any was refused."""
    if offenders := judged.filter(isnotnull("reason")).take(1):
        raise RuleViolation(f"cannot {action}: {offenders[0].asDict()}")
    return judged.drop("reason")


def require_distinct(rows: DataFrame, value: Column, action: str) -> None:
    """Raise :class:`RuleViolation` if two rows share ``value``."""
    counts = rows.groupBy(value.alias("value")).count()
    require_accepted(reject(counts, when(col("count") > 1, "duplicate")), action)


def require_columns(rows: DataFrame, known: Iterable[str], action: str) -> None:
    """Raise :class:`RuleViolation` for a column that would otherwise be silently ignored."""
    if unknown := sorted(set(rows.columns) - set(known)):
        raise RuleViolation(f"cannot {action}: unknown columns {unknown}")


def _join_lookup(rows: DataFrame, value: Column, values: DataFrame) -> DataFrame:
    marked = values.toDF("_value").withColumn("_found", lit(True))
    return skew_join(rows.withColumn("_value", value), marked, "_value", "left")


def _raw_value(table: Table, field: Field, sent_type: str) -> Column:
    value = col(field.name)
    if table.null_text and sent_type == "string":
        return when(value != table.null_text, value)
    return value


def _strict_cast(table: Table, field: Field, sent_type: str) -> Column:
    """Stricter than a cast, which reads 2 as true, trims spaces and accepts partial dates."""
    if sent_type == field.type:
        return col(field.name)
    value = _raw_value(table, field, sent_type)
    if field.type == "boolean":
        bit = value.cast("string")
        return when(bit.isin("0", "1"), bit == "1")
    if field.type == "date" and sent_type == "string":
        return parse_date(value)
    if field.type.startswith("decimal") and sent_type == "string":
        precision, scale = map(
            int, field.type.removeprefix("decimal(").rstrip(")").split(",")
        )
        digits = rf"\A-?[0-9]{{1,{precision - scale}}}(\.[0-9]{{1,{scale}}})?\z"
        value = when(value.rlike(digits), value)
    return value.try_cast(field.type)


def _conversion_rule(field: Field) -> str:
    rules = {"boolean": "bad_bit", "date": "bad_date", "decimal": "bad_amount"}
    return rules.get(field.type.partition("(")[0], "bad_value")
