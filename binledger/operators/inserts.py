"""Insert rows, applying column defaults, id generation and write rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, isnull, lit, when

from binledger.functions.dates import TimestampLike, to_timestamp_column
from binledger.operators.ordered import preceding, preceding_sum
from binledger.operators.pricing import price_pickups
from binledger.operators.screening import (
    normalise_unique_value,
    first_violation,
    reject,
    reject_orphans,
    reject_duplicates,
    reject_existing,
    reject_uncastable,
    require_accepted,
    require_columns,
    require_distinct,
    row_key,
    cast_to_schema,
    build_value_rules,
)
from binledger.schema import AUDIT_COLUMNS, DEFAULT_HAZARD_CLASS, Table
from binledger.sources.scratch import stage
from binledger.sources.tables import TableDelta, Tables, union_all


def fill_default_hazard_class(waste_types: DataFrame) -> DataFrame:
    """Fill null ``hazard_class`` values with the default."""
    hazard_class = coalesce("hazard_class", lit(DEFAULT_HAZARD_CLASS))
    return waste_types.withColumn("hazard_class", hazard_class)


def apply_write_rules(tables: Tables, name: str, df: DataFrame) -> DataFrame:
    """Apply insert and update rules: price pickups and fill missing waste type hazard classes."""
    if name == "coming_out":
        return price_pickups(tables, df)
    if name == "type_of_waste":
        return fill_default_hazard_class(df)
    return df


def apply_defaults(table: Table, df: DataFrame, now: TimestampLike) -> DataFrame:
    """Fill omitted columns: audit timestamps with ``now``, others with their default or null.

    A column is omitted if it is missing from ``df`` or from the row's ``set_columns`` list, when
    present. Explicit nulls are preserved, and any non-null id counts as supplied.
    """
    fill_exprs = {}
    for field in table.fields:
        is_audit = field.name in AUDIT_COLUMNS
        default = (
            to_timestamp_column(now)
            if is_audit
            else lit(field.default).cast(field.type)
        )
        if field.name not in df.columns:
            fill_exprs[field.name] = default
        elif "set_columns" in df.columns and not field.serial:
            is_supplied = array_contains("set_columns", field.name)
            fill_exprs[field.name] = when(is_supplied, col(field.name)).otherwise(
                default
            )
    return df.withColumns(fill_exprs)


def get_max_id(key: str, *dfs: DataFrame) -> int:
    """Return the id high-water mark: the maximum ``key`` across ``dfs``, or 0 if there is none."""
    return union_all(df.select(key) for df in dfs).agg(F.max(key)).first()[0] or 0


def assign_ids(
    existing: DataFrame,
    df: DataFrame,
    key: str,
    gapless: bool = False,
    start: int | None = None,
) -> DataFrame:
    """Generate ids for rows with a null ``key``, in order of their positive, unique ``seq``.

    New ids exceed every existing or supplied id and are at least ``start``; pass it to avoid
    reusing the ids of deleted rows. Ids do not depend on partitioning. By default an id is the
    high-water mark plus ``seq``, which needs no shuffle; ``gapless`` assigns consecutive ids.
    """
    high_water_mark = get_max_id(key, existing, df)
    if start is not None:
        high_water_mark = max(high_water_mark, start - 1)
    if not gapless:
        return df.withColumn(
            key, coalesce(key, high_water_mark + col("seq").cast("bigint"))
        )
    numbered = preceding(
        df, [], ["seq"], _before=preceding_sum(isnull(key).cast("int"))
    )
    return numbered.withColumn(
        key, coalesce(key, high_water_mark + col("_before") + 1)
    ).drop("_before")


def reject_invalid_rows(
    tables: Tables, name: str, df: DataFrame, now: TimestampLike
) -> DataFrame:
    """Reject rows with an invalid value, a foreign key violation or a negative id.

    The result has all the table's columns, cast to the schema and with defaults applied.
    """
    table = tables.definition(name)
    validated = apply_defaults(
        table, cast_to_schema(table, reject_uncastable(table, df)), now
    )
    rules = [
        rule
        for rule in build_value_rules(table, validated)
        if rule.column != table.serial
    ]
    validated = reject_orphans(
        tables, reject(validated, first_violation(rules)), table.foreign_keys
    )
    if not table.serial:
        return validated
    return reject(validated, when(col(table.serial) < 0, f"{table.serial}:negative"))


def validate_inserts(
    tables: Tables, name: str, df: DataFrame, now: TimestampLike
) -> DataFrame:
    """Reject invalid rows, then those duplicating the key of a stored or lower-``seq`` row."""
    table = tables.definition(name)
    validated = reject_invalid_rows(tables, name, df, now)
    keys = [row_key(table)] if set(table.key) <= set(df.columns) else []
    keys += [normalise_unique_value(field) for field in table.fields if field.unique]
    for key in keys:
        validated = reject_existing(
            validated, key, tables[name].select(key).distinct(), "duplicate"
        )
    return (
        reject_duplicates(stage(validated), keys, col("seq"), "duplicate")
        if keys
        else validated
    )


def prepare_inserts(
    tables: Tables, name: str, df: DataFrame, gapless: bool = False
) -> DataFrame:
    """Prepare accepted rows for storage by assigning ids and applying write rules."""
    id_col = tables.definition(name).serial
    if id_col:
        df = assign_ids(tables[name], df, id_col, gapless)
    return apply_write_rules(tables, name, df)


def insert_rows(
    tables: Tables,
    name: str,
    df: DataFrame,
    now: TimestampLike,
    by_position: bool = False,
) -> Tables:
    """Append ``df`` atomically, raising ``RuleViolation`` if any row is invalid.

    ``df`` has a positive, unique ``seq`` for ordering, and any of the table's columns. With
    ``by_position``, names are ignored: ``seq`` comes first, then all columns in schema order.
    """
    table = tables.held_definition(name)
    action = f"insert into {name}"
    if by_position:
        df = df.toDF("seq", *table.columns)
    require_columns(df, ["seq", "set_columns", *table.columns], action)
    seq_violation = when(coalesce(col("seq") <= 0, lit(True)), "seq:not_positive")
    validated = stage(validate_inserts(tables, name, reject(df, seq_violation), now))
    require_distinct(validated, col("seq"), action)
    new_rows = prepare_inserts(tables, name, require_accepted(validated, action))
    return tables.amend(TableDelta(name, new_rows.select(table.columns)))
