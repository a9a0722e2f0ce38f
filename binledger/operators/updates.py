"""Partial updates of stored rows by key.

An update has the row's key, a sequence number ``seq``, a ``sent_at`` and a ``set_columns`` list. It
sets only the listed columns, possibly to null. To distinguish "set to null" from "unchanged", each
value is wrapped in a single-field struct that is itself null if the column was not sent.

An update may arrive after others with a higher ``seq`` have been applied. Those are then replayed
with an ``is_applied`` flag: they are not applied twice, but they prevent the late update from
overwriting newer values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from binledger.functions.dates import TimestampLike, to_timestamp_column
from binledger.operators.inserts import apply_write_rules
from binledger.operators.ordered import OrderedScan, preceding_last
from binledger.operators.screening import (
    accepted,
    normalise_unique_value,
    first_violation,
    reject,
    reject_not_found,
    reject_unknown,
    require_accepted,
    require_columns,
    require_distinct,
    row_key,
    cast_to_schema,
    build_value_rules,
)
from binledger.operators.skew import skew_join
from binledger.schema import ORIGINAL_TABLES, Table
from binledger.sources.feeds import get_processed_messages, is_change
from binledger.sources.scratch import stage, stage_if_large
from binledger.sources.sieve import bloom_join
from binledger.sources.tables import TableDelta, Tables, union_all

# Columns that an update can change but never clear: a null leaves the stored value unchanged.
_NON_CLEARABLE_COLUMNS = {"hazard_class"}


def is_sent(column: str) -> Column:
    return coalesce(array_contains("set_columns", column), lit(False))


def sent_value(column: str) -> Column:
    """Return the update's value for ``column`` wrapped in a struct, or null if it is not set."""
    is_set = (
        is_sent(column) & isnotnull(column)
        if column in _NON_CLEARABLE_COLUMNS
        else is_sent(column)
    )
    return when(is_set, struct(col(column).alias("value")))


def effective_value(wrapped_value: Column, stored: Column) -> Column:
    """Unwrap the update's value if present, otherwise return the stored value."""
    return when(wrapped_value.isNotNull(), wrapped_value["value"]).otherwise(stored)


def validate_updates(tables: Tables, table_name: str, updates: DataFrame) -> DataFrame:
    """Reject an entire update if its key is not found or any of its values violates a rule."""
    return reject_invalid_values(
        tables, table_name, reject_not_found(tables, table_name, updates)
    )


def reject_invalid_values(
    tables: Tables, table_name: str, updates: DataFrame
) -> DataFrame:
    """Reject updates that set a value invalid for its declared type, or an unknown foreign key."""
    table = tables.definition(table_name)
    editable_cols = editable_columns(table, updates)
    rules = [
        rule._replace(found=is_sent(column) & rule.found)
        for rule in build_value_rules(table, updates)
        if (column := rule.column.partition(".")[0]) in editable_cols
    ]
    validated_df = reject(updates, first_violation(rules))
    for field in table.foreign_keys:
        if field.name in editable_cols:
            value = when(is_sent(field.name), col(field.name))
            parent_df = tables[field.parent].select(field.name)
            validated_df = reject_unknown(
                validated_df, value, parent_df, f"{field.name}:unknown"
            )
    return validated_df


def editable_columns(table: Table, updates: DataFrame) -> list[str]:
    return [
        name
        for name in table.columns
        if name in updates.columns and name not in table.key
    ]


def trace_updates(
    scan: OrderedScan,
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Return each update of a stored row with ``before`` and ``after`` structs of ``columns``."""
    original_df = stored.select(key, struct(*columns).alias("_stored"))
    previous_values = {
        f"_earlier_{name}": preceding_last(sent_value(name)) for name in columns
    }
    before = [
        effective_value(col(f"_earlier_{c}"), col("_stored")[c]).alias(c)
        for c in columns
    ]
    after = [effective_value(sent_value(c), col("before")[c]).alias(c) for c in columns]
    return (
        scan.preceding(skew_join(updates, original_df, key), **previous_values)
        .withColumn("before", struct(*before))
        .withColumn("after", struct(*after))
        .drop("_stored", *previous_values)
    )


def set_updated_at_on_change(
    table: Table, stored: DataFrame, updates: DataFrame
) -> DataFrame:
    """Set ``updated_at`` to ``sent_at`` on each update that changes a value, in ``seq`` order.

    An update that sets ``updated_at`` explicitly keeps its own timestamp.
    """
    (key,) = table.key
    columns = [
        name for name in editable_columns(table, updates) if name != "updated_at"
    ]
    if not columns:
        return updates
    traced_df = trace_updates(
        OrderedScan(updates, [key], ["seq"]), stored, updates, key, columns
    )
    needs_timestamp = (col("before") != col("after")) & ~is_sent("updated_at")
    explicit_timestamp = col("updated_at") if "updated_at" in updates.columns else None
    new_set_columns = when(needs_timestamp, array_append("set_columns", "updated_at"))
    return traced_df.withColumns(
        {
            "updated_at": when(needs_timestamp, col("sent_at")).otherwise(
                explicit_timestamp
            ),
            "set_columns": new_set_columns.otherwise(col("set_columns")),
        }
    )


def collapse_updates(
    updates: DataFrame, key: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the update count, latest value per column and ``aggregates``.

    This is a plain aggregation, so a key with many updates is reduced before the shuffle.
    """
    is_new = isnull("is_applied") if "is_applied" in updates.columns else lit(True)
    latest_aggs = []
    for name in columns:
        seq = when(sent_value(name).isNotNull(), col("seq"))
        # A late update can affect which already applied update was the last to modify the row.
        max_eligible_seq = F.max(seq if name == "updated_at" else when(is_new, seq))
        latest_aggs.append(max_by(name, seq).alias(f"_new_{name}"))
        latest_aggs.append((max_eligible_seq == F.max(seq)).alias(f"_sets_{name}"))
    return updates.groupBy(*key).agg(
        count_if(is_new).alias("updates"), *latest_aggs, *aggregates
    )


def build_patched_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Build each column's final value for stored rows joined to :func:`collapse_updates` output."""
    return {
        c: when(col(f"_sets_{c}"), col(f"_new_{c}")).otherwise(col(c)) for c in columns
    }


def get_original_rows(
    tables: Tables, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the key and ``columns`` of each master table row as they were before any update."""
    key = tables.definition(table_name).key
    stored = tables[table_name].select(*key, *columns)
    if ORIGINAL_TABLES[table_name] not in tables:
        return stored
    original_df = tables[ORIGINAL_TABLES[table_name]].select(
        *key, struct(*columns).alias("_original")
    )
    original_values = coalesce("_original", struct(*columns))
    return stored.join(original_df, key, "left").select(
        *key, *(original_values[c].alias(c) for c in columns)
    )


def get_journalled_updates(tables: Tables, table_name: str) -> list[DataFrame]:
    """Return journalled updates, accepted or rejected, since the :func:`get_original_rows` state."""
    if ORIGINAL_TABLES[table_name] not in tables:
        return []
    updates = get_processed_messages(
        tables, "master_changes", is_change("update", table_name)
    )
    return [
        skew_join(
            updates,
            tables[ORIGINAL_TABLES[table_name]],
            tables.definition(table_name).key,
            "left_semi",
        )
    ]


def with_history_for_late_updates(
    tables: Tables, table_name: str, updates: DataFrame
) -> DataFrame:
    """Add all previously applied updates for each master table row with a late-arriving update."""
    key = tables.definition(table_name).key
    for applied_df in map(accepted, get_journalled_updates(tables, table_name)):
        max_seq_df = applied_df.groupBy(key).agg(F.max("seq").alias("newest"))
        min_seq_df = updates.groupBy(key).agg(F.min("seq").alias("oldest"))
        late_keys_df = stage(
            min_seq_df.join(max_seq_df, key).filter("oldest < newest").select(key)
        )
        replay_df = skew_join(applied_df, late_keys_df, key, "left_semi").withColumn(
            "is_applied", lit(True)
        )
        updates = union_all([updates, stage(replay_df)])
    return updates


def build_update_delta(
    tables: Tables, table_name: str, updates: DataFrame
) -> TableDelta:
    """Build a delta with the new and old versions of rows matched by the accepted ``updates``."""
    table = tables.definition(table_name)
    stored = tables[table_name]
    if "updated_at" in table.columns:
        updates = set_updated_at_on_change(
            table, _get_starting_rows(tables, table_name, updates), updates
        )
    columns = editable_columns(table, updates)
    collapsed_df = stage_if_large(collapse_updates(updates, table.key, columns))
    matched_df = bloom_join(stored, collapsed_df, table.key).withColumn(
        "_was", struct(*stored.columns)
    )
    matched_df = matched_df.withColumns(build_patched_columns(columns)).select(
        *stored.columns, "_was"
    )
    matched_df = stage(apply_write_rules(tables, table_name, matched_df))
    return TableDelta(table_name, matched_df.drop("_was"), matched_df.select("_was.*"))


def apply_updates(tables: Tables, table_name: str, updates: DataFrame) -> DataFrame:
    """Return the full table with the accepted ``updates`` applied; other rows are unchanged."""
    return tables.amend(build_update_delta(tables, table_name, updates))[table_name]


def _get_starting_rows(
    tables: Tables, table_name: str, updates: DataFrame
) -> DataFrame:
    """Return the state of each row before the earliest of its ``updates``."""
    if "is_applied" not in updates.columns:
        return tables[table_name]
    table = tables.definition(table_name)
    replay_keys_df = updates.filter("is_applied").select(table.key).distinct()
    original_df = tables[ORIGINAL_TABLES[table_name]].join(
        replay_keys_df, table.key, "left_semi"
    )
    current_df = (
        tables[table_name]
        .select(original_df.columns)
        .join(replay_keys_df, table.key, "left_anti")
    )
    return original_df.unionByName(current_df)


def update_rows(
    tables: Tables, table_name: str, changes_df: DataFrame, now: TimestampLike
) -> Tables:
    """Update rows by key atomically; any invalid row raises ``RuleViolation``.

    ``changes_df`` has one row per table key, with the columns to set; a null sets the column to null.
    Keys that do not exist in the table are ignored.
    """
    table = tables.held_definition(table_name)
    action = f"update {table_name}"
    require_columns(changes_df, table.columns, action)
    require_distinct(changes_df, row_key(table), action)
    columns = editable_columns(table, changes_df)
    updates = changes_df.join(tables[table_name], table.key, "left_semi").withColumns(
        {
            "seq": lit(1),
            "sent_at": to_timestamp_column(now),
            "set_columns": lit(columns),
        }
    )
    validated_df = stage(reject_invalid_values(tables, table_name, updates))
    updates = cast_to_schema(table, require_accepted(validated_df, action))
    updated_tables = tables.amend(build_update_delta(tables, table_name, updates))
    updated_df = updated_tables[table_name]
    for field in table.fields:
        if field.unique and field.name in columns:
            value = normalise_unique_value(field).alias("value")
            matched_df = skew_join(
                updated_df.select(value), updates.select(value).distinct(), "value"
            )
            require_distinct(matched_df, col("value"), action)
    return updated_tables
