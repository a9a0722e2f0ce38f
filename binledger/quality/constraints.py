"""Data quality checks for declared table constraints, for data written without enforcing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, isnull, lit

from binledger.operators.pickup_feed import is_op, build_message_rules
from binledger.operators.screening import (
    normalise_unique_value,
    list_violations,
    parent_id,
    row_identifier_columns,
    build_value_rules,
)
from binledger.operators.skew import skew_join
from binledger.schema import COMPANY_LINKS, COMPANY_REQUESTS, NORMALISED_TABLES, Table
from binledger.sources.feeds import get_pending_messages
from binledger.sources.scratch import stage
from binledger.sources.sieve import bloom_join
from binledger.sources.sizes import is_small
from binledger.sources.tables import Source, Tables, read_tables, union_all


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each required id that is null."""
    tables = read_tables(spark, source)
    violations = []
    for table in _get_tables_to_check(tables):
        df = tables[table.name]
        not_null_rules = [
            rule for rule in build_value_rules(table, df) if rule.rule == "missing"
        ]
        violations.append(
            list_violations(
                df, not_null_rules, *row_identifier_columns(table), _linked_id(table)
            )
        )
    return union_all(violations).select(
        "table_name", "column_name", "row_id", "linked_id"
    )


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per domain violation: too long, negative, or an invalid bit or date.

    Company requests are also checked, except for string length.
    """
    tables = read_tables(spark, source)
    violations = []
    for table in _get_tables_to_check(tables, COMPANY_REQUESTS):
        df = tables[table.name]
        skipped_rule = "too_long" if table is COMPANY_REQUESTS else "missing"
        if rules := [
            rule for rule in build_value_rules(table, df) if rule.rule != skipped_rule
        ]:
            violations.append(
                list_violations(df, rules, *row_identifier_columns(table))
            )
    return union_all(violations)


def check_unique(
    spark: SparkSession, source: Source, serial_ids: bool = False
) -> DataFrame:
    """Return one row for each duplicated unique value or link pair, with its row count.

    Generated ids are skipped unless ``serial_ids`` is set; checking them shuffles the whole log.
    """
    tables = read_tables(spark, source)
    violations = []
    for table in _get_tables_to_check(tables):
        df = tables[table.name]
        for field in table.fields:
            if field.unique or (field.serial and serial_ids):
                violations.append(
                    _find_duplicates(
                        table,
                        df,
                        field.name,
                        [normalise_unique_value(field)],
                        field.name,
                    )
                )
        if not table.serial:
            company_fk, *other_fks = table.foreign_keys
            for field in other_fks or [company_fk]:
                key_columns = [
                    parent_id(fk) for fk in dict.fromkeys([company_fk, field])
                ]
                violations.append(_find_duplicates(table, df, field.name, key_columns))
    return union_all(violations)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row for each non-null foreign key with no matching parent row.

    To avoid shuffling a large table, check its distinct ids first, then fetch the few orphan rows.
    """
    tables = read_tables(spark, source)
    violations = []
    for table in _get_tables_to_check(tables):
        for field in table.foreign_keys:
            child_rows = (
                tables[table.name]
                .select(
                    *row_identifier_columns(table),
                    _linked_id(table),
                    parent_id(field).alias("missing_id"),
                )
                .dropna(subset="missing_id")
            )
            parent_keys = tables[field.parent].select(
                col(field.name).alias("missing_id")
            )
            orphans = _find_orphans(child_rows, parent_keys)
            violations.append(orphans.withColumn("column_name", lit(field.name)))
    output_columns = ["table_name", "column_name", "row_id", "linked_id", "missing_id"]
    return union_all(violations).select(output_columns)


def check_pickup_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Return all violations in pending pickup messages, so senders can fix them in one pass."""
    tables = read_tables(spark, source)
    messages = get_pending_messages(tables, "pickup_feed")

    def find_unknown_references(
        df: DataFrame, column: str, parent_table: str
    ) -> DataFrame:
        references = df.select("seq", column).dropna()
        orphans = skew_join(
            references, tables[parent_table].select(column), column, "left_anti"
        )
        rule = lit("unknown").alias("rule")
        return orphans.select("seq", lit(column).alias("column_name"), rule)

    return union_all(
        [
            list_violations(messages, build_message_rules(messages), "seq"),
            find_unknown_references(messages, "trash_can_id", "trash_cans"),
            find_unknown_references(
                messages.filter(is_op("update", "delete")),
                "coming_out_id",
                "coming_out",
            ),
        ]
    )


def _get_tables_to_check(tables: Tables, *extra_tables: Table) -> list[Table]:
    candidates = (*NORMALISED_TABLES, COMPANY_LINKS, *extra_tables)
    return [
        tables.definition(table.name) for table in candidates if table.name in tables
    ]


def _linked_id(table: Table) -> Column:
    """Return the non-company foreign key of a link table, or null for other tables."""
    linked_ids = [] if table.serial else map(parent_id, table.foreign_keys[1:])
    return coalesce(*linked_ids, lit(None).cast("bigint")).alias("linked_id")


def _find_duplicates(
    table: Table,
    df: DataFrame,
    column: str,
    key_columns: list[Column],
    display_column: str | None = None,
) -> DataFrame:
    """Return duplicated keys, each reported as its minimum ``display_column`` value if given."""
    key_parts = {f"part_{index}": part for index, part in enumerate(key_columns)}
    key_value = (
        F.min(display_column).cast("string")
        if display_column
        else concat_ws(":", *key_parts)
    )
    return (
        df.withColumns(key_parts)
        .dropna(subset=list(key_parts))
        .groupBy(*key_parts)
        .agg(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            key_value.alias("key_value"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .drop(*key_parts)
    )


def _find_orphans(child_rows: DataFrame, parent_keys: DataFrame) -> DataFrame:
    (key,) = parent_keys.columns
    if is_small(parent_keys) or is_small(child_rows):
        return skew_join(child_rows, parent_keys, key, "left_anti")
    # Use a left join: an anti join would be pushed below the distinct and shuffle every row.
    distinct_ids = (
        child_rows.select(key)
        .distinct()
        .join(parent_keys.withColumn("known", lit(True)), key, "left")
    )
    return bloom_join(
        child_rows, stage(distinct_ids.filter(isnull("known")).select(key)), [key]
    )
