"""Jobs that apply the deletes from ``master_changes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, struct

from binledger.operators import cascades
from binledger.operators.screening import accepted, reject_not_found, reject_existing
from binledger.schema import DELETE_BLOCKERS, NORMALISED_TABLES, TABLES
from binledger.sources.feeds import target_row_id, record, get_pending_master_changes
from binledger.sources.scratch import stage
from binledger.sources.tables import (
    Source,
    Tables,
    next_state,
    read_tables,
    save,
    get_release_tables,
    union_all,
)

# Master tables with ON DELETE CASCADE and ON DELETE RESTRICT semantics, respectively.
CASCADE_TABLES = ("companies", "contacts", "trash_cans")
RESTRICT_TABLES = ("workshops", "type_of_waste", "price_list")


def delete_cascade(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Cascade-delete companies, contacts and containers, and return row counts per table.

    Deleting a container deletes its pickups, including unpaid ones. Deleting a company deletes its
    leader, lease and links, but keeps its containers and their pickups.
    """
    tables = read_tables(spark, source)
    with next_state(tables, out_dir, "delete with dependants") as draft:
        journal_df = record(
            draft, "master_changes", _validate_deletes(tables, CASCADE_TABLES)
        )
        save(draft, _drop_deleted_rows(tables, journal_df, CASCADE_TABLES).unsaved)
    affected_tables = [
        table.name for table in NORMALISED_TABLES if table.name not in RESTRICT_TABLES
    ]
    marker_dfs = [
        spark.range(1).select(explode(lit(affected_tables)).alias("table_name"))
    ]
    for is_after, snapshot in ((False, tables), (True, get_release_tables(draft))):
        is_after_col = lit(is_after).alias("is_after")
        marker_dfs += [
            snapshot[name].select(lit(name).alias("table_name"), is_after_col)
            for name in affected_tables
        ]
    rows_before = count_if(~col("is_after"))
    rows_after = count_if("is_after")
    counts_df = (
        union_all(marker_dfs)
        .groupBy("table_name")
        .agg(rows_before, rows_before - rows_after, rows_after)
    )
    return counts_df.toDF("table_name", "rows_before", "rows_deleted", "rows_after")


def delete_blockers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested workshops, waste types and categories unless they are still referenced.

    Returns each requested row as ``deleted``, ``blocked`` or ``not_found``. Rows that block a
    delete are appended to the ``delete_blockers`` table.
    """
    tables = read_tables(spark, source)
    validated_df = stage(
        _validate_deletes(tables, RESTRICT_TABLES).withColumn(
            "row_id", target_row_id(RESTRICT_TABLES)
        )
    )
    blockers_df = union_all(
        cascades.delete_blockers(tables, name, _ids(validated_df, name)).withColumn(
            "target", lit(name)
        )
        for name in RESTRICT_TABLES
    )
    key_cols = ["target", "row_id"]
    with next_state(tables, out_dir, "delete unless in use") as draft:
        blockers_df = draft.append(DELETE_BLOCKERS, blockers_df)
        referenced_df = blockers_df.select(key_cols).distinct().select(struct(key_cols))
        validated_df = reject_existing(
            validated_df, struct(key_cols), referenced_df, "blocked"
        )
        journal_df = record(draft, "master_changes", validated_df)
        save(draft, _drop_deleted_rows(tables, journal_df, RESTRICT_TABLES).unsaved)
    is_container = col("table_name") == "trash_cans"
    counts_df = blockers_df.groupBy(key_cols).agg(
        count_if(is_container).alias("blocking_containers"),
        count_if(~is_container).alias("blocking_links"),
    )
    status = coalesce("reason", lit("deleted")).alias("status")
    requests_df = journal_df.select(
        "target", target_row_id(RESTRICT_TABLES).alias("row_id"), status
    )
    return requests_df.dropna().distinct().join(counts_df, key_cols, "left").fillna(0)


def _validate_deletes(tables: Tables, table_names: tuple[str, ...]) -> DataFrame:
    return union_all(
        reject_not_found(
            tables, name, get_pending_master_changes(tables, "delete", name)
        )
        for name in table_names
    )


def _ids(validated_df: DataFrame, table_name: str) -> DataFrame:
    accepted_df = accepted(validated_df).filter(col("target") == table_name)
    return accepted_df.select(TABLES[table_name].serial).distinct()


def _drop_deleted_rows(
    tables: Tables, validated_df: DataFrame, table_names: tuple[str, ...]
) -> Tables:
    for name in table_names:
        tables = cascades.without_rows(tables, name, _ids(validated_df, name))
    return tables
