"""Jobs that apply inserts and updates from ``master_changes`` to the master tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    substring_index,
    when,
)

from binledger.functions.money import total, total_or_zero
from binledger.operators.attribution import is_unpaid, join_tenants, join_company_links
from binledger.operators.inserts import prepare_inserts, validate_inserts
from binledger.operators.ordered import OrderedScan, preceding_sum
from binledger.operators.pricing import get_tariffs
from binledger.operators.screening import accepted
from binledger.operators.skew import skew_join
from binledger.operators.updates import (
    apply_updates,
    editable_columns,
    get_original_rows,
    validate_updates,
    get_journalled_updates,
    trace_updates,
    with_history_for_late_updates,
)
from binledger.schema import AUDIT_COLUMNS, CONTAINERS, ORIGINAL_TABLES, TABLES
from binledger.sources.feeds import record, get_pending_master_changes
from binledger.sources.scratch import stage
from binledger.sources.tables import (
    Source,
    Tables,
    next_state,
    read_tables,
    run_concurrently,
    union_all,
)


def insert_waste_types(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Insert new waste catalogue entries with generated ids, and return them."""
    inserted, _ = _insert(
        read_tables(spark, source), out_dir, "type_of_waste", ignored="waste_id"
    )
    return inserted


def insert_containers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Insert new containers, keeping supplied ids and assigning gapless ids to the rest.

    Returns every insert with its ``status``: ``inserted``, ``bad_reference`` for a missing or
    unknown category or workshop, or ``bad_id`` for a supplied id that is negative or in use.
    """
    tables = read_tables(spark, source)
    inserted, rejected = _insert(
        tables, out_dir, "trash_cans", ignored="updated_at", gapless=True
    )
    fk_columns = [field.name for field in CONTAINERS.foreign_keys]
    is_fk_violation = substring_index("reason", ":", 1).isin(fk_columns)
    status = when(is_fk_violation, "bad_reference").otherwise("bad_id")
    return union_all(
        [
            inserted.select(
                "seq", lit("inserted").alias("status"), *CONTAINERS.columns
            ),
            rejected.select("seq", status.alias("status")),
        ]
    )


def update_waste_types(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Update and return the waste catalogue. Updated entries always have a hazard class."""
    return _update(read_tables(spark, source), out_dir, "type_of_waste")


def update_containers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply workshop, volume and category changes, and return the containers.

    ``updated_at`` is set only when a value changes. Stored pickups are not repriced.
    """
    return _update(read_tables(spark, source), out_dir, "trash_cans")


def update_companies(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Update tenants and return their editable columns. No-op updates are not timestamped."""
    companies = _update(read_tables(spark, source), out_dir, "companies")
    editable = ["control_method", "short_name", "is_subsidiary"]
    return companies.select("company_id", *editable, *AUDIT_COLUMNS)


def update_prices(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Update and return the price list. Stored pickups are not repriced."""
    return _update(read_tables(spark, source), out_dir, "price_list")


def tariff_change_impact(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Apply the price changes, and return each tenant's debt before and after repricing.

    Marking a pickup as paid reprices it, so ``debt_after`` is what the tenant will be charged.
    """
    tables = read_tables(spark, source)
    new_tariffs = get_tariffs(
        tables.replace({"price_list": update_prices(spark, tables, out_dir)})
    )
    per_container = (
        skew_join(tables["coming_out"].filter(is_unpaid()), new_tariffs, "trash_can_id")
        .groupBy("trash_can_id")
        .agg(
            total("total_amount").alias("debt_before"),
            total("charge").alias("debt_after"),
            count_if(~col("total_amount").eqNullSafe(col("charge"))).alias("repriced"),
        )
    )
    per_company = (
        join_company_links(tables, per_container)
        .groupBy("company_id")
        .agg(
            total_or_zero("debt_before").alias("debt_before"),
            total_or_zero("debt_after").alias("debt_after"),
            F.sum("repriced").alias("repriced"),
        )
    )
    return join_tenants(tables, per_company).drop("short_name")


def container_history(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each container's category, volume and workshop.

    Version 1 is the original row. Every update that changes a value starts a new version, including
    invalid and pending updates. The table is fully overwritten, so reruns are idempotent.
    """
    tables = read_tables(spark, source)
    key = "trash_can_id"
    tracked_columns = ["category_id", "value", "workshop_id"]
    originals = get_original_rows(tables, "trash_cans", tracked_columns)
    pending = get_pending_master_changes(tables, "update", "trash_cans")
    updates = union_all([pending, *get_journalled_updates(tables, "trash_cans")])
    updates = stage(
        updates.select(key, "seq", "sent_at", "set_columns", *tracked_columns)
    )
    scan = OrderedScan(updates, [key], ["seq"])
    is_change = col("before") != col("after")
    traced = trace_updates(scan, originals, updates, key, tracked_columns)
    changes = scan.preceding(
        traced, earlier=preceding_sum(is_change.cast("int"))
    ).filter(is_change)

    # Each change emits a row closing one version and a row opening the next, merged by version.
    version = explode(array(col("earlier") + 1, col("earlier") + 2))
    opens_version = col("version") == col("earlier") + 2
    boundaries = changes.withColumn("version", version).select(
        key,
        "version",
        *(
            when(opens_version, col("after")[name]).alias(name)
            for name in tracked_columns
        ),
        when(opens_version, col("sent_at")).alias("valid_from"),
        when(~opens_version, col("sent_at")).alias("valid_to"),
    )
    history = (
        union_all([boundaries, originals.withColumn("version", lit(1))])
        .groupBy(key, "version")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*tracked_columns, "valid_from", "valid_to")
            )
        )
    )
    with next_state(tables, out_dir) as draft:
        return draft.replace("container_history", history)


def _insert(
    tables: Tables, out_dir: str | None, name: str, ignored: str, gapless: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Publish a master table's pending inserts, and return the inserted and rejected rows."""
    messages = get_pending_master_changes(tables, "insert", name).withColumn(
        "message", struct("*")
    )
    validated = stage(
        validate_inserts(tables, name, messages.drop(ignored), col("sent_at"))
    )
    inserted = prepare_inserts(tables, name, accepted(validated), gapless)
    inserted = stage(inserted.select("seq", *TABLES[name].columns))
    with next_state(tables, out_dir, f"insert {name}") as draft:
        run_concurrently(
            [
                partial(draft.append, name, inserted.drop("seq")),
                partial(
                    record,
                    draft,
                    "master_changes",
                    validated.select("message.*", "reason"),
                ),
            ]
        )
    return inserted, validated.filter(isnotnull("reason"))


def _update(tables: Tables, out_dir: str | None, name: str) -> DataFrame:
    """Publish a master table's pending updates, and return the updated table.

    Each row is snapshotted before its first update, so its history can be rebuilt from the journal.
    """
    table = tables.definition(name)
    validated = validate_updates(
        tables, name, get_pending_master_changes(tables, "update", name)
    )
    with next_state(tables, out_dir, f"update {name}") as draft:
        journal = record(draft, "master_changes", validated)
        target_rows = tables[name].join(
            journal.select(table.key).distinct(), table.key, "left_semi"
        )
        originals = target_rows.select(*table.key, *editable_columns(table, journal))
        if ORIGINAL_TABLES[name] in tables:
            originals = originals.join(
                tables[ORIGINAL_TABLES[name]], table.key, "left_anti"
            )

        def write_master_table() -> DataFrame:
            updates = with_history_for_late_updates(tables, name, accepted(journal))
            return draft.replace(name, apply_updates(tables, name, updates))

        return run_concurrently(
            [
                write_master_table,
                partial(draft.append, ORIGINAL_TABLES[name], originals),
            ]
        )[0]
