"""Jobs that build the normalised dataset from raw tables and run the standard reports on it."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from binledger.functions.money import TOTAL_TYPE, total
from binledger.operators.inserts import apply_write_rules
from binledger.operators.pricing import get_tariffs
from binledger.operators.screening import (
    Fault,
    normalise_unique_value,
    first_violation,
    reject,
    reject_orphans,
    reject_duplicates,
    row_key,
    build_value_rules,
)
from binledger.operators.skew import skew_join
from binledger.plans.views import register_views
from binledger.reports import billing, debt, tenants, volumes
from binledger.schema import (
    BILLING_DAY,
    LOAD_ORDER,
    NORMALISED_TABLES,
    PICKUPS,
    REJECTED_TABLES,
    Table,
)
from binledger.sources.store import Division, Draft
from binledger.sources.tables import (
    BY_PICKUP_MONTH,
    FEED_ID_BASE,
    Source,
    Tables,
    next_state,
    read_tables,
    row_counts,
    save,
    run_concurrently,
    get_release_tables,
    union_all,
)

REJECTION_REASONS = ("invalid", "orphaned", "duplicate")

# Report columns that are summed in the summary of a full run; each report has at most one.
_TOTAL_COLUMNS = (
    "bill",
    "count_of_companies",
    "part",
    "difference",
    "sum_value",
    "total",
    "debt",
)


def build_site_dataset(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate and publish the thirteen tables, and return their row counts by load outcome.

    A row is rejected as ``invalid`` if a value does not fit its type, ``orphaned`` if a parent was
    not loaded, or ``duplicate`` if it shares a key with an earlier row. Rejected rows are written
    to ``refused_<table>``. Pickups are repriced and partitioned by month.
    """
    raw_tables = read_tables(spark, source)
    with next_state(raw_tables, out_dir, "build", rebuild=True) as draft:
        load_dataset(draft, raw_tables)
    return union_all(_count_load_outcomes(draft, table) for table in NORMALISED_TABLES)


def rebuild_and_report(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: date = BILLING_DAY,
) -> DataFrame:
    """Rebuild the dataset, register its views and write every standard report, as one release.

    Returns the row count and total of each report.
    """
    raw_tables = read_tables(spark, source)
    with next_state(raw_tables, out_dir, "build", rebuild=True) as draft:
        loaded_tables = load_dataset(draft, raw_tables)
        reports = standard_reports(loaded_tables, as_of)
        save(draft, reports)
    register_views(loaded_tables, as_of)
    return union_all(_summarise(name, draft.read(name)) for name in reports)


def standard_reports(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Return the two views and nine reports of the monthly run, keyed by name."""
    date_independent_reports = (
        tenants.company_profiles,
        tenants.workshop_directory,
        debt.unpaid_bills,
        debt.company_debt,
    )
    monthly_reports = (
        billing.monthly_bills,
        billing.pickup_frequency,
        billing.cost_share,
        billing.bill_change,
        volumes.top_workshop_tenants,
        volumes.recycling_ranking,
        volumes.workshop_volumes,
    )
    return {
        **{
            report.__name__: report(tables.spark, tables)
            for report in date_independent_reports
        },
        **{
            report.__name__: report(tables.spark, tables, as_of)
            for report in monthly_reports
        },
    }


def copy_dataset(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Publish the thirteen tables as is, without validation, and return their row counts."""
    tables = read_tables(spark, source)
    with next_state(tables, out_dir, rebuild=True) as draft:
        run_concurrently(
            partial(
                draft.replace,
                t.name,
                tables[t.name].select(t.columns),
                _get_partition_spec(t),
            )
            for t in NORMALISED_TABLES
        )
        draft.tables.pop("company_links", None)
    return row_counts(
        get_release_tables(draft), [table.name for table in NORMALISED_TABLES]
    )


def load_dataset(draft: Draft, raw_tables: Tables) -> Tables:
    """Load the thirteen tables into a draft, parents first, and return the draft's tables."""
    for group in LOAD_ORDER:
        parents = get_release_tables(draft)
        run_concurrently(
            partial(_load_table, draft, parents, t, raw_tables[t.name]) for t in group
        )
    draft.tables.pop("company_links", None)
    draft.notes.pop(FEED_ID_BASE, None)
    return get_release_tables(draft)


def _load_table(draft: Draft, parents: Tables, table: Table, rows: DataFrame) -> None:
    """Validate a table and write its accepted and rejected rows in a single pass.

    In tables without a serial id, identical rows are collapsed into one with a ``copies`` count.
    """
    if table.serial:
        rows = rows.select(*table.columns, lit(1).cast("bigint").alias("copies"))
    else:
        rows = rows.groupBy(table.columns).agg(count("*").alias("copies"))
    id_rules = [
        Fault(f.name, "negative", col(f.name) < 0) for f in table.fields if f.is_id
    ]
    violation = first_violation([*build_value_rules(table, rows), *id_rules])
    validated_df = reject(rows, when(violation.isNotNull(), "invalid"))
    if table is PICKUPS:
        validated_df = _price_or_reject(parents, validated_df)
    else:
        validated_df = reject_orphans(
            parents, validated_df, table.foreign_keys, "orphaned"
        )
        validated_df = apply_write_rules(
            parents, table.name, _reject_duplicate_rows(table, validated_df)
        )
    rejected_table = REJECTED_TABLES[table.name]
    destination = when(isnull("reason"), table.name).otherwise(rejected_table)
    columns = {
        table.name: table.columns,
        rejected_table: [*table.columns, "copies", "reason"],
    }
    draft.split(validated_df, destination, columns, _get_partition_spec(table))


def _price_or_reject(parents: Tables, pickups_df: DataFrame) -> DataFrame:
    """Price pickups and validate their containers in one join, as this is by far the largest table."""
    charges_df = get_tariffs(parents).select(
        "trash_can_id", "charge", lit(True).alias("is_known")
    )
    joined_df = skew_join(pickups_df, charges_df, "trash_can_id", "left")
    amount = when(isnull("reason"), col("charge")).otherwise(col("total_amount"))
    validated_df = reject(joined_df, when(isnull("is_known"), "orphaned"))
    return validated_df.withColumn("total_amount", amount).select(pickups_df.columns)


def _reject_duplicate_rows(table: Table, validated_df: DataFrame) -> DataFrame:
    if table.serial:
        unique_keys = [
            normalise_unique_value(field) for field in table.fields if field.unique
        ]
        return reject_duplicates(
            validated_df, unique_keys, col(table.serial), "duplicate"
        )
    if non_key_cols := [name for name in table.columns if name not in table.key]:
        nulls_last = struct(isnull(non_key_cols[0]).alias("is_blank"), *non_key_cols)
        validated_df = reject_duplicates(
            validated_df, [row_key(table)], nulls_last, "duplicate"
        )
    copies, reason = col("copies"), col("reason")
    first_copy = struct(lit(1).cast("bigint").alias("copies"), reason)
    duplicates = struct((copies - 1).alias("copies"), lit("duplicate").alias("reason"))
    unchanged = array(struct(copies, reason))
    outcomes = when(
        reason.isNull() & (copies > 1), array(first_copy, duplicates)
    ).otherwise(unchanged)
    return validated_df.select(*table.columns, inline(outcomes))


def _get_partition_spec(table: Table) -> Division | None:
    return BY_PICKUP_MONTH if table is PICKUPS else None


def _count_load_outcomes(draft: Draft, table: Table) -> DataFrame:
    amount = col("total_amount") if table is PICKUPS else lit(None).cast(TOTAL_TYPE)
    loaded_df = draft.read(table.name).select(
        lit(1).alias("copies"), amount.alias("amount")
    )
    rejected_df = draft.read(REJECTED_TABLES[table.name]).select("copies", "reason")
    count_conditions = {
        "rows_read": lit(True),
        **{reason: col("reason") == reason for reason in REJECTION_REASONS},
        "loaded": isnull("reason"),
    }
    return union_all([loaded_df, rejected_df]).agg(
        lit(table.name).alias("table_name"),
        *(
            coalesce(F.sum(when(condition, col("copies"))), lit(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        total("amount").alias("amount"),
    )


def _summarise(report_name: str, report_df: DataFrame) -> DataFrame:
    total_col = next(
        (col(c) for c in report_df.columns if c in _TOTAL_COLUMNS), lit(None)
    )
    return report_df.agg(
        lit(report_name).alias("report"),
        count("*").alias("row_count"),
        total(total_col.cast(TOTAL_TYPE)).alias("total"),
    )
