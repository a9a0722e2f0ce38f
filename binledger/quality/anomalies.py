"""Anomaly checks for rows that pass validation but should be reviewed before billing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    sequence,
    size,
    struct,
    substring,
    transform,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from binledger.functions.arrays import array_median
from binledger.functions.money import coalesce_zero, total, total_or_zero
from binledger.operators.attribution import (
    container_totals,
    get_container_users,
    containers,
    is_unpaid,
    get_valid_links,
    monthly_tenant_totals,
    join_tenants,
    join_company_links,
    pickup_totals,
)
from binledger.operators.ordered import preceding_max, preceding
from binledger.operators.screening import Fault, list_violations, row_identifier_columns
from binledger.operators.skew import skew_join
from binledger.schema import TABLES
from binledger.sources.scratch import stage, stage_if_large
from binledger.sources.sieve import bloom_filter_candidates
from binledger.sources.sizes import repartition_if_large
from binledger.sources.tables import Source, Tables, read_tables, union_all

# Waste catalogue code format, and the hazard class range from most to least hazardous.
_WASTE_CODE_PATTERN = r"\A[0-9] [0-9]{2} [0-9]{3} [0-9]{2} [0-9]{2} [0-9]\z"
_HAZARD_CLASS_RANGE = (1, 5)

# Enough decimal places to hold a median absolute deviation exactly.
_QUARTER_CENT_TYPE = "decimal(24,4)"


def incomplete_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tenants excluded from ``company_profiles``, with flags for the missing data."""
    tables = read_tables(spark, source)
    contact_counts = (
        get_valid_links(tables, "contacts_companies", "contacts")
        .groupBy("company_id")
        .count()
    )
    return (
        tables.nested_companies.join(contact_counts, "company_id", "left")
        .select(
            col("company_id").alias("id"),
            "short_name",
            isnull("leader").alias("no_leader"),
            isnull("lease").alias("no_lease"),
            isnull("count").alias("no_contact"),
        )
        .filter("no_leader OR no_lease OR no_contact")
    )


def implausible_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per master table value that matches its type but fails a sanity check.

    Flags ``updated_at`` before ``created_at``, non-positive container volumes, malformed waste
    codes, and hazard classes that are out of range or differ from the code's last digit.
    """
    tables = read_tables(spark, source)
    is_well_formed = col("fkko_num").rlike(_WASTE_CODE_PATTERN)
    class_from_code = when(is_well_formed, substring("fkko_num", -1, 1).try_cast("int"))
    timestamp_rule = Fault(
        "updated_at", "before_creation", col("updated_at") < col("created_at")
    )
    rules_by_table = {
        "companies": [timestamp_rule],
        "leaders_of_companies": [timestamp_rule],
        "lease_contract": [timestamp_rule],
        "trash_cans": [
            timestamp_rule,
            Fault("value", "not_positive", col("value") <= 0),
        ],
        "type_of_waste": [
            Fault("fkko_num", "malformed", ~is_well_formed),
            Fault(
                "hazard_class",
                "out_of_range",
                ~col("hazard_class").between(*_HAZARD_CLASS_RANGE),
            ),
            Fault(
                "hazard_class",
                "contradicts_code",
                col("hazard_class") != class_from_code,
            ),
        ],
    }
    return union_all(
        list_violations(tables[name], rules, *row_identifier_columns(TABLES[name]))
        for name, rules in rules_by_table.items()
    )


def unbilled_containers(spark: SparkSession, source: Source) -> DataFrame:
    """Return containers that have pickups but no existing tenant to bill.

    ``likely_tenant`` is the tenant with the most containers at the same workshop, if any, with ties
    broken by smallest id. Unassigned containers are found first, so that tasks scanning the log
    aggregate only those rather than every container.
    """
    tables = read_tables(spark, source)
    users = stage_if_large(get_container_users(tables))
    top_tenant = F.min(struct(-col("count"), "company_id"))["company_id"]
    likely_tenants = (
        skew_join(users, containers(tables), "trash_can_id")
        .groupBy("workshop_id", "company_id")
        .count()
        .groupBy("workshop_id")
        .agg(top_tenant.alias("likely_tenant"))
    )
    assigned_ids = users.select("trash_can_id").distinct().hint("merge")
    locations = containers(tables).select("trash_can_id", "workshop_id")
    unassigned = stage_if_large(
        locations.join(assigned_ids, "trash_can_id", "left_anti")
    )
    totals = pickup_totals(
        bloom_filter_candidates(tables.pickups, unassigned, ["trash_can_id"])
    )
    unbilled = totals.join(unassigned, "trash_can_id").select(
        "trash_can_id",
        "workshop_id",
        "pickups",
        coalesce_zero("amount").alias("amount"),
        "last_date",
    )
    with_tenant = skew_join(
        stage_if_large(unbilled), likely_tenants, "workshop_id", "left"
    )
    return with_tenant.select(*unbilled.columns, "likely_tenant")


def double_entered_pickups(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate pickups by container and date, summing the amounts after the first entry."""
    pickups = read_tables(spark, source)["coming_out"]

    def sum_excluding_first(amount: Column) -> Column:
        return coalesce_zero(
            total(amount) - coalesce_zero(min_by(amount, "coming_out_id"))
        )

    keyed_pickups = pickups.filter(isnotnull("trash_can_id") & isnotnull("dump_date"))
    return (
        repartition_if_large(keyed_pickups, "trash_can_id", "dump_date")
        .groupBy("trash_can_id", "dump_date")
        .agg(
            count("*").alias("entries"),
            F.min("coming_out_id").alias("first_id"),
            sum_excluding_first(col("total_amount")).alias("extra_amount"),
            sum_excluding_first(when(is_unpaid(), col("total_amount"))).alias(
                "extra_unpaid"
            ),
        )
        .filter(col("entries") > 1)
    )


def backdated_pickups(
    spark: SparkSession, source: Source, grace_days: int = 14
) -> DataFrame:
    """Return pickups dated more than ``grace_days`` before the latest previously entered date.

    A backdated pickup silently changes a bill that may already have been read. The running maximum
    date can advance only at a date's first entry, so those entries determine the id after which
    each date is overdue. Only they and the overdue pickups are sorted, not the full log.
    """
    pickups = read_tables(spark, source)["coming_out"]
    pickup_id = col("coming_out_id")
    dated = pickups.select(pickup_id, "dump_date").filter(isnotnull("dump_date"))
    # The window and the broadcast hold one row per calendar day, regardless of log size.
    after_grace_window = Window.orderBy(-unix_date("dump_date")).rangeBetween(
        Window.unboundedPreceding, -grace_days - 1
    )
    days = dated.groupBy("dump_date").agg(F.min(pickup_id).alias("first_entry"))
    days = days.withColumn(
        "overdue_after", F.min("first_entry").over(after_grace_window)
    )
    candidates = dated.join(broadcast(days), "dump_date").filter(
        (pickup_id == col("first_entry")) | (pickup_id > col("overdue_after"))
    )
    candidates = stage(candidates.select(dated.columns))
    return (
        preceding(
            candidates, [], ["coming_out_id"], log_date=preceding_max("dump_date")
        )
        .withColumn("days_late", datediff("log_date", "dump_date"))
        .filter(col("days_late") > grace_days)
        .withColumn("earlier_month", col("dump_date") < trunc("log_date", "month"))
    )


def similar_company_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return every pair of lower-cased tenant names with a Levenshtein distance of 1.

    Each single-character deletion variant of a name is hashed. Variants that match at the same
    position indicate a substitution, and a variant that matches a full name indicates an insertion
    or deletion. The joins therefore produce only matching pairs, with no all-pairs comparison.
    """
    name = col("name")
    lowercase_names = read_tables(spark, source)["companies"].select(
        lower("short_name").alias("name")
    )
    names = stage(
        lowercase_names.filter(name != "")
        .groupBy("name")
        .agg(count("*").alias("companies"), xxhash64("name").alias("digest"))
    )
    positions = names.withColumn("place", explode(sequence(lit(1), length("name"))))
    variant_hash = xxhash64(overlay(name, lit(""), "place", 1))
    variants = positions.select("place", variant_hash.alias("rest"), "digest")
    # Force a sort-merge join: Spark estimates one variant per name and would broadcast too much.
    left = variants.withColumnRenamed("digest", "one").hint("merge")
    substitutions = left.join(
        variants.withColumnRenamed("digest", "other"), ["place", "rest"]
    )
    deletions = left.join(
        names.select(col("digest").alias("rest")), "rest", "left_semi"
    )
    candidates = stage(
        substitutions.filter(col("one") < col("other"))
        .select("one", "other")
        .union(deletions.select("one", "rest"))
        .distinct()
    )
    name_lookup = names.select("digest", struct("name", "companies"))
    pairs = skew_join(candidates, name_lookup.toDF("one", "first"), "one")
    pairs = skew_join(pairs, name_lookup.toDF("other", "second"), "other")
    a = least("first", "second")
    b = greatest("first", "second")
    return pairs.filter(levenshtein("first.name", "second.name", 1) == 1).select(
        a["name"].alias("name_a"),
        b["name"].alias("name_b"),
        a["companies"].alias("companies_a"),
        b["companies"].alias("companies_b"),
    )


def questionable_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Sum disputable charges by tenant and reason: ``before_lease`` or ``foreign_workshop``."""
    tables = read_tables(spark, source)
    charges = join_company_links(tables, container_totals(tables, tables.pickups))
    id_columns = ["company_id", "trash_can_id", "workshop_id"]
    charges = stage(charges.select(*id_columns, "first_date", "pickups", "amount"))
    before_lease = _find_charges_before_lease(tables, charges).withColumn(
        "reason", lit("before_lease")
    )
    at_other_workshops = _find_charges_at_other_workshops(tables, charges).withColumn(
        "reason", lit("foreign_workshop")
    )
    disputable = (
        before_lease.unionByName(at_other_workshops, allowMissingColumns=True)
        .groupBy("company_id", "reason")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("containers").alias("containers"),
            total_or_zero("amount").alias("amount"),
        )
    )
    return join_tenants(tables, disputable).drop("short_name")


def _find_charges_before_lease(tables: Tables, charges: DataFrame) -> DataFrame:
    """Sum charges that predate a lease, computing daily totals only for the affected containers."""
    leases = tables["lease_contract"].select("company_id", "start_date")
    affected_links = stage(
        skew_join(charges, leases, "company_id")
        .filter(col("first_date") < col("start_date"))
        .select("company_id", "trash_can_id", "start_date")
    )
    latest_starts = affected_links.groupBy("trash_can_id").agg(
        F.max("start_date").alias("start_date")
    )
    is_before_lease = col("dump_date") < col("start_date")
    early_pickups = skew_join(
        tables["coming_out"], latest_starts, "trash_can_id"
    ).filter(is_before_lease)
    return (
        skew_join(
            affected_links, pickup_totals(early_pickups, "dump_date"), "trash_can_id"
        )
        .filter(is_before_lease)
        .groupBy("company_id", "trash_can_id")
        .agg(F.sum("pickups").alias("pickups"), total("amount").alias("amount"))
        .withColumn("containers", lit(1))
    )


def _find_charges_at_other_workshops(tables: Tables, charges: DataFrame) -> DataFrame:
    return (
        charges.filter(isnotnull("workshop_id"))
        .groupBy("company_id", "workshop_id")
        .agg(
            F.sum("pickups").alias("pickups"),
            total("amount").alias("amount"),
            count("*").alias("containers"),
        )
        .join(
            get_valid_links(tables, "workshops_companies"),
            ["company_id", "workshop_id"],
            "left_anti",
        )
    )


def unusual_bills(
    spark: SparkSession, source: Source, fewest_bills: int = 6, spreads: int = 5
) -> DataFrame:
    """Return bills more than ``spreads`` median absolute deviations from the tenant's median bill.

    A tenant has at most one bill per month, so the arrays are small and the medians are exact.
    """
    tables = read_tables(spark, source)
    bill = struct("month", coalesce_zero("amount").alias("bill"))

    def abs_deviation(amount: Column) -> Column:
        return F.abs(amount - col("typical"))

    return (
        monthly_tenant_totals(tables, tables.pickups)
        .groupBy("id")
        .agg(collect_list(bill).alias("bills"))
        .filter(size("bills") >= fewest_bills)
        .withColumn("typical", array_median(col("bills.bill")).cast(_QUARTER_CENT_TYPE))
        .withColumn(
            "spread",
            array_median(transform("bills.bill", abs_deviation)).cast(
                _QUARTER_CENT_TYPE
            ),
        )
        .select("id", inline("bills"), "typical", "spread")
        .filter(
            when(
                col("spread") > 0, abs_deviation(col("bill")) > spreads * col("spread")
            )
        )
    )
