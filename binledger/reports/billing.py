"""Tenant billing reports. These aggregate stored amounts and never reprice a pickup."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    signum,
    try_divide,
    when,
)

from binledger.functions.dates import AsOf, in_month, month_index
from binledger.functions.money import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    total,
    total_or_zero,
)
from binledger.functions.text import fold_case_and_accents
from binledger.operators.attribution import (
    container_totals,
    get_container_users,
    monthly_tenant_totals,
    join_tenants,
    join_company_links,
    pickup_totals,
    roll_up,
    tenant_totals,
)
from binledger.operators.ordered import preceding, preceding_sum
from binledger.operators.skew import skew_join
from binledger.schema import BILLING_DAY
from binledger.sources.scratch import stage, stage_if_large
from binledger.sources.tables import Source, Tables, read_tables

# Cost report tiers as (label, minimum rounded share). Smaller shares fall into LOWEST_TIER.
TIERS = (
    ("main waste generator", Decimal("0.10")),
    ("important waste generator", Decimal("0.05")),
)
LOWEST_TIER = "side waste generator"


def monthly_bills(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each tenant's bill for the ``as_of`` month, paid or not; null if nothing is priced."""
    tables = read_tables(spark, source)
    totals = tenant_totals(tables, tables.pickups.filter(in_month(as_of)))
    return totals.select("id", "short_name", col("amount").alias("bill")).orderBy("id")


def aggregate_by_name(tables: Tables, period_filter: Column) -> DataFrame:
    """Sum ``pickups`` and ``amount`` for a period by tenant name, ignoring case and accents.

    ``name`` is the spelling that sorts first among the contributing tenants. Tenants with a null
    name form a single group.
    """
    totals = tenant_totals(tables, tables.pickups.filter(period_filter))
    return totals.groupBy(fold_case_and_accents("short_name").alias("name_key")).agg(
        F.min("short_name").alias("name"),
        F.sum("pickups").alias("pickups"),
        total("amount").alias("amount"),
    )


def pickup_frequency(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Count tenant names by their number of pickups in the month; null names count as 0."""
    name_totals = aggregate_by_name(read_tables(spark, source), in_month(as_of))
    return (
        name_totals.groupBy(col("pickups").alias("count_of_dumps"))
        .agg(count("name_key").alias("count_of_companies"))
        .orderBy(desc("count_of_dumps"))
    )


def cost_share(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = BILLING_DAY,
    strict_year: bool = False,
) -> DataFrame:
    """Return each tenant name's monthly bill as a share of total pickup costs, with its tier.

    The denominator covers that calendar month of *every* year, unless ``strict_year`` is set. It
    counts each pickup once, billed or not, so the shares may not sum to 1.
    """
    tables = read_tables(spark, source)
    baseline_pickups = tables.pickups.filter(in_month(as_of, any_year=not strict_year))
    total_cost = baseline_pickups.agg(total("total_amount")).scalar()
    share = F.round(try_divide(col("amount"), total_cost), 2).cast(TOTAL_TYPE)
    tier_cases = [when(col("part") >= min_share, tier) for tier, min_share in TIERS]
    return (
        aggregate_by_name(tables, in_month(as_of))
        .select("name", share.alias("part"))
        .withColumn("status", coalesce(*tier_cases, lit(LOWEST_TIER)))
        .orderBy(desc("part"), "name")
    )


def cost_share_strict(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each tenant name's cost share and tier, using only the ``as_of`` month's costs."""
    return cost_share(spark, source, as_of, strict_year=True)


def bill_change(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = BILLING_DAY,
    strict_year: bool = False,
) -> DataFrame:
    """Return the month-over-month bill change per tenant name, treating a missing bill as 0.

    The previous period covers that calendar month of *every* year, unless ``strict_year`` is set.
    Null names cannot be matched across months, so their current total and negated previous total
    are returned as separate rows, deduplicated if equal.
    """
    tables = read_tables(spark, source)
    in_either_month = in_month(as_of) | in_month(
        as_of, months_back=1, any_year=not strict_year
    )
    pickups = tables.pickups.filter(in_either_month).withColumn(
        "is_current", in_month(as_of)
    )
    is_current = col("is_current")
    name_totals = (
        tenant_totals(tables, pickups, "is_current")
        .groupBy(fold_case_and_accents("short_name"))
        .agg(
            F.min("short_name").alias("name"),
            total(coalesce_zero("amount"), is_current).alias("added"),
            total(-coalesce_zero("amount"), ~is_current).alias("deducted"),
        )
    )
    netted = array(coalesce_zero("added") + coalesce_zero("deducted"))
    unnetted = array_distinct(array_compact(array("added", "deducted")))
    difference = explode(when(isnull("name"), unnetted).otherwise(netted)).alias(
        "difference"
    )
    return name_totals.select("name", difference).orderBy(desc("difference"), "name")


def bill_change_strict(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the bill change per tenant name against the immediately preceding month only."""
    return bill_change(spark, source, as_of, strict_year=True)


def invoice_lines(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Itemise each tenant's bill for the month by waste category, with volume and cost."""
    tables = read_tables(spark, source)
    per_container = container_totals(tables, tables.pickups.filter(in_month(as_of)))
    lines = join_tenants(
        tables,
        roll_up(join_company_links(tables, per_container), "company_id", "category_id"),
    )
    categories = tables["price_list"].select("category_id", "category_name")
    line_window = Window.partitionBy("id").orderBy(asc_nulls_last("category_id"))
    invoice_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return skew_join(lines, categories, "category_id", "left").select(
        "id",
        row_number().over(line_window).alias("line_no"),
        "category_id",
        "category_name",
        "pickups",
        coalesce_zero("volume").alias("volume"),
        coalesce_zero("amount").alias("amount"),
        "unpriced",
        coalesce_zero(F.sum("amount").over(invoice_window)).alias("invoice_total"),
    )


def bill_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each monthly bill with its month-over-month change, year-ago bill and running debt."""
    tables = read_tables(spark, source)
    bills = monthly_tenant_totals(tables, tables.pickups).withColumns(
        {"bill": coalesce_zero("amount"), "month_index": month_index("month")}
    )
    tenant_window = Window.partitionBy("id").orderBy("month_index")

    def get_lagged_bill(months_back: int) -> Column:
        return F.max("bill").over(
            tenant_window.rangeBetween(-months_back, -months_back)
        )

    return bills.select(
        "id",
        "month",
        "bill",
        (col("bill") - coalesce_zero(get_lagged_bill(1))).alias("difference"),
        get_lagged_bill(12).alias("year_ago"),
        coalesce_zero(F.sum("debt").over(tenant_window)).alias("running_debt"),
    )


def split_shared_bills(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each tenant's monthly bill in full and with shared pickups split evenly to the cent.

    Remainder cents are allocated one each to the container's users with the lowest ids. A pickup
    with remainder ``k`` therefore adds a cent only for users before zero-based position ``k``, so
    one running sum over the users allocates all pickups without a pickup-to-user fan-out join.
    """
    tables = read_tables(spark, source)
    users = stage(get_container_users(tables))
    amounts = _divide_amounts(tables.pickups.filter(in_month(as_of)), users)
    per_container = amounts.groupBy("trash_can_id").agg(
        *(total(name).alias(name) for name in ("full", "even", "extra"))
    )
    cutoffs = amounts.select("trash_can_id", "place", col("extra").alias("ends_here"))
    ranked_users = preceding(
        users, ["trash_can_id"], ["company_id"], place=preceding_sum(lit(1))
    )
    ranked_users = stage(ranked_users.join(cutoffs, ["trash_can_id", "place"], "left"))
    allocations = stage(
        preceding(
            ranked_users, ["trash_can_id"], ["place"], ended=preceding_sum("ends_here")
        )
    )
    share = col("even") + col("extra") - col("ended") - coalesce_zero("ends_here")
    return (
        skew_join(allocations, per_container, "trash_can_id")
        .groupBy(col("company_id").alias("id"))
        .agg(total("full").alias("full_bill"), total(share).alias("split_bill"))
    )


def _divide_amounts(pickups: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate pickup amounts by container and the remainder in cents after an even split.

    The remainder, ``place``, is also a cutoff position among the container's users. ``full`` is the
    total amount, ``even`` the base share per user, and ``extra`` the additional amount charged to
    each user before the cutoff.
    """
    user_counts = users.groupBy("trash_can_id").agg(count("*").alias("users"))
    amount_counts = pickups.groupBy("trash_can_id", "total_amount").count()
    cents = (coalesce_zero("total_amount") * 100).cast("bigint")
    cent_per_pickup = col("count") * lit(Decimal("0.01"))
    cents_per_user = call_function("div", cents, col("users")).cast("decimal(10,0)")
    return (
        skew_join(stage_if_large(amount_counts), user_counts, "trash_can_id")
        .groupBy("trash_can_id", (F.abs(cents) % col("users")).alias("place"))
        .agg(
            total_or_zero(col("total_amount") * col("count")).alias("full"),
            total(cents_per_user * cent_per_pickup).alias("even"),
            total(signum(cents).cast("int") * cent_per_pickup).alias("extra"),
        )
    )


def billing_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly bills with the pickup log: ``billed = logged - unbilled + billed_again``.

    Pickups of containers without users are unbilled, and those of shared containers are billed
    more than once. Undated pickups are reported under a null month.
    """
    tables = read_tables(spark, source)
    user_counts = (
        get_container_users(tables)
        .groupBy("trash_can_id")
        .agg(count("*").alias("users"))
    )
    amount = col("amount")
    num_users = col("users").cast("decimal(12,0)")
    return (
        pickup_totals(tables.pickups, "month")
        .join(user_counts, "trash_can_id", "left")
        .groupBy("month")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("unpriced").alias("unpriced"),
            total_or_zero(amount).alias("logged"),
            total_or_zero(amount, num_users.isNull()).alias("unbilled"),
            total_or_zero(amount * (num_users - 1)).alias("billed_again"),
            total_or_zero(amount * num_users).alias("billed"),
        )
    )


def cost_concentration(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Rank tenants by their bill for the month, with the cumulative share of total billing."""
    tables = read_tables(spark, source)
    totals = tenant_totals(tables, tables.pickups.filter(in_month(as_of)))
    bills = stage(totals.select("id", coalesce_zero("amount").alias("bill")))
    ranked = preceding(
        bills.withColumn("descending", -col("bill")),
        [],
        ["descending", "id"],
        tenants_above=preceding_sum(lit(1)),
        billed_above=preceding_sum("bill"),
    )
    running_bill = (col("billed_above") + col("bill")).cast(TOTAL_TYPE)
    return ranked.select(
        "id",
        "bill",
        (col("tenants_above") + 1).alias("num"),
        running_bill.alias("running_bill"),
        safe_divide(running_bill, bills.agg(total("bill")).scalar()).alias(
            "running_share"
        ),
    )
