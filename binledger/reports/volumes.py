"""Waste volume reports. Each pickup counts as its container's full, current volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    unix_date,
    when,
)

from binledger.functions.dates import AsOf, in_month, month_start
from binledger.functions.money import coalesce_zero, safe_divide, total, total_or_zero
from binledger.functions.text import fold_case_and_accents
from binledger.operators.attribution import (
    container_totals,
    containers,
    is_recyclable,
    get_valid_links,
    join_tenants,
    join_company_links,
    roll_up,
    tenant_totals,
)
from binledger.operators.id_sets import pack_ids, union_id_sets, unpack_ids
from binledger.operators.skew import skew_join
from binledger.schema import BILLING_DAY, RECYCLABLE_CATEGORIES
from binledger.sources.sizes import repartition_if_large
from binledger.sources.tables import Source, Tables, read_tables


def aggregate_emptied_containers(tables: Tables, as_of: AsOf) -> DataFrame:
    """Return totals for each container emptied in the month, including those with no tenant."""
    return container_totals(tables, tables.pickups.filter(in_month(as_of)))


def workshop_volumes(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the month's volume per workshop number and name, in descending order.

    Names that differ only in case or accents are grouped together.
    """
    tables = read_tables(spark, source)
    return (
        roll_up(aggregate_emptied_containers(tables, as_of), "workshop_id")
        .join(tables["workshops"], "workshop_id")
        .groupBy("number", fold_case_and_accents("name"))
        .agg(F.min("name").alias("name"), total("volume").alias("total"))
        .select("number", "name", "total")
        .orderBy(desc("total"), "number", "name")
    )


def recycling_ranking(
    spark: SparkSession,
    source: Source,
    as_of: AsOf = BILLING_DAY,
    categories: tuple[int, int] = RECYCLABLE_CATEGORIES,
) -> DataFrame:
    """Rank recyclable categories by the month's volume.

    Names that differ only in case or accents are grouped together.
    """
    tables = read_tables(spark, source)
    recyclable_df = aggregate_emptied_containers(tables, as_of).filter(
        is_recyclable(categories)
    )
    # An unpartitioned window is safe here: there is at most one row per id in ``categories``.
    rank_window = Window.orderBy(desc("sum_value"), "category_name")
    return (
        roll_up(recyclable_df, "category_id")
        .join(tables["price_list"], "category_id")
        .groupBy(fold_case_and_accents("category_name"))
        .agg(
            F.min("category_name").alias("category_name"),
            total("volume").alias("sum_value"),
        )
        .select(
            row_number().over(rank_window).alias("num"), "category_name", "sum_value"
        )
    )


def busiest_workshop(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the workshop with the month's highest volume, breaking ties by smallest id."""
    volumes_df = roll_up(
        aggregate_emptied_containers(read_tables(spark, source), as_of), "workshop_id"
    )
    non_null_df = volumes_df.select("workshop_id", "volume").dropna()
    return non_null_df.orderBy(desc("volume"), "workshop_id").limit(1)


def top_workshop_tenants(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the tenants of the month's busiest workshop, regardless of who used its containers."""
    tables = read_tables(spark, source)
    top_workshop_id = (
        busiest_workshop(spark, tables, as_of).select("workshop_id").scalar()
    )
    workshop_links_df = tables["workshops_companies"].filter(
        col("workshop_id") == top_workshop_id
    )
    return (
        tables["companies"]
        .join(
            workshop_links_df.select("company_id").distinct(), "company_id", "left_semi"
        )
        .withColumn("name_key", fold_case_and_accents("short_name"))
        .orderBy("name_key", "short_name", "company_id")
        .select("short_name")
    )


def top_tenants_per_workshop(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` tenants at each workshop by the month's waste volume.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``top_n``
    rows per workshop, even for workshops with many tenants.
    """
    tables = read_tables(spark, source)
    names_df = tables["companies"].select("company_id", "short_name")
    container_links_df = skew_join(
        get_valid_links(tables, "trash_cans_companies"), names_df, "company_id"
    )
    totals_df = aggregate_emptied_containers(tables, as_of).filter(
        isnotnull("workshop_id")
    )
    rank_window = Window.partitionBy("workshop_id").orderBy(desc("volume"), "id")
    return (
        skew_join(container_links_df, totals_df, "trash_can_id")
        .groupBy("workshop_id", col("company_id").alias("id"), "short_name")
        .agg(total_or_zero("volume").alias("volume"))
        .withColumn("num", row_number().over(rank_window))
        .filter(col("num") <= top_n)
        .select("workshop_id", "num", "id", "short_name", "volume")
    )


def volume_change(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return the month-over-month change in each tenant's waste volume."""
    tables = read_tables(spark, source)
    pickups_df = tables.pickups.filter(in_month(as_of) | in_month(as_of, months_back=1))
    is_current = col("month") == month_start(as_of)
    return (
        tenant_totals(tables, pickups_df, "month")
        .groupBy("id")
        .agg(
            total_or_zero("volume", ~is_current).alias("previous_volume"),
            total_or_zero("volume", is_current).alias("current_volume"),
        )
        .withColumn("difference", col("current_volume") - col("previous_volume"))
        .withColumn(
            "change_ratio", safe_divide(col("difference"), col("previous_volume"))
        )
    )


def tenant_recycling_rates(
    spark: SparkSession,
    source: Source,
    categories: tuple[int, int] = RECYCLABLE_CATEGORIES,
) -> DataFrame:
    """Return each tenant's monthly recycling rate, which is null when the volume is zero."""
    tables = read_tables(spark, source)
    monthly_df = container_totals(
        tables, tables.pickups.filter(isnotnull("dump_date")), "month"
    )
    volumes_df = (
        join_company_links(tables, monthly_df)
        .groupBy("company_id", "month")
        .agg(
            total_or_zero("volume").alias("volume"),
            total_or_zero("volume", is_recyclable(categories)).alias(
                "recyclable_volume"
            ),
        )
    )
    rate = safe_divide(col("recyclable_volume"), col("volume"))
    return (
        join_tenants(tables, volumes_df)
        .drop("short_name")
        .withColumn("recycling_rate", rate)
    )


def volume_cost_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up volume and cost by month, category and workshop, with subtotals and a grand total.

    A container has one category and one workshop, so container counts are additive within a month.
    Only the grand total needs a distinct count.
    """
    tables = read_tables(spark, source)
    monthly_df = container_totals(tables, tables.pickups, "month")
    group_cols = ["month", "category_id", "workshop_id"]
    agg_exprs = [
        F.sum("pickups").alias("pickups"),
        total_or_zero("volume").alias("volume"),
        total_or_zero("amount").alias("amount"),
    ]
    detail_df = monthly_df.groupBy(*group_cols).agg(
        *agg_exprs, count("*").alias("containers")
    )
    level_names = lit(["workshop", "category", "month", "all"])
    level = level_names[bit_count(grouping_id())].alias("level")
    total_containers = container_totals(tables, tables.pickups).agg(count("*")).scalar()
    container_count = when(col("level") == "all", total_containers).otherwise(
        col("containers")
    )
    return (
        detail_df.rollup(*group_cols)
        .agg(level, *agg_exprs, F.sum("containers").alias("containers"))
        .select(
            "level",
            *group_cols,
            "pickups",
            container_count.alias("containers"),
            "volume",
            "amount",
        )
    )


def aggregate_daily_workshop_volumes(
    tables: Tables, pickups_df: DataFrame
) -> DataFrame:
    """Return ``pickups`` and ``volume`` per existing workshop and ``dump_date``."""
    dated_df = pickups_df.select("trash_can_id", "dump_date").dropna()
    enriched_df = skew_join(dated_df, containers(tables), "trash_can_id")
    daily_df = (
        repartition_if_large(
            enriched_df.select("workshop_id", "dump_date", "value"),
            "workshop_id",
            "dump_date",
        )
        .groupBy("workshop_id", "dump_date")
        .agg(count("*").alias("pickups"), total_or_zero("value").alias("volume"))
    )
    workshops_df = tables["workshops"].select("workshop_id")
    return repartition_if_large(daily_df, "workshop_id").join(
        workshops_df, "workshop_id"
    )


def workshop_peak_load(spark: SparkSession, source: Source, days: int = 7) -> DataFrame:
    """Return each workshop's peak volume over a rolling window of ``days`` calendar days.

    Ties resolve to the earliest window.
    """
    tables = read_tables(spark, source)
    daily_df = aggregate_daily_workshop_volumes(tables, tables.pickups)
    rolling_window = (
        Window.partitionBy("workshop_id").orderBy("day").rangeBetween(1 - days, 0)
    )
    rolling_df = daily_df.withColumn("day", unix_date("dump_date")).select(
        "workshop_id",
        "day",
        col("dump_date").alias("peak_end"),
        coalesce_zero(F.sum("volume").over(rolling_window)).alias("peak_volume"),
        F.sum("pickups").over(rolling_window).alias("peak_pickups"),
    )
    load_struct = struct("peak_end", "peak_volume", "peak_pickups")
    peak = max_by(load_struct, struct("peak_volume", -col("day")))
    return (
        rolling_df.groupBy("workshop_id")
        .agg(peak.alias("peak"), count("*").alias("active_days"))
        .select("workshop_id", "peak.*", "active_days")
    )


def sellable_waste_sources(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each sellable waste type's producer count and their recyclable volume for the month.

    A container is counted once per waste type, even if several producers share it.
    """
    tables = read_tables(spark, source)
    sellable_df = tables["type_of_waste"].filter("can_be_recycled_with_profit")
    waste_links_df = get_valid_links(tables, "waste_companies", "companies")
    producers_df = skew_join(
        waste_links_df, sellable_df.select("waste_id"), "waste_id", "left_semi"
    )
    company_waste_df = pack_ids(producers_df, "waste_id", by="company_id")
    container_waste_df = skew_join(
        tables["trash_cans_companies"], company_waste_df, "company_id"
    )
    recyclable_df = aggregate_emptied_containers(tables, as_of).filter(is_recyclable())
    waste_totals_df = unpack_ids(
        union_id_sets(container_waste_df, "trash_can_id").join(
            recyclable_df, "trash_can_id"
        ),
        "waste_id",
    )
    return (
        sellable_df.join(producers_df.groupBy("waste_id").count(), "waste_id", "left")
        .join(roll_up(waste_totals_df, "waste_id"), "waste_id", "left")
        .select(
            "waste_id",
            "name",
            coalesce("count", lit(0)).alias("producers"),
            coalesce("pickups", lit(0)).alias("pickups"),
            coalesce_zero("volume").alias("volume"),
        )
    )
