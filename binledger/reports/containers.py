"""Container reports: service frequency and charge history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from binledger.functions.arrays import array_median
from binledger.functions.dates import AsOf, to_date_column
from binledger.functions.money import charge
from binledger.operators.ordered import (
    BLOCK_COLUMN,
    OrderedScan,
    as_of_join,
    preceding_last,
    preceding_sum,
)
from binledger.operators.skew import skew_join
from binledger.operators.updates import (
    get_original_rows,
    effective_value,
    get_journalled_updates,
    sent_value,
)
from binledger.schema import BILLING_DAY, TABLES
from binledger.sources.feeds import get_pending_messages, get_pending_master_changes
from binledger.sources.scratch import stage
from binledger.sources.tables import Source, Tables, read_tables, union_all


def container_service_gaps(
    spark: SparkSession, source: Source, as_of: AsOf = BILLING_DAY
) -> DataFrame:
    """Return each container's pickup interval statistics and idle days up to ``as_of``.

    Partial aggregation reduces each container to its distinct pickup dates, so the set size is
    bounded by the number of calendar days.
    """
    tables = read_tables(spark, source)
    past_pickups = tables["coming_out"].filter(
        col("dump_date") <= to_date_column(as_of)
    )
    num_gaps = size("days") - 1
    gap_ends = F.slice("days", 2, num_gaps)
    gap_starts = F.slice("days", 1, num_gaps)
    service_stats = (
        past_pickups.groupBy("trash_can_id")
        .agg(sort_array(collect_set("dump_date")).alias("days"))
        .withColumn(
            "gaps",
            zip_with(gap_ends, gap_starts, lambda end, start: datediff(end, start)),
        )
        .select(
            "trash_can_id",
            size("days").cast("bigint").alias("service_days"),
            array_max("days").alias("last_date"),
            datediff(to_date_column(as_of), array_max("days")).alias("idle_days"),
            array_median(col("gaps")).alias("median_gap"),
            array_max("gaps").alias("longest_gap"),
        )
    )
    all_containers = tables["trash_cans"].select("trash_can_id")
    return all_containers.join(service_stats, "trash_can_id", "left").fillna(
        0, ["service_days"]
    )


def container_charge_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Group each container's consecutive pickups with the same amount into charge periods.

    This reconstructs the history that the price list does not store. The log is shuffled once and
    reduced to runs within each block. Only those runs are merged across blocks and numbered.
    """
    pickups = read_tables(spark, source)["coming_out"].drop("is_paid").dropna()
    key = "trash_can_id"
    order_by = ["dump_date", "coming_out_id"]
    blocks = OrderedScan(pickups, [key], order_by).with_blocks(pickups)
    block_window = Window.partitionBy(key, BLOCK_COLUMN).orderBy(order_by)
    is_period_start = ~col("total_amount").eqNullSafe(col("amount_before"))
    runs = stage(
        blocks.withColumn("amount_before", lag("total_amount").over(block_window))
        .withColumn("run", count_if(is_period_start).over(block_window))
        .groupBy(key, BLOCK_COLUMN, "run", "total_amount")
        .agg(F.min("dump_date"), F.max("dump_date"), count("*"))
        .toDF(key, "block", "run", "total_amount", "first_date", "last_date", "pickups")
    )
    scan = OrderedScan(runs, [key], ["block", "run"])
    lagged_runs = scan.preceding(runs, amount_before=preceding_last("total_amount"))
    numbered_runs = scan.preceding(
        lagged_runs, periods_before=preceding_sum(is_period_start.cast("int"))
    )
    period_no = col("periods_before") + is_period_start.cast("int")
    return numbered_runs.groupBy(key, period_no.alias("period_no"), "total_amount").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("pickups").alias("pickups"),
        F.max(when(is_period_start, col("amount_before"))).alias("previous_amount"),
    )


def price_at_send_time(spark: SparkSession, source: Source) -> DataFrame:
    """Price each pending pickup insert using the tariff and container size in effect when sent.

    Master data updates are not validated and take effect from their own ``sent_at``, whether they
    have since been applied or are still pending.
    """
    tables = read_tables(spark, source)
    inserts = get_pending_messages(tables, "pickup_feed", col("op") == "insert")
    pickups = inserts.select("seq", "sent_at", "trash_can_id")
    with_volume = _with_effective_values(
        tables, pickups, "trash_cans", ["category_id", "value"], "inner"
    )
    with_price = _with_effective_values(
        tables, stage(with_volume), "price_list", ["price"], "left"
    )
    return with_price.select(
        "seq", "category_id", "value", "price", charge().alias("total_amount")
    )


def _with_effective_values(
    tables: Tables, pickups: DataFrame, master_table: str, columns: list[str], how: str
) -> DataFrame:
    """Add ``columns`` from the master table row each pickup references, as of its ``sent_at``."""
    key = TABLES[master_table].serial
    original_rows = get_original_rows(tables, master_table, columns).select(
        key, struct(*columns).alias("stored")
    )
    sent_columns = {f"sent_{name}": sent_value(name) for name in columns}
    pending_updates = get_pending_master_changes(tables, "update", master_table)
    updates = union_all(
        [pending_updates, *get_journalled_updates(tables, master_table)]
    )
    updates = updates.withColumns({**sent_columns, "is_pickup": lit(False)})
    pickup_events = stage(
        skew_join(pickups, original_rows, key, how).withColumn("is_pickup", lit(True))
    )
    joined = as_of_join(
        pickup_events, updates, key, ["sent_at", "is_pickup", "seq"], list(sent_columns)
    )

    def resolve_value(name: str) -> Column:
        resolved = effective_value(col(f"sent_{name}"), col("stored")[name])
        return when(isnotnull("stored"), resolved).alias(name)

    return joined.select(*pickups.columns, *map(resolve_value, columns))
