"""Pickup pricing: the category price multiplied by the container's full volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from binledger.functions.money import charge
from binledger.operators.skew import skew_join
from binledger.sources.tables import Tables


def get_tariffs(tables: Tables) -> DataFrame:
    """Return every container with its current ``price`` and its ``charge`` per pickup."""
    prices = tables["price_list"].select(
        "category_id", "price", lit(True).alias("has_category")
    )
    containers = tables["trash_cans"].select("trash_can_id", "category_id", "value")
    return skew_join(containers, prices, "category_id", "left").withColumn(
        "charge", charge()
    )


def price_pickups(tables: Tables, pickups: DataFrame) -> DataFrame:
    """Overwrite ``total_amount`` using the current tariff, or with null if there is none."""
    charges = get_tariffs(tables).select(
        "trash_can_id", col("charge").alias("total_amount")
    )
    row_id = next(
        (name for name in ("seq", "coming_out_id") if name in pickups.columns), None
    )
    priced = skew_join(
        pickups.drop("total_amount"), charges, "trash_can_id", "left", row_id=row_id
    )
    return priced.select(*dict.fromkeys([*pickups.columns, "total_amount"]))
