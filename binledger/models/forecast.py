"""Forecast next month's waste volume for each workshop.

Seasonality comes from the site-wide pickup count. A workshop's volume per site pickup is
exponentially smoothed over its full history and scaled by the expected pickup count. The decay
factor is selected by backtesting on the last known month.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from binledger.functions.dates import AsOf, month_index, month_start
from binledger.functions.money import total_or_zero
from binledger.operators.attribution import container_totals, roll_up
from binledger.schema import BILLING_DAY
from binledger.sources.scratch import stage
from binledger.sources.store import Store
from binledger.sources.tables import Source, read_tables

log = logging.getLogger(__name__)

# Candidate weights for a month relative to the following month; 0 uses only the latest month.
_DECAY_FACTORS = (0.0, 0.3, 0.5, 0.65, 0.8, 0.9)
_MONTHS_PER_YEAR = 12

# Shrinkage prior: with this many pickups in each of two months, their seasonal ratio gets half weight.
_SEASON_PRIOR = 100


def forecast_workshop_volumes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: AsOf = BILLING_DAY,
) -> DataFrame:
    """Forecast the month of ``as_of`` from earlier months only, and include the actual volumes.

    Publishes the forecasts and ``forecast_errors``, which compares their total absolute error with
    that of a naive previous-month baseline.
    """
    tables = read_tables(spark, source)
    age = month_index(month_start(as_of)) - month_index("month")
    pickups = tables.pickups.filter(col("month") <= month_start(as_of)).withColumn(
        "age", age
    )
    monthly = stage(
        roll_up(container_totals(tables, pickups, "age"), "workshop_id", "age")
        .join(tables["workshops"], "workshop_id", "left_semi")
        .select("workshop_id", "age", "pickups", "volume")
    )
    # Collects only one row per calendar month.
    site_pickups = dict(
        monthly.filter("age > 0").groupBy("age").sum("pickups").collect()
    )
    by_workshop = monthly.groupBy("workshop_id")
    forecasts = by_workshop.agg(
        _monthly_volume(1).alias("previous_volume"),
        _monthly_volume(0).alias("actual_volume"),
        _forecast_volume(
            0, _select_decay_factor(by_workshop, site_pickups), site_pickups
        ).alias("forecast"),
        F.max("age").alias("oldest"),
    )
    forecasts = forecasts.filter("oldest > 0").drop("oldest")
    with Store(spark, out_dir).publish() as draft:
        forecasts = draft.replace("volume_forecasts", forecasts)
        errors = forecasts.agg(
            _total_absolute_error(col("forecast"), col("actual_volume")).alias(
                "forecast_error"
            ),
            _total_absolute_error(col("previous_volume"), col("actual_volume")).alias(
                "previous_month_error"
            ),
        )
        log.info(
            "summed absolute errors: %s",
            draft.replace("forecast_errors", errors).first(),
        )
    return forecasts


def _select_decay_factor(
    by_workshop: GroupedData, site_pickups: Mapping[int, int]
) -> float:
    forecasts = array(
        *(_forecast_volume(1, decay, site_pickups) for decay in _DECAY_FACTORS)
    )
    backtest = by_workshop.agg(
        forecasts.alias("guesses"), _monthly_volume(1).alias("actual")
    )
    errors = [
        _total_absolute_error(col("guesses")[i], col("actual"))
        for i in range(len(_DECAY_FACTORS))
    ]
    return min(zip(backtest.agg(array(*errors)).first()[0], _DECAY_FACTORS))[1]


def _monthly_volume(age: int) -> Column:
    return total_or_zero("volume", col("age") == age)


def _forecast_volume(
    target_age: int, decay: float, site_pickups: Mapping[int, int]
) -> Column:
    """Build an aggregate forecasting the volume ``target_age`` months ago from all earlier months."""
    history_ages = sorted(age for age in site_pickups if age > target_age)
    if not history_ages:
        return lit(0.0)
    lag_12, lag_13 = (
        site_pickups.get(target_age + lag, 0)
        for lag in (_MONTHS_PER_YEAR, _MONTHS_PER_YEAR + 1)
    )
    sample_size = min(lag_12, lag_13)
    seasonal_factor = ((lag_12 + 1) / (lag_13 + 1)) ** (
        sample_size / (sample_size + _SEASON_PRIOR)
    )
    weighted_volume = col("volume") * F.pow(lit(decay), col("age") - target_age - 1)
    # Months before a workshop's first pickup must not count as zero-volume months.
    weighted_pickups = (
        site_pickups[age] * decay ** (age - target_age - 1) for age in history_ages
    )
    exposures = list(accumulate(weighted_pickups))
    exposure = try_element_at(
        map_from_arrays(lit(history_ages), lit(exposures)), F.max("age")
    )
    level = try_divide(F.sum(when(col("age") > target_age, weighted_volume)), exposure)
    return greatest(level * site_pickups[history_ages[0]] * seasonal_factor, lit(0.0))


def _total_absolute_error(predicted: Column, actual: Column) -> Column:
    return coalesce(F.sum(F.abs(predicted - actual)).cast("double"), lit(0.0))
