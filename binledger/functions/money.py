"""Exact decimal arithmetic for amounts and volumes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def charge(price_col: str = "price", volume_col: str = "value") -> Column:
    """Return unit price times volume, rounded half away from zero to cents. Nulls propagate."""
    return F.round(col(price_col) * col(volume_col), 2).cast(AMOUNT_TYPE)


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls in ``column`` with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(column, lit(0)).cast(TOTAL_TYPE)


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum ``column`` over rows matching ``condition``; null if there are no non-null values."""
    column = col(column) if isinstance(column, str) else column
    return F.sum(column if condition is None else when(condition, column)).cast(
        TOTAL_TYPE
    )


def total_or_zero(column: Column | str, condition: Column | None = None) -> Column:
    """Like :func:`total`, but return 0 instead of null."""
    return coalesce_zero(total(column, condition))


def to_hundredths(column: str) -> Column:
    """Convert an amount or volume to integer hundredths, whose sums take fewer shuffle bytes."""
    return (col(column) * 100).cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    """Convert a sum of :func:`to_hundredths` values back to a ``TOTAL_TYPE`` decimal."""
    return (hundredths.cast("decimal(20,0)") / 100).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
