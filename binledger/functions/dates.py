"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    last_day,
    lit,
    month,
    trunc,
    when,
    year,
)

AsOf = date | Column
TimestampLike = datetime | Column

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_date_column(as_of: AsOf) -> Column:
    """Convert the reporting date to a column. Pass ``current_date()`` to use the run date."""
    return (as_of if isinstance(as_of, Column) else lit(as_of.isoformat())).cast("date")


def to_timestamp_column(value: TimestampLike) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` column."""
    return (value if isinstance(value, Column) else lit(value.isoformat())).cast(
        "timestamp_ntz"
    )


def month_start(as_of: AsOf, months_back: int = 0) -> Column:
    """Return the first day of the month ``months_back`` months before ``as_of``."""
    return add_months(trunc(to_date_column(as_of), "month"), -months_back)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)


def in_month(as_of: AsOf, months_back: int = 0, any_year: bool = False) -> Column:
    """Build a filter on ``Tables.pickups`` for one calendar month, or that month in any year.

    The ``month`` predicate enables partition pruning when the table is partitioned by month.
    Otherwise, the date range is pushed down to the Parquet reader to skip row groups.
    """
    start = month_start(as_of, months_back)
    if any_year:
        return month("month") == month(start)
    return col("dump_date").between(start, last_day(start)) & (col("month") == start)


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null for malformed or invalid dates."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return the whole wall-clock seconds from the start of year 1 to ``timestamp``."""
    return (timestamp - to_timestamp_column(datetime.min)).cast("bigint")
