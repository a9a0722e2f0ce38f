"""Statistics over small arrays that hold one value per day or month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import get, shiftright, size, sort_array


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty.

    The result is exact for decimals, whereas the built-in median casts them to doubles.
    """
    sorted_values = sort_array(values)
    count = size(values)
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (count - 1, count))
    return (lower + upper) / 2
