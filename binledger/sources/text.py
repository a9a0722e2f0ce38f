"""Read and write tables as headerless UTF-8 text, in the format common to database dump tools.

Each row is one line of tab-separated values in declared column order. ``\\N`` is null, and a
backslash, tab or line break inside a value is escaped. A row never spans lines, so unlike quoted
multi-line CSV, large files are splittable across tasks. In files of new rows, ``\\D`` marks an
unset value, which takes the column default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)

# The field separator, the markers for null and unset values, and the escape sequences.
_SEPARATOR = "\t"
_NULL = "\\N"
_UNSET = "\\D"
_BACKSLASH = "\\"
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def write_text(df: DataFrame, folder: str) -> None:
    """Write a flat DataFrame to a new folder of text files, encoding booleans as 0 and 1.

    If there is a ``set_columns`` array column, any column it does not list is marked as unset.
    """
    values = []
    for name, dtype in df.drop("set_columns").dtypes:
        text = _escape(
            col(name).cast("int" if dtype == "boolean" else dtype).cast("string")
        )
        if "set_columns" in df.columns:
            text = when(array_contains("set_columns", name), text).otherwise(_UNSET)
        values.append(text)
    df.select(concat_ws(_SEPARATOR, *values)).write.text(folder)


def read_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read text files and parse each line into the string columns named by ``columns``.

    Lines with the wrong number of fields get a rejection ``reason``.
    """
    return parse_lines(spark.read.text(path).toDF("line"), columns).drop(
        "line", "set_columns"
    )


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the ``line`` column as in :func:`read_text`, keeping it and adding ``set_columns``."""
    split_df = lines.select("line", split("line", _SEPARATOR).alias("values"))
    raw_fields = {name: get("values", index) for index, name in enumerate(columns)}
    set_columns = array(
        *(when(text != _UNSET, name) for name, text in raw_fields.items())
    )
    return split_df.select(
        *(
            when(text != _UNSET, _unescape(text)).alias(name)
            for name, text in raw_fields.items()
        ),
        when(size("values") != len(columns), "wrong number of values").alias("reason"),
        array_compact(set_columns).alias("set_columns"),
        "line",
    )


def _escape(text: Column) -> Column:
    for char, escaped in {_BACKSLASH: _BACKSLASH * 2, **_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return coalesce(text, lit(_NULL))


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    # Split on escaped backslashes first, so the second of a pair cannot start an escape sequence.
    unescaped = array_join(
        transform(split(text, r"\\\\"), unescape_segment), _BACKSLASH
    )
    return when(~text.contains(_BACKSLASH), text).when(text != _NULL, unescaped)
