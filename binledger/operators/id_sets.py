"""Encode sets of catalogue ids as bitmasks.

Joining a tenant's waste types to its containers or workshops causes fan-out: a large tenant with
the whole catalogue would shuffle hundreds of rows per container. Packing the ids into one ``mask``
per ``word`` of 64 consecutive ids reduces that to a few rows. Set union is a bitwise OR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

_WORD_BITS = 6
_LAST_BIT = 63


def pack_ids(df: DataFrame, id_col: str, by: str) -> DataFrame:
    """Pack the values of ``id_col`` into bitmasks, grouped by ``by``."""
    mask = expr(f"shiftleft(1L, int({id_col} & {_LAST_BIT}))")
    return union_id_sets(
        df.withColumns({"word": shiftright(id_col, _WORD_BITS), "mask": mask}), by
    )


def union_id_sets(bitmasks: DataFrame, by: str) -> DataFrame:
    """Return the union of the packed sets for each value of ``by``."""
    return bitmasks.groupBy(by, "word").agg(bit_or("mask").alias("mask"))


def unpack_ids(bitmasks: DataFrame, id_col: str) -> DataFrame:
    """Explode bitmasks into one row per id."""
    return (
        bitmasks.withColumn("bit", explode(sequence(lit(0), lit(_LAST_BIT))))
        .filter(getbit("mask", "bit") == 1)
        .withColumn(id_col, shiftleft("word", _WORD_BITS) + col("bit"))
        .drop("word", "mask", "bit")
    )
