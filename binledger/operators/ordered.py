"""Skew-resistant running aggregates that avoid processing a whole key or table in one task.

A plain window sends all rows of a key to one task. Here, rows are first range-partitioned into a
few blocks per shuffle partition. The window runs within each block, and keys that span a block
boundary combine that result with their earlier blocks using a small table of block aggregates.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from binledger.sources.sizes import planning_sample, shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 16
BLOCK_COLUMN = "_block"


class RunningAggregate(NamedTuple):
    """An aggregate split into a window function, a per-block aggregate and a combine function."""

    value: Column | str
    along: Callable[[Column | str], Column]
    per_block: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column | str) -> RunningAggregate:
    """Define the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda column, position: F.sum(column),
        lambda prefix, local: coalesce(prefix, lit(0)) + coalesce(local, lit(0)),
    )


def preceding_max(value: Column | str) -> RunningAggregate:
    """Define the maximum ``value`` over the preceding rows."""
    return RunningAggregate(
        value, F.max, lambda column, position: F.max(column), greatest
    )


def preceding_last(value: Column | str) -> RunningAggregate:
    """Define the last non-null ``value`` over the preceding rows."""
    return RunningAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        lambda column, position: max_by(column, when(isnotnull(column), position)),
        lambda prefix, local: coalesce(local, prefix),
    )


class OrderedScan:
    """A prefix scan that splits ``rows`` into balanced blocks by ``keys`` and then ``order``.

    ``order`` must be unique within a key. Without keys, the whole table is one sequence.
    Successive calls of :meth:`preceding` use the same blocks, and so share one shuffle.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        key_hash = f"xxhash64({', '.join(keys)})" if keys else "0"
        position = struct(expr(key_hash).alias("digest"), *order)
        positions = rows.select(position.alias("position"))
        self._cuts = _sample_block_boundaries(positions)
        self._cut_type = positions.dtypes[0][1]
        boundary_hashes = ", ".join(
            sorted({str(json.loads(boundary)["digest"]) for boundary in self._cuts})
        )
        self._spans_blocks = (
            expr(f"{key_hash} IN ({boundary_hashes})")
            if boundary_hashes
            else lit(False)
        )
        self._position = when(self._spans_blocks, position).cast(self._cut_type)

    def preceding(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add a column for each measure, aggregated over the preceding rows with the same key."""
        if BLOCK_COLUMN not in rows.columns:
            rows = self.with_blocks(rows)
        partition_cols = [*self._keys, BLOCK_COLUMN]
        block_prefixes = self._carried_into_blocks(rows, measures)
        join_condition = [
            col(name).eqNullSafe(col("_carried")[name]) for name in partition_cols
        ]
        window = _preceding_rows_window(partition_cols, self._order)
        values = {
            name: measure.combine(
                col("_carried")[name], measure.along(measure.value).over(window)
            )
            for name, measure in measures.items()
        }
        # Safe to broadcast at any data size: each boundary adds at most two rows.
        joined = rows.join(broadcast(block_prefixes), join_condition, "left")
        return joined.withColumns(values).drop("_carried")

    def with_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign each row to a block by binary search; keys that span no boundary get block 0.

        Each search step appends one bit of the block id in a separate projection. Unlike a loop
        in a higher-order function, this stays within whole-stage code generation.
        """
        rows = rows.withColumns({BLOCK_COLUMN: lit(0), "_position": self._position})
        next_block_id = expr(
            f"2 * {BLOCK_COLUMN} + if(get(_middles, {BLOCK_COLUMN}) <= _position, 1, 0)"
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = ",".join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint_array = from_json(
                lit(f"[{midpoints}]"), f"array<{self._cut_type}>"
            )
            rows = rows.withColumn("_middles", midpoint_array).withColumn(
                BLOCK_COLUMN, next_block_id
            )
        return rows.drop("_position", "_middles")

    def _carried_into_blocks(
        self, rows: DataFrame, measures: dict[str, RunningAggregate]
    ) -> DataFrame:
        position = struct(*self._order)
        agg_exprs = [
            m.per_block(m.value, position).alias(name) for name, m in measures.items()
        ]
        blocks = (
            rows.filter(self._spans_blocks)
            .groupBy(*self._keys, BLOCK_COLUMN)
            .agg(*agg_exprs)
        )
        window = _preceding_rows_window(self._keys, [BLOCK_COLUMN])
        prefix_exprs = [
            m.along(name).over(window).alias(name) for name, m in measures.items()
        ]
        return blocks.select(
            struct(*self._keys, BLOCK_COLUMN, *prefix_exprs).alias("_carried")
        )


def preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates in a single :class:`OrderedScan` pass."""
    return OrderedScan(rows, keys, order).preceding(rows, **measures).drop(BLOCK_COLUMN)


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add the last non-null value of each ``values`` column from earlier ``changes`` to the key.

    Both sides must have the ``order`` columns, which define a shared ordering.
    """
    flagged_changes = changes.select(
        key, *order, *values, lit(True).alias("_is_change")
    )
    timeline = rows.unionByName(flagged_changes, allowMissingColumns=True)
    forward_filled = preceding(
        timeline, [key], order, **{name: preceding_last(name) for name in values}
    )
    return forward_filled.filter(col("_is_change").isNull()).drop("_is_change")


def _sample_block_boundaries(positions: DataFrame) -> list[str]:
    """Sample evenly spaced boundaries as JSON; the shuffle partition count bounds their number."""
    sample_size = (
        shuffle_partitions(positions) * _BLOCKS_PER_PARTITION * _SAMPLES_PER_BLOCK
    )
    sample = planning_sample(positions).orderBy(xxhash64("position")).limit(sample_size)
    sorted_positions = sort_array(collect_list("position"))
    boundaries = F.filter(
        sorted_positions,
        lambda _, index: (index > 0) & (index % _SAMPLES_PER_BLOCK == 0),
    )
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return sample.agg(
        transform(boundaries, lambda boundary: to_json(boundary, json_options))
    ).first()[0]


def _preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
