"""Input size estimates for DataFrames, based on the file statistics in Spark's query plan."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

_SAMPLE_BYTES = 16 << 20

# Target compressed input size per aggregation task; its state is dozens of times larger in memory.
_PART_BYTES = 4 << 20
_MAX_PARTITIONS = 1 << 15


def estimate_input_bytes(rows: DataFrame) -> float:
    """Return the total input size of ``rows`` in bytes, or infinity if it is unknown."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )
    return (
        size_bytes
        if size_bytes < rows.sparkSession._jconf.defaultSizeInBytes()
        else math.inf
    )


def is_small(rows: DataFrame) -> bool:
    """Whether all the input of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_large(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large DataFrame by ``keys``, scaling the partition count with its input size.

    Use before a window or a high-cardinality aggregation. Otherwise Spark's partial aggregation
    holds every group of an input split in memory while barely reducing the shuffle size.
    """
    size_bytes = estimate_input_bytes(rows)
    if is_small(rows) or size_bytes == math.inf:
        return rows
    num_partitions = min(math.ceil(size_bytes / _PART_BYTES), _MAX_PARTITIONS)
    return rows.repartition(max(num_partitions, shuffle_partitions(rows)), *keys)


def planning_sample(rows: DataFrame) -> DataFrame:
    """Return a size-bounded sample for planning data distribution. It never affects results."""
    size_bytes = estimate_input_bytes(rows)
    return (
        rows.sample(_SAMPLE_BYTES / size_bytes, seed=1)
        if _SAMPLE_BYTES < size_bytes < math.inf
        else rows
    )
