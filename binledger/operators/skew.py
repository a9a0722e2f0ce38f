"""Skew-aware joins for tables dominated by a single container, tenant or batch.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which an aggregated side does not. These joins do not rely on AQE. They check the size of both
sides, broadcast the lookup if it is within Spark's threshold, and otherwise salt the hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from binledger.sources.scratch import stage_if_large
from binledger.sources.sizes import (
    estimate_input_bytes,
    is_small,
    planning_sample,
    shuffle_partitions,
    repartition_if_large,
)

_MIN_HOT_KEY_SAMPLES = 20
_SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key that lets hot key detection run only once for the same table and join keys."""

    semantics: int
    partitions: int
    digests: DataFrame = field(compare=False)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
    row_id: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Perform ``rows.join(lookup, key, how)``, handling skewed join keys in ``rows``.

    ``lookup`` must have few rows per key and be no larger than its source tables.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with the same hot keys as ``sampled``. Pass a unique column as
    ``row_id`` so filters on the result push down to the scan of ``rows`` even through a salted join.
    With ``hashed``, two large inputs use a shuffle hash join whose task count scales with input
    size. Each task hashes its partition of ``rows`` and streams ``lookup`` instead of sorting both.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    if is_small(lookup):
        return rows.join(broadcast(lookup), join_keys, how)
    if is_small(rows):
        return rows.join(lookup, join_keys, how)
    num_buckets = _get_salt_bucket_count(
        rows if sampled is None else sampled, join_keys
    )
    salt_cols = [] if num_buckets is None else ["_slice"]
    if salt_cols:
        rows, lookup = _salt(rows, lookup, num_buckets, "_slice", row_id)
    # A hash table cannot spill, so only use one when a size estimate can determine the task count.
    if hashed and estimate_input_bytes(rows) < math.inf:
        rows = repartition_if_large(rows, *join_keys, *salt_cols).hint("shuffle_hash")
        lookup = repartition_if_large(lookup, *join_keys, *salt_cols)
    return rows.join(lookup, [*join_keys, *salt_cols], how).drop(*salt_cols)


def two_sided_skew_join(rows: DataFrame, links_df: DataFrame, key: str) -> DataFrame:
    """Perform an inner join where the join key may be skewed on either or both sides."""
    links_df = links_df if is_small(rows) else stage_if_large(links_df)
    if is_small(rows) or is_small(links_df):
        return skew_join(rows, links_df, key)
    num_row_buckets = _get_salt_bucket_count(rows, [key])
    num_link_buckets = _get_salt_bucket_count(links_df, [key])
    salt_cols = []
    if num_row_buckets is not None:
        rows, links_df = _salt(rows, links_df, num_row_buckets, "_row_slice")
        salt_cols.append("_row_slice")
    if num_link_buckets is not None:
        links_df, rows = _salt(links_df, rows, num_link_buckets, "_link_slice")
        salt_cols.append("_link_slice")
    return rows.join(links_df, [key, *salt_cols]).drop(*salt_cols)


def _get_salt_bucket_count(rows: DataFrame, join_keys: list[str]) -> Column | None:
    """Return the number of salt buckets for each key, or ``None`` if no key needs salting.

    A key is hot if it would fill half a shuffle partition alone, so there are at most twice as
    many hot keys as partitions.
    """
    # Cast so that both sides produce the same hash even if the other has a narrower key type.
    key_hash = xxhash64(*(col(key).cast(dict(rows.dtypes)[key]) for key in join_keys))
    hashes_df = rows.select(key_hash.alias("digest"))
    hot_keys = _find_hot_key_hashes(
        _PlanCacheKey(hashes_df.semanticHash(), shuffle_partitions(rows), hashes_df)
    )
    if not hot_keys:
        return None
    bucket_counts = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"), lit(list(hot_keys.values()))
    )
    return when(key_hash.isin(list(hot_keys)), bucket_counts[key_hash]).otherwise(1)


@lru_cache(maxsize=256)
def _find_hot_key_hashes(plan: _PlanCacheKey) -> dict[int, int]:
    """Map hot key hashes to salt bucket counts. A stale result only affects load balancing."""
    counts_df = planning_sample(plan.digests).rollup("digest").count()
    top_counts = dict(counts_df.orderBy(desc("count")).take(2 * plan.partitions + 1))
    sample_size = top_counts.pop(None, 0)
    return {
        key_hash: math.ceil(
            _SALT_BUCKETS_PER_PARTITION * plan.partitions * count / sample_size
        )
        for key_hash, count in top_counts.items()
        if count >= max(sample_size / (2 * plan.partitions), _MIN_HOT_KEY_SAMPLES)
    }


def _salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    num_buckets: Column,
    salt_col: str,
    row_id: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Assign the skewed side's rows to salt buckets and replicate the other side to every bucket.

    Without ``row_id``, the salt is derived from the input partition id. This distributes even
    identical rows and, unlike a random salt, is deterministic across task retries.
    """
    salt_source = xxhash64(row_id) if row_id else spark_partition_id()
    return (
        skewed_df.withColumn(salt_col, pmod(salt_source, num_buckets).cast("int")),
        other_df.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
    )
