"""Bloom filter joins that select or exclude a few keys without shuffling a whole large table.

When the lookup side is too large to broadcast, its keys are hashed into a Bloom filter, stored as
a table of at most about a million 64-bit words. Only rows that pass the filter reach the exact
join. With very many keys the filter saturates, which only sends more false positives to the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from binledger.sources.sizes import is_small

_WORD_BITS = 20
_BITS_PER_KEY = 3


def bloom_join(df: DataFrame, lookup_df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner join to ``lookup_df``, which is read twice; stage it if it is expensive to compute."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys)
    return _apply_bloom_filter(df, lookup_df, join_keys, "left_semi").join(
        lookup_df, join_keys
    )


def bloom_filter_candidates(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return all rows whose key is in ``lookup_df``, without shuffling ``df``.

    The result may include false positives.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left_semi")
    return _apply_bloom_filter(df, lookup_df, join_keys, "left_semi")


def bloom_filter_misses(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the complement of :func:`bloom_filter_candidates`, without shuffling ``df``."""
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left_anti")
    return _apply_bloom_filter(df, lookup_df, join_keys, "left_anti")


def bloom_anti_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup_df``.

    Both inputs are read more than once; stage them if they are expensive to compute.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, "left_anti")
    candidates_df = _apply_bloom_filter(df, lookup_df, join_keys, "left_semi")
    return _apply_bloom_filter(df, lookup_df, join_keys, "left_anti").unionByName(
        candidates_df.join(lookup_df, join_keys, "left_anti")
    )


def _apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).cast(dtypes[name]) for name in join_keys))
    word_index = shiftrightunsigned(key_hash, 64 - _WORD_BITS)
    bit_offsets = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    bit_masks = (call_function("shiftleft", one, offset) for offset in bit_offsets)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(broadcast(bloom_df), might_contain, how)
