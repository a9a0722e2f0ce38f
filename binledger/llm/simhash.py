"""Near-duplicate detection: group documents by the Hamming distance of their SimHashes."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from binledger.llm import corpus
from binledger.llm.hamming_trie import find_spanning_edges
from binledger.operators.graph import connected_components_from_edges
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage

_HASH_SEED = 42
_VOTE_BATCH_SIZE = 1 << 16


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a signed integer.

    ASCII letters are lower-cased, and every shingle of ``shingle_words`` words is hashed with
    XXH64, including duplicates. A bit is set if more than half of the hashes have it set. A text
    with fewer words forms a single shingle. A text that is null or has no words hashes to 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_bits``. ``component_id``
    is the smallest id in the row's connected component, including its own, or null if all are null.
    Null and empty texts count as duplicates of each other. Only distinct fingerprints are compared,
    so even millions of exact duplicates add no search cost.
    """
    fingerprints = stage(
        docs.select(corpus.doc_id(), _fingerprint_column(shingle_words))
    )
    representatives = _find_group_representatives(fingerprints, col("doc_id"), max_bits)
    component_id = coalesce("leader", "doc_id").alias("component_id")
    return skew_join(fingerprints, representatives, "fingerprint", "left").select(
        *fingerprints.columns, component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids sorted last. Ties are broken by hashes of
    the row's values, and identical rows are deduplicated.
    """
    id_sort_keys = [isnull("doc_id").alias("no_id"), corpus.doc_id()]
    dedup_key = struct(*id_sort_keys, xxhash64(corpus.text()).alias("text")).alias(
        "identity"
    )
    fingerprints = stage(docs.select(dedup_key, _fingerprint_column(shingle_words)))
    representatives = _find_group_representatives(
        fingerprints, col("identity"), max_bits
    )
    duplicates = skew_join(fingerprints, representatives, "fingerprint").filter(
        "identity != leader"
    )

    keyed_docs = corpus.with_working_columns(
        docs, dedup_key, xxhash64(struct("*").cast("string")).alias("values")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("values"))
    unique_docs = keyed_docs.withColumn("copy", row_number).filter("copy = 1")
    deduplicated = unique_docs.join(
        duplicates.select("identity").distinct(), "identity", "anti"
    )
    return corpus.release(deduplicated, docs.columns)


def _fingerprint_column(shingle_words: int) -> Column:
    return fingerprint(corpus.text(), shingle_words).alias("fingerprint")


def _find_group_representatives(
    fingerprints: DataFrame, key: Column, max_bits: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to ``leader``, the group's smallest ``key``."""
    fingerprint_stats = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(key).alias("first"), count("*").alias("copies")
        )
    )
    components = connected_components_from_edges(
        find_spanning_edges(fingerprint_stats.select("fingerprint"), max_bits)
    )
    group_members = stage(
        fingerprint_stats.join(
            components.withColumnRenamed("member", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = stage(
        group_members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return stage(
        skew_join(group_members, representatives, "component").select(
            "fingerprint", "leader"
        )
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
