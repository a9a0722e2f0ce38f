"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

Nodes are traversed in pairs, and a pair is pruned as soon as the distance between its prefixes
exceeds the threshold. Spark traverses the top of the trie with joins, going deeper in dense regions
until every node is small enough for a task. Tasks then traverse the remaining pairs locally.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, struct, when

from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage
from binledger.sources.sizes import shuffle_partitions
from binledger.sources.tables import union_all

_BITS_PER_STEP = 4
_FRONTIER_PAIRS = 1 << 15


def find_spanning_edges(
    fingerprints_df: DataFrame, max_bits: int, node_rows: int = 1 << 15
) -> DataFrame:
    """Return edges that span the connected components of close, distinct ``fingerprint`` values.

    Two fingerprints are close if their Hamming distance is at most ``max_bits``. A task compares
    two nodes of at most ``node_rows`` fingerprints and reduces their close pairs to a spanning
    forest, which avoids emitting every pair in a dense cluster.
    """
    subtries_df, max_depth = _partition_into_subtries(fingerprints_df, node_rows)
    pairs_df = _find_close_node_pairs(subtries_df.select("node"), max_depth, max_bits)
    joined_df = pairs_df.join(subtries_df.toDF("a", "left"), "a").join(
        subtries_df.toDF("b", "right"), "b"
    )
    partitioned_df = joined_df.repartition(shuffle_partitions(joined_df), "a", "b")
    tasks_df = partitioned_df.select(
        "left", when(col("a") != col("b"), col("right")).alias("right")
    )
    return tasks_df.mapInArrow(
        partial(_build_spanning_forests, max_bits), "one bigint, other bigint"
    )


def _ancestor_node(bits: Column, mask: Column, depth: int) -> Column:
    """Return the ancestor node of ``bits`` at ``depth``, capped at the length of ``mask``."""
    mask = mask.bitwiseAND(lit(-(1 << 64 - depth) if depth else 0).cast("bigint"))
    return struct(bits.bitwiseAND(mask).alias("path"), mask.alias("mask"))


def _partition_into_subtries(df: DataFrame, node_rows: int) -> tuple[DataFrame, int]:
    """Return the shallowest nodes with at most ``node_rows`` fingerprints, and their max depth."""
    completed_dfs = []
    for depth in range(0, 65, _BITS_PER_STEP):
        keyed_df = df.withColumn(
            "node", _ancestor_node(col("fingerprint"), lit(-1), depth)
        )
        counts_df = keyed_df.groupBy("node").count()
        oversized_df = stage(counts_df.filter(col("count") > node_rows).select("node"))
        if oversized_df.isEmpty():
            break
        completed_dfs.append(skew_join(keyed_df, oversized_df, "node", "left_anti"))
        df = stage(
            skew_join(keyed_df, oversized_df, "node", "left_semi").select("fingerprint")
        )
    members = collect_list("fingerprint").alias("members")
    return (
        stage(union_all([*completed_dfs, keyed_df]).groupBy("node").agg(members)),
        depth,
    )


def _find_close_node_pairs(
    nodes_df: DataFrame, max_depth: int, max_bits: int
) -> DataFrame:
    """Return each unordered node pair ``(a, b)`` whose prefixes differ in at most ``max_bits``.

    Each step expands both nodes into at most 16 descendants; terminal nodes stay unchanged.
    """
    ancestor_at = partial(_ancestor_node, col("node.path"), col("node.mask"))
    pairs_df = nodes_df.select(
        ancestor_at(0).alias("a"), ancestor_at(0).alias("b")
    ).distinct()
    for depth in range(0, max_depth, _BITS_PER_STEP):
        edges_df = nodes_df.select(
            ancestor_at(depth), ancestor_at(depth + _BITS_PER_STEP)
        ).distinct()
        candidates_df = pairs_df.join(edges_df.toDF("a", "x"), "a").join(
            edges_df.toDF("b", "y"), "b"
        )
        distance = expr("bit_count((x.path ^ y.path) & x.mask & y.mask)")
        matched_df = candidates_df.filter(
            (distance <= max_bits) & expr("a != b OR x <= y")
        )
        pairs_df = stage(matched_df.select("x", "y").toDF("a", "b"))
    return pairs_df


def _build_spanning_forests(
    max_bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            nodes = (side.values.to_numpy() for side in pair if side.is_valid)
            sides = [np.sort(members.view(np.uint64)) for members in nodes]
            leaves = np.concatenate(sides)
            roots = np.arange(len(leaves))
            for src, dst in _find_close_leaf_pairs(
                leaves, len(sides[0]), len(sides[-1]), max_bits
            ):
                _union_trees(roots, src, dst)
            non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
            signed = leaves.view(np.int64)
            yield pa.record_batch(
                {"one": signed[non_roots], "other": signed[roots[non_roots]]}
            )


def _find_close_leaf_pairs(
    leaves: np.ndarray, num_left: int, num_right: int, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of close pairs between the first ``num_left`` and last ``num_right`` leaves.

    Both ranges must be sorted. A node is a range of leaves, split into children by the next bit.
    Once both nodes contain a single leaf, their remaining bits are compared in one operation.
    """
    zeros_before = np.zeros((64, len(leaves) + 1), np.int32)
    for depth in range(64):
        np.cumsum(leaves & np.uint64(1 << 63 - depth) == 0, out=zeros_before[depth, 1:])
    stack = [
        (
            0,
            np.array(
                [[0], [num_left], [len(leaves) - num_right], [len(leaves)], [0]],
                np.int32,
            ),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        src = pairs[0, is_leaf_pair]
        dst = pairs[2, is_leaf_pair]
        is_close = np.bitwise_count(leaves[src] ^ leaves[dst]) <= max_bits
        yield src[is_close], dst[is_close]
        if not is_leaf_pair.all():
            children = _expand_child_pairs(
                pairs.compress(~is_leaf_pair, axis=1), zeros_before[depth], max_bits
            )
            for start in range(0, children.shape[1], _FRONTIER_PAIRS):
                stack.append((depth + 1, children[:, start : start + _FRONTIER_PAIRS]))


def _expand_child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, max_bits: int
) -> np.ndarray:
    a_start, a_stop, b_start, b_stop, distance = pairs
    a = a_start, a_start + zeros_before[a_stop] - zeros_before[a_start], a_stop
    b = b_start, b_start + zeros_before[b_stop] - zeros_before[b_start], b_stop
    children = []
    for i, j in ((0, 0), (0, 1), (1, 0), (1, 1)):
        child = np.stack([a[i], a[i + 1], b[j], b[j + 1], distance + (i != j)])
        is_valid = (
            (a[i] < a[i + 1])
            & (b[j] < b[j + 1])
            & (a[i] <= b[j])
            & (child[4] <= max_bits)
        )
        children.append(child.compress(is_valid, axis=1))
    return np.concatenate(children, axis=1)


def _union_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, fully compressing paths in ``roots``."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
