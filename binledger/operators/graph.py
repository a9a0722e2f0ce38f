"""Graph algorithms as iterative joins, staged so executor loss recomputes at most one step."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from binledger.operators.skew import skew_join
from binledger.sources.scratch import scratch_folder, stage, stage_if_large
from binledger.sources.tables import union_all


def connected_components_from_groups(memberships: DataFrame) -> DataFrame:
    """Find the connected components of members linked transitively by shared groups.

    Takes distinct ``(member, group)`` rows, and returns ``(member, component)`` for every member
    that shares a group. ``component`` is one of the component's members.

    Each group is modelled as a star graph centred on its smallest member, rather than a clique.
    """
    hubs = memberships.groupBy("group").agg(F.min("member").alias("hub"))
    return connected_components_from_edges(
        skew_join(memberships, hubs, "group").select("member", "hub")
    )


def connected_components_from_edges(raw_edges: DataFrame) -> DataFrame:
    """Return ``(member, component)`` for every node linked to another in a two-column edge list.

    In each iteration, every node points to the lowest-hash node among itself and its neighbours,
    then merges into that node's target. This contracts even a long path by a constant factor.
    """
    edges = stage(_normalize_edges(raw_edges, *raw_edges.columns))
    mappings = []
    while not edges.isEmpty():
        parents = stage_if_large(_min_hash_neighbours(edges, seed=len(mappings)))
        mapping = stage(_relabel(parents, "component", parents))
        mappings.append(mapping)
        edges = stage(
            _normalize_edges(
                _relabel(_relabel(edges, "a", mapping), "b", mapping), "a", "b"
            )
        )
    labels = mappings.pop() if mappings else edges.toDF("member", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, where members sharing a group are one hop apart.

    Takes distinct ``(member, group)`` rows and distinct ``member`` sources. Returns ``(member,
    hops, source)`` for each reachable member, breaking distance ties by the smallest source.

    Levels are written as partitions of one table, so the result is a single scan at any depth.
    Visited members are pruned each time the depth doubles. This shrinks later joins without
    staging a copy of the memberships at every hop of a long chain.
    """
    spark = sources.sparkSession
    memberships = stage(memberships)
    folder = scratch_folder(spark)
    levels = [
        stage(
            sources.select("member", col("member").alias("source")), f"{folder}/hops=0"
        )
    ]
    reader = spark.read.schema(levels[0].withColumn("hops", lit(0)).schema)
    for hops in count(1):
        if levels[-1].isEmpty():
            return reader.parquet(folder).select("member", "hops", "source")
        groups = stage_if_large(_spread(memberships, levels[-1], "member", "group"))
        if hops.bit_count() == 1:
            visited = reader.parquet(folder).select("member")
            memberships = stage(skew_join(memberships, visited, "member", "left_anti"))
        reached = _spread(memberships, groups, "group", "member")
        # A previously visited neighbour can only be in one of the last two levels.
        frontier = reached.join(union_all(levels[-2:]), "member", "left_anti")
        levels.append(stage(frontier, f"{folder}/hops={hops}"))


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each node to its terminal node, given one ``(node, next)`` edge per node.

    Returns ``(node, end, hops)``; ``end`` and ``hops`` are null if the path enters a cycle. Uses
    pointer jumping to double the distance covered per iteration. Once an iteration resolves no
    new path, all remaining paths lead into cycles.
    """
    initial_cols = [col("next").alias("end"), lit(1).cast("bigint").alias("hops")]
    paths = stage(edges.select("node", *initial_cols, lit(False).alias("done")))
    done = col("done")
    unresolved_count = paths.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        paths = stage(
            paths.filter(done).unionByName(_extend_paths(paths.filter(~done), paths))
        )
        unresolved_count, previous_count = paths.filter(~done).count(), unresolved_count
    return paths.select("node", *(when(done, col(c)).alias(c) for c in ("end", "hops")))


def _normalize_edges(rows: DataFrame, one: str, other: str) -> DataFrame:
    edges = rows.select(least(one, other).alias("a"), greatest(one, other).alias("b"))
    return edges.filter(col("a") != col("b")).distinct()


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("member"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("member").agg(
        min_by("offer", hash_node("offer")).alias("component")
    )


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        col("member").alias(column), col("component").alias("_label")
    )
    labelled = skew_join(rows, lookup, column, "left")
    return labelled.withColumn(column, coalesce("_label", column)).select(rows.columns)


def _spread(
    memberships: DataFrame, reached: DataFrame, origin: str, target: str
) -> DataFrame:
    candidates = skew_join(memberships, reached, origin)
    return candidates.groupBy(target).agg(F.min("source").alias("source"))


def _extend_paths(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    next_segment = struct("end", "hops", "done").alias("rest")
    joined = skew_join(
        unresolved, paths.select(col("node").alias("end"), next_segment), "end", "left"
    )
    return joined.select(
        "node",
        coalesce("rest.end", "end").alias("end"),
        (col("hops") + coalesce("rest.hops", lit(0))).alias("hops"),
        coalesce("rest.done", lit(True)).alias("done"),
    )
