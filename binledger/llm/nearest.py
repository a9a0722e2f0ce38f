"""Exact top-k maximum inner product search using a pivot-distance index.

An extra component lifts all vectors onto the unit sphere, where a higher inner product with a query
means a shorter distance. Each vector is keyed by its nearest pivot and its distance from that
pivot, which partitions the index into annuli. The triangle inequality gives a lower bound on the
distance from a query to any vector in an annulus. A query therefore scans annuli nearest first, and
stops at the first one whose score upper bound is below its k-th best score.

Consecutive annuli are grouped into shards of bounded size. A query first searches its nearest
shard, then uses the k-th best score from that shard to prune the remaining ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from binledger.llm.batches import start_offsets
from binledger.llm.corpus import bounded_sample
from binledger.operators.skew import skew_join
from binledger.sources.scratch import stage

_ANNULI_PER_PIVOT = 16
_LLOYD_STEPS = 8
_ROUTING_ROWS = 512

# Relax bounds by much more than the rounding error in a distance, so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Sphere:
    """The unit sphere that the indexed vectors are lifted onto."""

    dimensions: int
    longest: float

    def lift(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_matrix(vectors, self.dimensions) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )


@dataclass(frozen=True)
class _AnnulusDirectory:
    """Annulus metadata sorted by key, with at most 16 annuli per pivot regardless of index size."""

    sphere: _Sphere
    pivots: np.ndarray
    keys: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    first_shard: np.ndarray
    last_shard: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        unit_queries = queries / np.where(norms > 0, norms, 1)
        pivot_distances = _cosines_to_distances(unit_queries @ self.pivots[:, :-1].T)[
            :, self.keys // _ANNULI_PER_PIVOT
        ]
        min_distances = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        return (
            norms
            * self.sphere.longest
            * (1 - min_distances**2 / 2 + _DISTANCE_TOLERANCE)
        )


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index.

    ``entries`` holds the ``id``, ``vector``, ``annulus`` and ``shard`` of every valid vector.
    """

    entries: DataFrame
    directory: _AnnulusDirectory


def build_index(
    vectors: DataFrame,
    pivots: int = 64,
    sample_rows: int = 8192,
    shard_rows: int = 8192,
) -> PivotIndex:
    """Build an index over ``(id, vector)`` rows, fitting the pivots on ``sample_rows`` of them.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    are deduplicated by keeping the smallest vector. Short vectors are zero-padded. An oversized
    annulus, such as one with many identical vectors, is split across shards of about
    ``shard_rows`` rows.
    """
    valid_vectors = stage(_get_valid_vectors(vectors))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    dimensions, max_norm = valid_vectors.agg(
        F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    sphere = _Sphere(dimensions or 0, max_norm or 1.0)
    sample = (
        bounded_sample(valid_vectors, sample_rows).toArrow()["vector"].combine_chunks()
    )
    centroids = _fit_pivots(sphere.lift(sample), pivots)
    schema = "id bigint, vector array<double>, annulus bigint, distance double"
    keyed = stage(
        valid_vectors.mapInArrow(partial(_assign_annuli, sphere, centroids), schema)
    )

    annulus_stats = keyed.groupBy("annulus").agg(
        count("*"), F.min("distance"), F.max("distance")
    )
    keys, sizes, inner_radii, outer_radii = (
        c.to_numpy() for c in annulus_stats.toArrow().sort_by("annulus").columns
    )
    starts = start_offsets(sizes)
    annulus_offsets = vectors.sparkSession.createDataFrame(
        pa.table({"annulus": keys, "start": starts, "size": sizes})
    )
    shard = expr(f"(start + pmod(xxhash64(id), size)) div {shard_rows}").alias("shard")
    entries = keyed.join(broadcast(annulus_offsets), "annulus").select(
        "id", "vector", "annulus", shard
    )
    shard_ranges = starts // shard_rows, (starts + sizes - 1) // shard_rows
    return PivotIndex(
        entries,
        _AnnulusDirectory(
            sphere, centroids, keys, inner_radii, outer_radii, *shard_ranges
        ),
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int, block_rows: int = 2048
) -> DataFrame:
    """Find the exact top ``k`` matches by inner product for each ``(id, vector)`` query.

    Returns ``query_id``, 1-based ``rank``, ``id`` and ``score``, with fewer than ``k`` rows per
    query if there are too few candidates. Ties go to the smaller id, and the entry with the query's
    own id is excluded. Queries are filtered and deduplicated as in :func:`build_index`. Scores of
    integer-valued vectors are exact up to 2**53. A task holds one shard and about ``block_rows``
    queries at a time.
    """
    route = partial(_route_queries, index.directory)
    routed_schema = (
        "id bigint, vector array<double>, floor double, shards array<bigint>"
    )
    valid_queries = _get_valid_vectors(queries).withColumn("floor", lit(-np.inf))
    initial_routes = stage(valid_queries.mapInArrow(route, routed_schema))
    initial_matches = stage(_search_routed_shards(index, initial_routes, k, block_rows))

    kth_score = when(count("*") == k, F.min("score")).alias("floor")
    thresholds = initial_matches.groupBy(col("query_id").alias("id")).agg(kth_score)
    searched_queries = initial_routes.select(
        "id", "vector", get("shards", 0).alias("home")
    )
    remaining_routes = stage(
        searched_queries.join(thresholds, "id", "left").mapInArrow(route, routed_schema)
    )

    candidates = initial_matches.unionByName(
        _search_routed_shards(index, remaining_routes, k, block_rows)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("id").cast("bigint"), col("vector").cast("array<double>")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < np.inf)
    valid_vectors = typed.filter(isnotnull("id") & is_finite)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _search_routed_shards(
    index: PivotIndex, routed_queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` per routed shard, replicating a shard for each query block."""
    shard_queries = routed_queries.select(
        "id", "vector", "floor", explode("shards").alias("shard")
    )
    block_counts = stage(
        shard_queries.groupBy("shard").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
    )
    query_block_id = pmod(xxhash64("id"), "blocks")
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    queries = skew_join(shard_queries, block_counts, "shard").select(
        *shard_queries.columns, query_block_id
    )
    entries = skew_join(index.entries, block_counts, "shard").select(
        *index.entries.columns, all_block_ids
    )
    queries = queries.toDF(*shard_queries.columns, "block")
    entries = entries.toDF(*index.entries.columns, "block")
    directory = index.directory
    return (
        queries.groupBy("shard", "block")
        .cogroup(entries.groupBy("shard", "block"))
        .applyInArrow(
            lambda query_block, shard: _search_shard(directory, k, query_block, shard),
            "query_id bigint, id bigint, score double",
        )
    )


def _search_shard(
    directory: _AnnulusDirectory, k: int, query_block: pa.Table, shard: pa.Table
) -> pa.Table:
    """Scan each query's annuli by descending score bound, doubling the number in each round."""
    shard = shard.sort_by([("annulus", "ascending"), ("id", "ascending")])
    queries, vectors = (
        _to_matrix(table["vector"].combine_chunks(), directory.sphere.dimensions)
        for table in (query_block, shard)
    )
    query_ids, ids, thresholds = (
        c.to_numpy() for c in (query_block["id"], shard["id"], query_block["floor"])
    )
    keys, starts = np.unique(shard["annulus"].to_numpy(), return_index=True)
    rows_by_annulus = np.split(np.arange(len(ids)), starts[1:])
    upper_bounds = directory.ceilings(queries)[:, np.searchsorted(directory.keys, keys)]
    scan_rounds = np.log2(
        1 + np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
    ).astype(int)

    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)
    for scan_round in range(len(keys).bit_length()):
        should_scan = (scan_rounds == scan_round) & (
            upper_bounds >= np.maximum(thresholds, best_scores[:, -1])[:, None]
        )
        if not should_scan.any():
            break
        for annulus in np.flatnonzero(should_scan.any(axis=0)):
            query_rows = np.flatnonzero(should_scan[:, annulus])
            entry_rows = rows_by_annulus[annulus]
            for chunk in np.array_split(
                entry_rows, 1 + (len(query_rows) * len(entry_rows) >> 20)
            ):
                scores = queries[query_rows] @ vectors[chunk].T
                scores[query_ids[query_rows, None] == ids[chunk]] = -np.inf
                top_k = _merge_top_k(
                    best_scores[query_rows], best_ids[query_rows], scores, ids[chunk]
                )
                best_scores[query_rows], best_ids[query_rows] = top_k
    is_match = (best_scores > -np.inf) & (best_scores >= thresholds[:, None])
    matched_query_ids = query_ids[is_match.nonzero()[0]]
    return pa.table(
        {
            "query_id": matched_query_ids,
            "id": best_ids[is_match],
            "score": best_scores[is_match],
        }
    )


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    scores: np.ndarray,
    ascending_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each row's top k, ordered by descending score, then ascending id."""
    k = best_scores.shape[1]
    rows = np.arange(len(scores))
    for _ in range(min(k, len(ascending_ids))):
        max_indices = scores.argmax(axis=1)
        best_scores = np.column_stack([best_scores, scores[rows, max_indices]])
        best_ids = np.column_stack([best_ids, ascending_ids[max_indices]])
        scores[rows, max_indices] = -np.inf
    order = np.lexsort((best_ids, -best_scores))[:, :k]
    return best_scores[rows[:, None], order], best_ids[rows[:, None], order]


def _route_queries(
    directory: _AnnulusDirectory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each query to its nearest shard or, if ``home`` is present, to other unpruned ones."""
    if len(directory.keys) == 0:
        return
    shards_by_annulus = list(
        map(np.arange, directory.first_shard, directory.last_shard + 1)
    )
    for input_batch in batches:
        for start in range(0, len(input_batch), _ROUTING_ROWS):
            batch = input_batch.slice(start, _ROUTING_ROWS)
            upper_bounds = directory.ceilings(
                _to_matrix(batch["vector"], directory.sphere.dimensions)
            )
            thresholds = batch["floor"].fill_null(-np.inf)
            if "home" in batch.column_names:
                is_candidate = upper_bounds >= thresholds.to_numpy()[:, None]
                shards = [
                    np.setdiff1d(
                        np.concatenate(
                            [shards_by_annulus[a] for a in np.flatnonzero(mask)]
                        ),
                        searched_shard,
                    )
                    for mask, searched_shard in zip(
                        is_candidate, batch["home"].to_numpy()
                    )
                ]
            else:
                nearest = zip(
                    upper_bounds.argmax(axis=1), range(start, len(input_batch))
                )
                shards = [
                    [shards_by_annulus[a][row_index % len(shards_by_annulus[a])]]
                    for a, row_index in nearest
                ]
            columns = [
                batch["id"],
                batch["vector"],
                thresholds,
                pa.array(shards, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, names=["id", "vector", "floor", "shards"])


def _assign_annuli(
    sphere: _Sphere, pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cosines = sphere.lift(batch["vector"]) @ pivots.T
        distances = _cosines_to_distances(cosines.max(axis=1))
        distance_bins = np.clip(
            (distances / 2 * _ANNULI_PER_PIVOT).astype(int), 0, _ANNULI_PER_PIVOT - 1
        )
        annuli = cosines.argmax(axis=1) * _ANNULI_PER_PIVOT + distance_bins
        keyed = batch.append_column("annulus", pa.array(annuli))
        yield keyed.append_column("distance", pa.array(distances))


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with spherical k-means. Pivot quality affects pruning but not search results."""
    pivots = sample[:num_pivots] if len(sample) else np.eye(1, sample.shape[1])
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (sample @ pivots.T).argmax(axis=1), sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.where(
            norms > _DISTANCE_TOLERANCE,
            sums / np.maximum(norms, _DISTANCE_TOLERANCE),
            pivots,
        )
    return pivots


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation does not affect scores, since extra components would be multiplied by zero.
    """
    rows = pc.list_slice(vectors, 0, max(dimensions, 1), return_fixed_size_list=True)
    values = rows.flatten().fill_null(0).to_numpy()
    return values.reshape(len(vectors), max(dimensions, 1))[:, :dimensions]
