import math

import numpy as np
import pytest

from binledger.llm.nearest import build_index, search

VECTORS_SCHEMA = "id bigint, vector array<double>"


def brute_force_neighbors(vectors_by_id, query_ids, k):
    neighbors = []
    for query_id in query_ids:
        scores = {
            candidate_id: sum(x * y for x, y in zip(vectors_by_id[query_id], vector))
            for candidate_id, vector in vectors_by_id.items()
            if candidate_id != query_id
        }
        top_k = sorted(
            scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
        )[:k]
        neighbors += [
            (query_id, rank, neighbor_id, scores[neighbor_id])
            for rank, neighbor_id in enumerate(top_k, 1)
        ]
    return neighbors


def search_neighbors(vectors, k, **index_options):
    neighbors_df = search(
        build_index(vectors, **index_options),
        vectors.filter("id % 10 = 0"),
        k,
        block_rows=16,
    )
    return sorted(map(tuple, neighbors_df.collect()))


@pytest.fixture(scope="module")
def clusters():
    """Return integer-valued vectors of varying norms in eight clusters; a third are identical."""
    rng = np.random.default_rng(1)
    centroids = rng.integers(-40, 40, (8, 6))
    points = centroids[rng.integers(0, 8, 900)] + rng.integers(-3, 4, (900, 6))
    points[::3] = points[0]
    return dict(enumerate(points.astype(float).tolist()))


def test_search_matches_brute_force_across_shards_and_blocks(spark_at_scale, clusters):
    vectors = spark_at_scale.createDataFrame(list(clusters.items()), VECTORS_SCHEMA)
    actual = search_neighbors(vectors, 5, pivots=12, sample_rows=200, shard_rows=64)
    assert actual == brute_force_neighbors(clusters, range(0, 900, 10), 5)


def test_score_upper_bounds_hold_and_prune_most_annuli(spark, clusters):
    index = build_index(
        spark.createDataFrame(list(clusters.items()), VECTORS_SCHEMA), pivots=24
    )
    entries = index.entries.collect()
    query = np.array(clusters[1])
    upper_bounds = dict(
        zip(index.directory.keys, index.directory.ceilings(query[None])[0])
    )
    scores = [query @ entry.vector for entry in entries]
    assert len(entries) == 900
    assert all(
        score <= upper_bounds[entry.annulus] for score, entry in zip(scores, entries)
    )
    assert (
        sum(bound >= sorted(scores)[-5] for bound in upper_bounds.values())
        < len(upper_bounds) / 2
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_vectors = {
        0: [0.0, 0.0],
        10: [1.0, 2.0],
        11: [3.0],
        12: [],
        20: [-1.0, -1.0, 4.0],
    }
    invalid_rows = [
        (30, None),
        (40, [1.0, None]),
        (50, [math.nan]),
        (60, [math.inf]),
        (None, [9.0]),
    ]
    rows = [*valid_vectors.items(), (10, [1.0, 2.0]), (10, [5.0, 5.0]), *invalid_rows]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS floor"
    )
    assert search_neighbors(vectors, 9) == brute_force_neighbors(
        valid_vectors, [0, 10, 20], 9
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbors_without_candidates(spark, rows):
    assert search_neighbors(spark.createDataFrame(rows, VECTORS_SCHEMA), 5) == []
