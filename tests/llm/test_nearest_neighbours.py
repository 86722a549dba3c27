"""Tests for graph-based approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from fairsky.llm import nearest_neighbours
from fairsky.llm.nearest_neighbours import (
    GraphIndexConfig,
    build_index,
    measure_recall,
    search,
)
from fairsky.llm.pruned_graph import beam_search, build_graph, robust_prune
from tests.building import table
from tests.llm.corpus import with_colliding_columns


def make_embeddings_df(spark, pairs):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return table(spark, "vec_id long, embedding array<double>", records)


def test_narrow_beam_has_high_recall_on_noise_and_tight_clusters():
    rng = np.random.default_rng(0)
    clusters = np.repeat(rng.normal(size=(5, 48)), 200, axis=0) + rng.normal(
        0, 0.02, (1000, 48)
    )
    points = np.vstack([clusters, rng.normal(size=(1500, 48))])
    graph = build_graph(points, degree=32, beam=48, alpha=1.2, seed=0)
    queries = points[::25] + rng.normal(0, 0.01, (100, 48))
    ground_truth = np.linalg.norm(queries[:, None] - points, axis=2).argsort(axis=1)[
        :, :10
    ]
    results = beam_search(points, graph, queries, 32)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, results)
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize(("alpha", "neighbours"), [(1.0, [1, 4, -1]), (1.2, [1, 4, 3])])
def test_pruning_drops_redundant_edges_and_higher_alpha_keeps_long_edges(
    alpha, neighbours
):
    points = np.array([[0.0], [1.0], [2.0], [10.0], [-3.0]])
    candidates = np.array([[3, 2, 1, 1, 4, 0, -1]])
    assert robust_prune(points, np.array([0]), candidates, 3, alpha).tolist() == [
        neighbours
    ]


def test_search_across_shards_and_query_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "QUERY_BLOCK_ROWS", 5)
    points = np.random.default_rng(1).normal(size=(1500, 12))
    points[::3] = points[0]
    vectors_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index_df = build_index(vectors_df, GraphIndexConfig(shard_rows=400))
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    expected = []
    for query in range(0, 1500, 100):
        neighbours = sorted(
            (math.dist(points[query], points[other]), other)
            for other in range(1500)
            if other != query
        )
        expected += [
            (query, rank, other, pytest.approx(dist))
            for rank, (dist, other) in enumerate(neighbours[:10], start=1)
        ]
    assert (
        list(
            map(
                tuple,
                search(index_df, queries_df).orderBy("query_id", "rank").collect(),
            )
        )
        == expected
    )
    assert index_df.selectExpr("sum(size(vec_ids))").first()[0] == 1500
    assert measure_recall(index_df, queries_df) == 1


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [1e150, 0.0]),
        (4, [1.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    vectors_df = with_colliding_columns(
        make_embeddings_df(
            spark, [*valid, (None, [1.0, 0.0]), *enumerate(invalid, 100)]
        )
    )
    actual = (
        search(build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2, 3)"))
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, pytest.approx(1e150)),
    ]


@pytest.mark.parametrize("pairs", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, pairs):
    vectors_df = make_embeddings_df(spark, pairs)
    assert search(build_index(vectors_df), vectors_df).isEmpty()
