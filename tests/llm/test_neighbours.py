"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from dugout.llm.hnsw import EMPTY_SLOT, Graph, sample_levels
from dugout.llm.jobs import nearest_embeddings
from dugout.llm.neighbours import BEAM, CANDIDATES, LINKS, SHARD_ROWS, VectorIndex
from dugout.storage import materialize
from tests.support import physical_plan, query_duckdb, collect_sorted_tuples

RESULT_COLUMNS = "query_id rank vec_id score"


def make_embeddings_df(spark, rows):
    return materialize(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def brute_force_knn(vectors, query_ids, k=10):
    def euclidean_distance(left, right):
        total = 0.0
        for a, b in zip(left, right):
            total += (a - b) * (a - b)
        return math.sqrt(total)

    results = []
    for query_id in sorted(query_ids):
        neighbours = sorted(
            (euclidean_distance(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        results += [
            (query_id, rank, n, score)
            for rank, (score, n) in enumerate(neighbours[:k], 1)
        ]
    return results


def graph_recall(points, queries, beam):
    results = Graph.build(points, LINKS, CANDIDATES).search(queries, beam)
    ground_truth = (
        np.square(points - query).sum(axis=1).argsort()[:10] for query in queries
    )
    return np.mean(
        [
            np.isin(nearest, nodes[:10]).mean()
            for nearest, nodes in zip(ground_truth, results)
        ]
    )


def test_high_recall_on_full_shard_of_unclustered_vectors():
    points = np.random.default_rng(0).normal(size=(SHARD_ROWS + 100, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    assert graph_recall(points[100:], points[:100], BEAM) >= 0.95


def test_high_recall_with_tight_clusters_and_many_near_duplicates():
    rng = np.random.default_rng(1)
    cluster_ids = np.maximum(rng.integers(-20, 40, 4200), 0)
    noise = rng.normal(size=(4200, 32)) * np.where(cluster_ids, 0.05, 1e-6)[:, None]
    points = rng.normal(size=(40, 32))[cluster_ids] + noise
    assert graph_recall(points[200:], points[:200], beam=64) >= 0.97


def test_high_recall_for_queries_near_large_dense_cluster():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6000, 64))
    queries = rng.normal(size=(1000, 64))
    points[::3] = points[0] + 0.01 * points[::3]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearby_queries = queries[np.argsort(queries @ points[0])[-60:]] / 8
    assert graph_recall(points, nearby_queries, BEAM) >= 0.97


def test_high_recall_among_near_duplicates_when_original_is_nearest_to_all():
    points = 1 + 0.01 * np.random.default_rng(6).normal(size=(2100, 64))
    points[100] = 1
    assert graph_recall(points[100:], points[:100], BEAM) >= 0.97


def test_hnsw_layers_shrink_and_link_only_their_own_nodes():
    points = np.random.default_rng(2).normal(size=(1000, 8))
    graph = Graph.build(points, links=4, candidates=16)
    levels = sample_levels(1000, 4)
    sizes = [np.count_nonzero(levels >= level) for level in range(levels[0] + 1)]
    assert sizes == [1000, 250, 62, 15, 3]
    for level, size in enumerate(sizes):
        layer = graph.layer(level)
        assert layer.max() < size and (layer[size:] == EMPTY_SLOT).all()
        assert (layer[:size, 0] != EMPTY_SLOT).all() and (
            layer != np.arange(1000)[:, None]
        ).all()


def test_sharded_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    grid = np.random.default_rng(3).integers(1, 5, (300, 3)).astype(float)
    grid[::3] = 2.0
    vectors = dict(enumerate(grid.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    VectorIndex.build(embeddings_df, shard_rows=70).save(f"{tmp_path}/index")
    index = VectorIndex.load(spark, f"{tmp_path}/index")
    shard_sizes_df = (
        index.nodes.selectExpr("shard", "size(ids) AS ids").groupBy("shard").sum("ids")
    )
    sizes = dict(shard_sizes_df.collect()).values()
    assert index.shards == 5 and sum(sizes) == 300 and max(sizes) < 100

    results_df = index.search(embeddings_df.filter("vec_id % 10 = 0"), block_rows=8)
    assert collect_sorted_tuples(results_df, RESULT_COLUMNS) == brute_force_knn(
        vectors, range(0, 300, 10)
    )
    plan = physical_plan(results_df)
    assert (
        "row_number(), 10, Partial" in plan
        and "Join" not in plan
        and "Broadcast" not in plan
    )


def test_extended_index_finds_old_and_new_rows_and_skips_existing_keys(spark):
    vectors = dict(enumerate(np.random.default_rng(7).normal(size=(120, 4)).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    batch_df = embeddings_df.filter("vec_id >= 40").union(
        make_embeddings_df(spark, [(0, [9.0] * 4), (500, None)])
    )
    index = VectorIndex.build(embeddings_df.filter("vec_id < 60")).extend(
        batch_df, shard_rows=30, links=4
    )
    assert index.shards == 3 and index.extend(batch_df) is index
    results_df = index.search(embeddings_df.filter("vec_id % 10 = 0"))
    assert collect_sorted_tuples(results_df, RESULT_COLUMNS) == brute_force_knn(
        vectors, range(0, 120, 10)
    )


def test_recall_is_measured_against_exhaustive_search(spark):
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(1500, 24)).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(embeddings_df, links=2)
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    exact_df = index.search(queries_df, exhaustive=True)
    assert collect_sorted_tuples(exact_df, RESULT_COLUMNS) == brute_force_knn(
        vectors, range(0, 1500, 100)
    )
    assert (
        0 < index.recall(queries_df, beam=1) < 0.9
        and index.recall(queries_df, beam=1500) == 1
    )


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [3.0]),
        (1, [3.0]),
        (1, [9.0]),
        (2, [3.0, 4.0]),
        (-3, [3.0, 0.0, 1e200]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [math.nan], [math.inf, 1.0]]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [3.0]), *enumerate(invalid_vectors, 10)]
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", *(f"0 AS {name}" for name in "id vector shard block score".split())
    )
    assert collect_sorted_tuples(
        VectorIndex.build(embeddings_df).search(embeddings_df), RESULT_COLUMNS
    ) == [
        (-3, 1, 1, math.inf),
        (-3, 2, 2, math.inf),
        (1, 1, 2, 4.0),
        (1, 2, -3, math.inf),
        (2, 1, 1, 4.0),
        (2, 2, -3, math.inf),
    ]


def test_search_returns_no_rows_for_empty_inputs_or_self_match_only(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = single_row_df.filter("vec_id < 0")
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert VectorIndex.build(embeddings_df).search(queries_df).collect() == []


def test_job_reaches_90_percent_recall_with_exact_distances(spark, large_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in query_duckdb(large_tables, "FROM embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = collect_sorted_tuples(
        nearest_embeddings(spark, large_tables), RESULT_COLUMNS
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    pairs = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
        for rows in (actual, expected)
    )
    assert len(set.intersection(*pairs)) >= 0.9 * len(expected)


def test_build_rejects_fewer_than_two_links(spark):
    with pytest.raises(ValueError, match="two links"):
        VectorIndex.build(spark.range(0), links=1)
