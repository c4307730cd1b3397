"""Test approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.neighbours import build_index, measure_recall, search
from tallyhouse.llm.queries import nearest_embeddings
from tallyhouse.llm.router import build_knn_graph, partition_graph
from tests.builders import read_rows
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vector_df(spark, points):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
    )


def recall_by_brute_force(results, points, query_ids):
    """Return recall@10, asserting that each query has ten results ranked by exact distance."""
    hits = 0
    assert len(results) == 10 * len(query_ids)
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(
            (row.score, row.vec_id, row.rank)
            for row in results
            if row.query_id == query_id
        )
        assert rows == [
            (pytest.approx(distances[row[1]], rel=1e-12), row[1], rank)
            for rank, row in enumerate(rows, 1)
        ]
        hits += len(
            {row[1] for row in rows} & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(results)


def test_graph_partitions_are_balanced_and_follow_clusters():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(0, 3, (8, 16)), 100, axis=0) + rng.normal(
        size=(800, 16)
    )
    graph = build_knn_graph(points)
    partition_ids = partition_graph(points, graph, 8, rng)
    assert all(90 <= size <= 110 for size in np.bincount(partition_ids))
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def test_index_fitted_on_sample_needs_few_probes_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(0, 3, (40, 24))[rng.integers(40, size=6000)] + rng.normal(
        size=(6000, 24)
    )
    vectors_df = make_vector_df(spark, points)
    index = build_index(vectors_df, sample_rows=2500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.sizes.sum() == 6000 and index.probes <= len(index.sizes) / 5
    recall = recall_by_brute_force(
        search(index, queries_df).collect(), points, range(0, 6000, 20)
    )
    assert recall >= 0.9 and measure_recall(index, queries_df) == pytest.approx(recall)


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark):
    points = np.random.default_rng(3).normal(100, 1, (1500, 8))
    points[::3] = points[0]
    vectors_df = make_vector_df(spark, points)
    results = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
    ).collect()
    assert recall_by_brute_force(results, points, range(0, 1500, 20)) >= 0.9
    assert sorted((row.vec_id, row.score) for row in results if row.query_id == 0) == [
        (n, 0) for n in range(3, 33, 3)
    ]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
        [1.0] * 50_000,
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [0.0, -4.0]),
        (None, [3.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(
            rows + list(enumerate(invalid_vectors, 10)), VECTOR_SCHEMA
        )
    )
    assert sorted(search(build_index(vectors_df), vectors_df).collect()) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 8.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert search(build_index(vectors_df), vectors_df).collect() == []


def test_recall_on_sample_embeddings(spark, medium):
    embeddings = sorted(read_rows(medium, "embeddings"), key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in embeddings])
    assert (
        recall_by_brute_force(
            nearest_embeddings(spark, medium).collect(),
            points,
            range(0, len(points), 100),
        )
        >= 0.9
    )
