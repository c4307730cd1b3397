"""Tests for nearest neighbour search on densely clustered vectors."""

import numpy as np
import pyarrow as pa

from tallyhouse.operators.recommendations import vectors
from tallyhouse.operators.recommendations.vectors import (
    find_nearest_neighbours,
    normalize_embeddings,
)


def test_recall_is_high_for_dense_multi_block_cluster_and_duplicate_vectors(
    spark, monkeypatch
):
    # Use small buckets so the cluster spans as many blocks as it would in a large table.
    monkeypatch.setattr(vectors, "_BUCKET_SIZES", (24, 24))
    rng = np.random.default_rng(1)
    # The many small clusters are easy enough to meet the mean recall target on their own.
    cluster_sizes = [900, 300, *[12] * 750]
    points = rng.normal(size=(len(cluster_sizes), 64)).repeat(
        cluster_sizes, axis=0
    ) + 0.02 * rng.normal(size=(sum(cluster_sizes), 64))
    points[900:1_200] = points[900]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    embeddings = spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": points.tolist()})
    )

    neighbours = find_nearest_neighbours(normalize_embeddings(embeddings)).toPandas()
    assert (
        len(neighbours.drop_duplicates(["vec_id", "neighbour_id"]))
        == len(neighbours)
        == 10 * len(points)
    )
    assert (neighbours["vec_id"] != neighbours["neighbour_id"]).all()
    dense_neighbours = neighbours[neighbours["vec_id"] < 1_200]
    similarity_thresholds = np.sort(points[:1_200] @ points.T, axis=1)[:, -11]
    is_true_neighbour = (
        dense_neighbours["similarity"]
        >= similarity_thresholds[dense_neighbours["vec_id"]] - 1e-6
    )
    assert is_true_neighbour[dense_neighbours["vec_id"] < 900].mean() >= 0.9
    assert is_true_neighbour[dense_neighbours["vec_id"] >= 900].all()
