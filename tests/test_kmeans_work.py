"""K-means pruning skips distance computations without changing the sampled centroids or cluster sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.operators import cluster_sums, kmeans, partitions, stability
from tests import brute_force


def make_scattered_points(spark, num_points: int, side: float):
    axes = enumerate(zip(kmeans.METRICS, kmeans.FEATURES))
    columns = (
        f"{side}D * hash(id, {axis}) / pow(2, 32) AS {name}"
        for axis, names in axes
        for name in names
    )
    return spark.range(num_points).selectExpr(
        "0 AS batch", "0 AS group", "1 + id % 3 AS weight", "id AS identity", *columns
    )


def test_candidate_pruning_does_not_change_initial_centroids(spark, monkeypatch):
    def in_each_task_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_in_each_task(candidates_df, *args)

    def sample_centroids() -> dict:
        return {
            init.number: init.centres.tolist()
            for init in kmeans.sample_initializations(points_df, [3], starts=3, seed=7)
        }

    points_df = make_scattered_points(spark, 100_000, side=3.0)
    candidate_counts = []
    original_in_each_task = kmeans._in_each_task
    monkeypatch.setattr(kmeans, "_in_each_task", in_each_task_spy)
    centroids_with_pruning = sample_centroids()
    assert len(candidate_counts) == 3 and max(candidate_counts) < 10_000

    monkeypatch.setattr(kmeans, "LIKELY_KEY", 0)
    assert sample_centroids() == centroids_with_pruning
    assert candidate_counts.count(100_000) == 3
    monkeypatch.setattr(kmeans, "LIKELY_KEY", 0.2)
    assert sample_centroids() == centroids_with_pruning


def test_dense_points_use_finer_precomputed_bounding_boxes(spark, monkeypatch):
    points_df = kmeans.sort_by_locality(
        make_scattered_points(spark, 40_000, side=0.125), tasks=1
    )
    blocks = pa.Table.from_pylist(
        [row.asDict() for row in kmeans.pack_blocks(points_df).collect()]
    ).to_batches()
    monkeypatch.setattr(
        cluster_sums, "_outlines", lambda *_: pytest.fail("The boxes were built again.")
    )
    ((_, boxes),) = cluster_sums.unpack(3, blocks)

    centroids = np.array([[-0.03, 0.0, 0.0], [0.05, 0.01, 0.0]])
    assert boxes.counts[boxes.nearest(centroids)[1]].sum() > 30_000
    values = np.array(
        points_df.select("weight", *kmeans.FEATURES, *kmeans.METRICS).collect()
    )
    distances = brute_force.squared_distances(values[:, 1:4], centroids)
    weighted_stats = (
        np.column_stack([np.ones(len(values)), distances.min(axis=1), values[:, 1:]])
        * values[:, :1]
    )
    expected = [
        weighted_stats[distances.argmin(axis=1) == cluster].sum(axis=0)
        for cluster in range(len(centroids))
    ]
    np.testing.assert_allclose(boxes.sums(centroids), expected, rtol=1e-10)


def test_bootstrap_partition_count_scales_with_customers_and_trials(spark, monkeypatch):
    def fit_segments_spy(resampled_df, *args):
        partition_counts.append(resampled_df.rdd.getNumPartitions())
        return original_fit_segments(resampled_df, *args)

    partition_counts = []
    original_fit_segments = stability.fit_segments
    monkeypatch.setattr(stability, "fit_segments", fit_segments_spy)
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 40)
    metrics = (f"id % 4 AS {name}" for name in kmeans.METRICS)
    customers_df = spark.range(0, 80, 1, 1).selectExpr(
        "string(id) AS customer_id", *metrics
    )
    assert [
        row.stability
        for row in stability.compute_bootstrap_stability(
            customers_df, trials=2
        ).collect()
    ] == [1.0] * 80
    assert partition_counts == [6]
