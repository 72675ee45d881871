"""Fit and apply k-means customer segmentation models.

A model is a plain table with one row per cluster: its centre, its segment name and the scaling parameters used for
fitting. It can be saved, reloaded and applied to any customers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.errors import SegmentationError
from shopstrata.operators import kmeans
from shopstrata.operators.features import (
    FEATURES,
    SCALING_COLUMNS,
    coordinates_sql,
    fit_scaling,
    with_features,
)
from shopstrata.operators.partitions import choose_partition_count
from shopstrata.operators.rfm import METRICS
from shopstrata.operators.segments import (
    SEGMENTS,
    candidate_struct,
    centre_batches,
    rank_profiles,
)
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import local_table

CENTRE_COLUMNS = ("centre_r", "centre_f", "centre_m")
CLUSTER_COLUMNS = ("cluster_id", *CENTRE_COLUMNS, "customers", "sum_squares")

# Approximate number of groups fitted together in one batch. The batch size does not affect results.
GROUPS_PER_BATCH = 256


def fit_segments(
    metrics: DataFrame,
    by: Sequence[str] = (),
    starts: int = kmeans.NUM_INITS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Fit four clusters for each ``by`` group of scorable customers and label them by rank.

    Groups with fewer than four distinct RFM points are skipped. Without ``by``, this raises ``SegmentationError``.
    """
    groups, num_batches = _assign_group_batches(metrics, by)
    points = _to_weighted_points(metrics, groups, by)
    batch_results = []
    for batch in range(num_batches):
        best_fits = kmeans.fit_best_clusterings(
            points.where(F.col("batch") == batch), [len(SEGMENTS)], starts, seed
        )
        if not best_fits and not by:
            raise SegmentationError(
                "Cannot form four non-empty clusters: at least four customers must differ in their RFM metrics."
            )
        rows = [
            (batch, result.group, *row) for result in best_fits for row in result.rows()
        ]
        clusters = local_table(
            metrics.sparkSession, rows, f"batch int, group int, {kmeans.CLUSTER_DDL}"
        )
        batch_results.append(
            materialize(clusters, "clusters") if num_batches > 1 else clusters
        )
    ranked = rank_profiles(
        reduce(DataFrame.union, batch_results).join(groups, ["batch", "group"]),
        "cluster_id",
        by,
    )
    segment = F.col("ranked_label").alias("customer_segment")
    return _materialize(
        ranked.select(*by, segment, *CLUSTER_COLUMNS, *SCALING_COLUMNS), by
    )


def apply_model(
    metrics: DataFrame, model: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Assign ``kmeans_cluster`` and ``customer_segment`` to scorable customers, dropping groups without a model."""
    cluster = F.struct(
        "cluster_id", F.array(*CENTRE_COLUMNS).alias("centre"), "customer_segment"
    )
    group_models = model.groupBy(*by, *SCALING_COLUMNS).agg(
        F.sort_array(F.collect_list(cluster)).alias("clusters")
    )
    candidates = (
        candidate_struct(
            coordinates_sql(f"clusters[{i}].centre"),
            i,
            F.col("clusters")[i]["customer_segment"],
        )
        for i in range(len(SEGMENTS))
    )
    return (
        with_features(metrics, group_models, by)
        .where("clusters IS NOT NULL")
        .withColumn("nearest", F.least(*candidates))
        .withColumns(
            {
                "kmeans_cluster": F.col("nearest.cluster"),
                "customer_segment": F.col("nearest.segment"),
            }
        )
        .select(*metrics.columns, "kmeans_cluster", "customer_segment")
    )


def compare_cluster_counts(
    metrics: DataFrame,
    cluster_counts: Sequence[int],
    starts: int = kmeans.NUM_INITS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Return the best model's clusters for each ``k``, skipping values that cannot yield ``k`` non-empty clusters."""
    groups, _ = _assign_group_batches(metrics)
    best_fits = kmeans.fit_best_clusterings(
        _to_weighted_points(metrics, groups), cluster_counts, starts, seed
    )
    rows = [
        (len(result.centres), *row) for result in best_fits for row in result.rows()
    ]
    return local_table(
        metrics.sparkSession, rows, f"k int, {kmeans.CLUSTER_DDL}"
    ).select("k", *CLUSTER_COLUMNS)


def refine_centres(metrics: DataFrame, centres: DataFrame) -> DataFrame:
    """Warm-start k-means from the stored centres. Each cluster keeps the segment name of its initial centre."""
    groups, _ = _assign_group_batches(metrics)
    points = _to_weighted_points(metrics, groups)
    centre_metrics = centres.withColumnsRenamed(
        {f"centre_{name}": name for name in METRICS}
    )
    scaled = with_features(centre_metrics, groups).dropna(subset=list(FEATURES))
    initial_centres = [centre for batch in centre_batches(scaled) for centre in batch]
    rows = []
    if initial_centres:
        init = kmeans.Initialization(
            0,
            np.array(
                [[centre[name] for name in FEATURES] for centre in initial_centres]
            ),
        )
        (result,) = kmeans.converge(points, [init])
        (stats,) = kmeans.compute_cluster_stats(
            kmeans.pack_blocks(points), [result.next_start()]
        )
        rows = [
            (centre.customer_segment, result.iteration, *row)
            for centre, row in zip(initial_centres, stats.rows())
        ]
    refined = local_table(
        metrics.sparkSession,
        rows,
        f"customer_segment string, rounds int, {kmeans.CLUSTER_DDL}",
    )
    return refined.select(
        "customer_segment", *CENTRE_COLUMNS, "rounds", "customers", "sum_squares"
    )


def _materialize(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize a small per-group result. Without ``by``, collect it to the driver instead of writing files."""
    return (
        materialize(df, "model")
        if by
        else local_table(df.sparkSession, df.collect(), df.schema)
    )


def _assign_group_batches(
    metrics: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Return each group's scaling parameters, ``batch`` and ``group`` index within that batch, plus the batch count."""
    scaling = _materialize(fit_scaling(metrics, by), by)
    if not by:
        return scaling.selectExpr("*", "0 AS batch", "0 AS group"), 1
    num_batches = max(1, math.ceil(scaling.count() / GROUPS_PER_BATCH))
    batched = scaling.withColumn("batch", F.pmod(F.hash(*by), F.lit(num_batches)))
    return (
        batched.withColumn(
            "group", F.row_number().over(Window.partitionBy("batch").orderBy(*by)) - 1
        ),
        num_batches,
    )


def _to_weighted_points(
    metrics: DataFrame, groups: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate customers with identical metrics into one weighted point.

    This reduces the work in every iteration, and the savings grow with the number of customers.
    """
    metric_columns = (F.col(name).cast("double").alias(name) for name in METRICS)
    weighted_metrics = metrics.groupBy(*by, *metric_columns).agg(
        F.count("*").alias("weight")
    )
    points = with_features(weighted_metrics, groups, by).withColumn(
        "identity", F.xxhash64(*by, *METRICS)
    )
    points = points.select("batch", "group", "identity", "weight", *METRICS, *FEATURES)
    return materialize(
        kmeans.sort_by_locality(
            points, choose_partition_count(metrics.sparkSession, metrics.count())
        ),
        "points",
    )
