"""Batched k-means: all initializations, cluster counts and groups share each pass over the points.

MLlib's ``KMeans`` fits one model per call and accepts no initial centres from Python, so ten initializations per
country or cluster count would scan the customers thousands of times. Here one pass assigns every point for every
unconverged model: each task computes partial sums, and an aggregation returns one row of sums per cluster.

``points`` always has the metrics, their features, a ``weight``, a zero-based ``group``, and an ``identity``: a
hash of the group key and the metrics, from which all randomness is derived.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.numbers import uniform_hash
from shopstrata.operators import cluster_sums
from shopstrata.operators.features import FEATURES
from shopstrata.operators.rfm import METRICS
from shopstrata.sources.scratch import materialize

# Default training parameters.
NUM_INITS = 10
SEED = 42
TOLERANCE = 1e-4
MAX_ITERATIONS = 300

# A reader loads all of a file's blocks into memory at once.
BLOCKS_PER_FILE = 2

# Sampling first considers keys up to this value divided by the group's total weight. Affects performance only.
LIKELY_KEY = 100

CLUSTER_DDL = (
    "cluster_id int, centre_r double, centre_f double, centre_m double, customers bigint, sum_squares double,"
    " mean_recency double, mean_frequency double, mean_monetary double"
)


class Initialization(NamedTuple):
    """Initial centres for one group. ``number`` identifies the initialization within that group."""

    group: int
    centres: np.ndarray
    number: int = 0


@dataclass(frozen=True)
class Clustering:
    """One group's centres and the per-cluster statistics from a pass over its points."""

    group: int
    centres: np.ndarray
    number: int
    iteration: int
    sizes: np.ndarray
    sum_squares: np.ndarray
    feature_means: np.ndarray
    metric_means: np.ndarray

    @property
    def contest(self) -> tuple[int, int]:
        """The model selection key: only the best initialization is kept per group and cluster count."""
        return self.group, len(self.centres)

    @property
    def cost(self) -> float:
        """The inertia, or infinity if a cluster is empty. Uses float32 so equivalent fits tie despite numeric noise."""
        return (
            float(np.float32(self.sum_squares.sum())) if self.sizes.all() else math.inf
        )

    @property
    def movement(self) -> float:
        """The total squared distance the centres would shift in the next iteration."""
        return float(((self.feature_means - self.centres) ** 2).sum())

    def next_start(self) -> Initialization:
        """Return the cluster means as the next centres, rounded to remove floating-point noise from task order."""
        return Initialization(self.group, self.feature_means.round(10), self.number)

    def without_empty_clusters(self) -> Initialization:
        return Initialization(
            self.group, self.next_start().centres[self.sizes > 0], self.number
        )

    def rows(self) -> list[tuple]:
        """Return one row per cluster, matching the ``CLUSTER_DDL`` schema."""
        columns = (self.centres, self.sizes, self.sum_squares, self.metric_means)
        clusters = zip(*(column.tolist() for column in columns))
        return [
            (i, *centre, size, inertia, *means)
            for i, (centre, size, inertia, means) in enumerate(clusters)
        ]


def sort_by_locality(points: DataFrame, tasks: int) -> DataFrame:
    """Sort points by spatial locality so that :func:`compute_cluster_stats` can assign most of them in bulk."""
    partitioned = points.withColumn("cell", _spatial_sort_key()).repartitionByRange(
        tasks, "cell", "identity"
    )
    return partitioned.sortWithinPartitions("cell", "identity").drop("cell")


def _spatial_sort_key() -> Column:
    """Pack the batch, group, grid cell and Z-order within the cell into one long, which sorts faster than many keys."""
    sort_key = F.col("batch").cast("long") * 512 + F.col("group")
    grid_coords = [F.col(name) / cluster_sums.CELL_SIZE for name in FEATURES]
    for coord in grid_coords:
        sort_key = F.shiftleft(sort_key, 9).bitwiseOR(
            (F.floor(coord) + 256).bitwiseAND(511)
        )
    for level in range(1, cluster_sums.SUBDIVISION_LEVELS + 1):
        for coord in grid_coords:
            sort_key = F.shiftleft(sort_key, 1).bitwiseOR(
                F.floor(coord * 2**level).bitwiseAND(1)
            )
    return sort_key


def pack_blocks(points: DataFrame) -> DataFrame:
    """Pack points into blocks for :func:`compute_cluster_stats`. Row-wise transfer costs more than assigning them."""
    numeric_df = points.select("group", "weight", *FEATURES, *METRICS)
    return numeric_df.mapInArrow(
        partial(cluster_sums.pack, len(FEATURES)), cluster_sums.BLOCK_DDL
    )


def compute_cluster_stats(
    blocks: DataFrame, starts: Sequence[Initialization], iteration: int = 1
) -> list[Clustering]:
    """Assign points to their nearest centre and aggregate per cluster, for all initializations in one pass.

    Ties go to the centre with the lower index. Groups without an initialization are not read.
    """
    models = {}
    for model_id, init in enumerate(starts):
        models.setdefault(init.group, {})[model_id] = init.centres
    sum_cols = ["weight", "distance", *FEATURES, *METRICS]
    active_blocks = blocks.where(F.col("group").isin(*models))
    partial_sums = _in_each_task(
        active_blocks, cluster_sums.of_partition, models, ["model", "cluster"], sum_cols
    )
    clusters = partial_sums.groupBy("model", "cluster").sum(*sum_cols)
    totals = [np.zeros((len(init.centres), len(sum_cols))) for init in starts]
    for model_id, cluster_id, *values in clusters.collect():
        totals[model_id][cluster_id] = values
    return [
        _build_clustering(init, total, iteration) for init, total in zip(starts, totals)
    ]


def _in_each_task(
    points: DataFrame, work: Callable, models: dict, keys: list[str], amounts: list[str]
) -> DataFrame:
    """Reduce each partition with vectorized code. SQL distance expressions are too slow for five or more centres."""
    ddl = ", ".join(
        [*(f"{name} long" for name in keys), *(f"{name} double" for name in amounts)]
    )
    return points.mapInArrow(
        partial(work, models, len(FEATURES), [*keys, *amounts]), ddl
    )


def _build_clustering(
    start: Initialization, totals: np.ndarray, iteration: int
) -> Clustering:
    sizes, sum_squares, feature_sums, metric_sums = np.split(
        totals, [1, 2, 2 + len(FEATURES)], axis=1
    )
    return Clustering(
        group=start.group,
        centres=start.centres,
        number=start.number,
        iteration=iteration,
        sizes=sizes.ravel().astype(np.int64),
        sum_squares=sum_squares.ravel(),
        feature_means=np.where(
            sizes > 0, feature_sums / sizes.clip(min=1), start.centres
        ),
        metric_means=metric_sums / sizes.clip(min=1),
    )


def converge(
    points: DataFrame, starts: Sequence[Initialization], refill_seed: int | None = None
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialization until it converges or reaches ``MAX_ITERATIONS``.

    An empty cluster keeps its centre, unless ``refill_seed`` is given, in which case the centre is resampled.
    """
    finished = []
    blocks = materialize(
        pack_blocks(points), "blocks", maxRecordsPerFile=BLOCKS_PER_FILE
    )
    for iteration in range(1, MAX_ITERATIONS + 1):
        if not starts:
            break
        results = compute_cluster_stats(blocks, starts, iteration)
        starts = []
        to_resample = []
        for result in results:
            needs_resample = refill_seed is not None and not result.sizes.all()
            if iteration == MAX_ITERATIONS or (
                result.movement <= TOLERANCE and not needs_resample
            ):
                finished.append(result)
            elif needs_resample:
                to_resample.append(
                    (result.without_empty_clusters(), len(result.centres))
                )
            else:
                starts.append(result.next_start())
        starts += _complete_initializations(points, to_resample, refill_seed)
    return finished


def sample_initializations(
    points: DataFrame, cluster_counts: Sequence[int], starts: int, seed: int
) -> list[Initialization]:
    """Sample initializations for each group and cluster count, skipping counts with too few distinct points.

    Any prefix of a k-means++ sample is a valid sample for a smaller count, so all counts share one sample.
    """
    groups = sorted(row.group for row in points.select("group").distinct().collect())
    empty = [
        Initialization(group, np.zeros((0, len(FEATURES))), number)
        for group in groups
        for number in range(starts)
    ]
    inits = _complete_initializations(
        points, [(init, max(cluster_counts, default=0)) for init in empty], seed
    )
    return [
        init._replace(centres=init.centres[:k])
        for init in inits
        for k in cluster_counts
        if k <= len(init.centres)
    ]


def _complete_initializations(
    points: DataFrame, pending: Sequence[tuple[Initialization, int]], seed: int
) -> list[Initialization]:
    """Add one centre per shared pass to each initialization until it reaches its target count or runs out of points."""
    completed = []
    weights = dict(points.groupBy("group").sum("weight").collect()) if pending else {}
    while pending:
        remaining = []
        for (init, k), point in zip(
            pending,
            _sample_next_centres(points, [init for init, _ in pending], weights, seed),
        ):
            if point is not None:
                init = init._replace(centres=np.vstack([init.centres, point]))
            if point is None or len(init.centres) >= k:
                completed.append(init._replace(centres=init.centres.round(10)))
            else:
                remaining.append((init, k))
        pending = remaining
    return completed


def _sample_next_centres(
    points: DataFrame,
    starts: Sequence[Initialization],
    weights: Mapping[int, float],
    seed: int,
) -> list[list[float] | None]:
    """Sample the next centre for each initialization, or None if every point is already a centre.

    Uses k-means++ (Arthur and Vassilvitskii): a point's probability is proportional to its weight times its squared
    distance to the nearest centre, and the point with the smallest exponential key is selected. The minimum key
    shrinks as a group grows, so distances are computed only for the few candidates that could fall below a threshold.
    Initializations with no key below the threshold fall back to all points.
    """
    thresholds = [
        LIKELY_KEY / weights.get(group, 1)
        for group in range(max(init.group for init in starts) + 1)
    ]
    centres = _min_key_points(points, dict(enumerate(starts)), seed, thresholds)
    if unresolved := {
        model_id: init
        for model_id, init in enumerate(starts)
        if model_id not in centres
    }:
        centres |= _min_key_points(points, unresolved, seed)
    return [centres.get(model_id) for model_id in range(len(starts))]


def _min_key_points(
    points: DataFrame,
    starts: Mapping[int, Initialization],
    seed: int,
    thresholds: list[float] | None = None,
) -> dict[int, list[float]]:
    """Return each model's point with the smallest sampling key, if any. ``thresholds`` is the maximum key per group."""
    draw_ids = sorted({(init.number, len(init.centres)) for init in starts.values()})
    models = {}
    for model_id, init in starts.items():
        models.setdefault(init.group, {})[model_id] = init.centres, draw_ids.index(
            (init.number, len(init.centres))
        )
    uniform_draws = [
        uniform_hash("identity", *map(F.lit, draw_id), seed=seed)
        for draw_id in draw_ids
    ]
    candidates = points.where(F.col("group").isin(*models))
    if thresholds:
        # Prefiltering on the uniform draws is safe because -log(1 - u) >= u.
        max_draw = F.get(
            F.lit(thresholds), F.col("group").cast("int")
        ) * _sampling_weight_upper_bound(list(starts.values()))
        candidates = candidates.where(F.least(*uniform_draws, F.lit(1.0)) <= max_draw)
    exponential_draws = [
        (-F.log1p(-draw)).alias(f"lot_{i}") for i, draw in enumerate(uniform_draws)
    ]
    candidates = candidates.select("group", "weight", *FEATURES, *exponential_draws)
    partition_minima = _in_each_task(
        candidates, cluster_sums.least_keys, models, ["model"], ["key", *FEATURES]
    )
    minima = (
        partition_minima.groupBy("model")
        .agg(F.min("key"), F.min_by(F.array(*FEATURES), "key"))
        .collect()
    )
    return {
        model_id: point
        for model_id, key, point in minima
        if not thresholds or key <= thresholds[starts[model_id].group]
    }


def _sampling_weight_upper_bound(starts: Sequence[Initialization]) -> Column:
    """Bound a point's sampling weight across all initializations, using the triangle inequality via the origin."""
    squared_norm = max(
        (
            float((init.centres**2).sum(axis=1).min())
            for init in starts
            if len(init.centres)
        ),
        default=0.0,
    )
    return F.col("weight") * (
        2 * (sum(F.col(name) * F.col(name) for name in FEATURES) + squared_norm) + 1
    )


def fit_best_clusterings(
    points: DataFrame,
    cluster_counts: Sequence[int],
    starts: int = NUM_INITS,
    seed: int = SEED,
) -> list[Clustering]:
    """Run every initialization to completion and return the lowest-inertia result per group and cluster count.

    Counts for which a group cannot produce enough non-empty clusters are omitted. Each group's models and totals are
    sent to every executor, so the caller must bound the number of groups.
    """
    best: dict[tuple[int, int], Clustering] = {}
    results = converge(
        points,
        sample_initializations(points, cluster_counts, starts, seed),
        refill_seed=seed,
    )
    for result in sorted(
        results, key=lambda result: (result.contest, result.cost, result.number)
    ):
        best.setdefault(result.contest, result)
    return [result for result in best.values() if result.sizes.all()]
