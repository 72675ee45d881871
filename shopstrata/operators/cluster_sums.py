"""Per-partition steps of a k-means pass: partial sums per cluster, and weighted sampling of candidate centres.

Neighbouring points are grouped into bounding boxes, as in the filtering algorithm of Kanungo et al. A box that lies
within one cluster is aggregated as a whole. Boxes on a boundary are processed point by point, so the sums are exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Consecutive points in the same grid cell share a bounding box. The size affects performance only, not the result.
CELL_SIZE = 1 / 16
# Maximum number of times the cell size is halved for dense data, as long as boxes average POINTS_PER_BOX or more.
SUBDIVISION_LEVELS = 4
POINTS_PER_BOX = 32
POINTS_PER_BLOCK = 100_000
BLOCK_DDL = "group bigint, width bigint, numbers binary, outlines binary"

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per centre and one column per point. ``points`` has one row per axis."""
    return sum((coords - centres[:, [axis]]) ** 2 for axis, coords in enumerate(points))


def _box_offsets(points: np.ndarray) -> np.ndarray:
    for level in range(SUBDIVISION_LEVELS, -1, -1):
        cells = np.floor(points * (2**level / CELL_SIZE))
        offsets = np.flatnonzero(
            np.r_[True, (cells[:, 1:] != cells[:, :-1]).any(axis=0)]
        )
        if len(offsets) * POINTS_PER_BOX <= points.shape[1]:
            break
    return offsets


def _outlines(weights: np.ndarray, values: np.ndarray, axes: int) -> np.ndarray:
    """Return centre-independent stats, one column per box: offset, weight, variance, midpoint, half-widths, means."""
    points = values[:axes]
    offsets = _box_offsets(points)
    low = np.minimum.reduceat(points, offsets, axis=1)
    high = np.maximum.reduceat(points, offsets, axis=1)
    box_weights = np.add.reduceat(weights, offsets)
    means = np.add.reduceat(values * weights, offsets, axis=1) / box_weights
    sq_deviations = (
        (points - means[:axes].repeat(np.diff(offsets, append=len(weights)), axis=1))
        ** 2
    ).sum(axis=0)
    variances = np.add.reduceat(sq_deviations * weights, offsets) / box_weights
    return np.vstack(
        [offsets, box_weights, variances, (low + high) / 2, (high - low) / 2, means]
    )


class BoundingBoxes:
    """Weighted points grouped into boxes. ``values`` has a row per measure; the first ``axes`` are the coordinates."""

    def __init__(
        self,
        weights: np.ndarray,
        values: np.ndarray,
        axes: int,
        box_stats: np.ndarray | None = None,
    ):
        self.weights = weights
        self.values = values
        self.axes = axes
        box_stats = _outlines(weights, values, axes) if box_stats is None else box_stats
        self.firsts = box_stats[0].astype(np.int64)
        self.box_weights = box_stats[1]
        self.variances = box_stats[2]
        self.middles, self.reaches, self.means = np.split(
            box_stats[3:], [axes, 2 * axes]
        )
        self.counts = np.diff(self.firsts, append=len(weights))

    def sums(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's total weight and its weighted sums of the squared distance and of each value."""
        nearest, in_one_cluster = self.nearest(centres)
        distances = ((self.means[: self.axes] - centres.T[:, nearest]) ** 2).sum(
            axis=0
        ) + self.variances
        box_sums = _weighted_cluster_sums(
            nearest,
            self.box_weights * in_one_cluster,
            [distances, *self.means],
            len(centres),
        )

        counts = self.counts[~in_one_cluster]
        indices = (self.firsts[~in_one_cluster] + counts - counts.cumsum()).repeat(
            counts
        ) + np.arange(counts.sum())
        values = self.values.take(indices, axis=1)
        point_distances = squared_distances(values[: self.axes], centres)
        measures = [point_distances.min(axis=0), *values]
        return box_sums + _weighted_cluster_sums(
            point_distances.argmin(axis=0),
            self.weights[indices],
            measures,
            len(centres),
        )

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each midpoint's nearest centre, and whether it is nearest for the whole box beyond rounding error."""
        distances = squared_distances(self.middles, centres)
        nearest = distances.argmin(axis=0)
        margin = sum(
            half_width * abs(centres[:, [axis]] - centres[nearest, axis])
            for axis, half_width in enumerate(self.reaches)
        )
        is_candidate = (
            distances * (1 - 1e-9) <= distances.min(axis=0) + 2 * margin + 1e-9
        )
        return nearest, is_candidate.sum(axis=0) == 1


def _weighted_cluster_sums(
    clusters: np.ndarray,
    weights: np.ndarray,
    measures: Sequence[np.ndarray],
    count: int,
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(clusters, weights * measure, count) for measure in (1, *measures)]
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the points in blocks of bounded size, with one array row per input column."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(np.array([column.to_numpy() for column in batch.columns], float))
        if sum(part.shape[1] for part in buffer) >= POINTS_PER_BLOCK:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _split_by_group(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    return (
        run
        for block in blocks
        for run in np.hsplit(block, np.flatnonzero(np.diff(block[0])) + 1)
    )


def pack(axes: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows of group, weight and values into one ``BLOCK_DDL`` row per single-group block."""
    for block in _split_by_group(_iter_blocks(batches)):
        point_data = block[1:]
        box_stats = _outlines(block[1], block[2:], axes)
        row = (
            int(block[0, 0]),
            len(point_data),
            point_data.tobytes(),
            box_stats.tobytes(),
        )
        yield from _to_record_batches([row], ["group", "width", "numbers", "outlines"])


def unpack(
    axes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, BoundingBoxes]]:
    """Deserialize each packed block into its group and bounding boxes."""
    for batch in batches:
        for group, width, point_data, box_stats in zip(*batch.columns):
            point_data = np.frombuffer(point_data.as_buffer()).reshape(
                width.as_py(), -1
            )
            weights, values = point_data[0], point_data[1:]
            box_stats = np.frombuffer(box_stats.as_buffer()).reshape(
                3 + 2 * axes + len(values), -1
            )
            yield group.as_py(), BoundingBoxes(weights, values, axes, box_stats)


def of_partition(
    models: Mapping[int, Mapping[int, np.ndarray]],
    axes: int,
    names: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate packed blocks into rows of model, cluster and sums. ``models`` holds centres by group and model."""
    totals = {}
    for group, boxes in unpack(axes, batches):
        for model, centres in models[group].items():
            totals[model] = totals.get(model, 0) + boxes.sums(centres)
    rows = [
        (model, cluster, *sums)
        for model, total in totals.items()
        for cluster, sums in enumerate(total.tolist())
    ]
    yield from _to_record_batches(rows, names)


def least_keys(
    models: Mapping[int, Mapping[int, tuple]],
    axes: int,
    names: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce rows of group, weight, coordinates and random draws to each model's minimum sampling key and its point.

    ``models`` holds each model's centres and draw index, by group. A key is that draw divided by the sampling weight.
    """
    min_by_model = {}
    for block in _split_by_group(_iter_blocks(batches)):
        weights = block[1]
        points = block[2 : 2 + axes]
        draws = block[2 + axes :]
        for model, (centres, draw_idx) in models[int(block[0, 0])].items():
            sampling_weights = (
                weights * squared_distances(points, centres).min(axis=0)
                if len(centres)
                else weights
            )
            keys = np.divide(
                draws[draw_idx],
                sampling_weights,
                out=np.full(len(sampling_weights), np.inf),
                where=sampling_weights > 0,
            )
            if keys[min_idx := keys.argmin()] < min_by_model.get(model, [np.inf])[0]:
                min_by_model[model] = [keys[min_idx], *points[:, min_idx]]
    yield from _to_record_batches(
        [(model, *candidate) for model, candidate in min_by_model.items()], names
    )


def _to_record_batches(
    rows: Sequence[tuple], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], names=list(names)
        )
