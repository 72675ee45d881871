"""Naive single-machine k-means, used as a reference for the distributed implementation."""

from __future__ import annotations

import numpy as np

from shopstrata.operators.segments import SEGMENTS
from tests.comparison import run_sql_definition


def compute_raw_metrics(data_dir: str) -> np.ndarray:
    rows = (
        run_sql_definition("scorable_customers", data_dir)
        .select("recency, frequency, monetary")
        .fetchall()
    )
    return np.array(rows, dtype=float)


def log_standardize(values: np.ndarray, population: np.ndarray) -> np.ndarray:
    logs = np.log1p(population)
    return (np.log1p(values) - logs.mean(axis=0)) / np.where(
        np.ptp(logs, axis=0) == 0, 1, logs.std(axis=0)
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final cluster centres and the number of iterations."""
    for iteration in range(1, 301):
        labels, previous = squared_distances(points, centres).argmin(axis=1), centres
        centres = np.array(
            [
                points[labels == i].mean(0) if i in labels else centre
                for i, centre in enumerate(previous)
            ]
        )
        if ((centres - previous) ** 2).sum() <= 1e-4:
            break
    return centres, iteration


def best_sum_of_squares(points: np.ndarray, k: int, n_init: int = 25) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    fits = (
        run_lloyd(points, rng.choice(unique_points, k, replace=False))[0]
        for _ in range(n_init)
    )
    return min(squared_distances(points, centres).min(axis=1).sum() for centres in fits)


def assert_valid_segments(
    metrics: list[tuple], segments: list[str], tolerance: float
) -> None:
    """Assert that the segments form four converged clusters with near-optimal inertia, labelled in order of value."""
    raw = np.array(metrics, dtype=float)
    labels = np.array([SEGMENTS.index(name) for name in segments])
    assert set(labels) == {0, 1, 2, 3}
    points = log_standardize(raw, raw)
    sq_distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(4)])
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (
        sq_distances[np.arange(len(points)), labels].sum()
        <= (1 + tolerance) * best_sum_of_squares(points, 4) + 1e-9
    )
    scores = log_standardize(
        np.array([raw[labels == label].mean(axis=0) for label in range(4)]), raw
    ) @ [-1, 1, 1]
    assert list(scores) == sorted(scores)
