"""Quantize unit vectors into compact codes that give unbiased cosine estimates with a known error bound.

Based on RaBitQ by Gao and Long. Each vector is randomly rotated and stored as the signs of its coordinates, which
define a hypercube vertex. The correction factor is the cosine between the vector and that vertex. A query vector's dot
product with the vertex, divided by the factor, estimates the cosine similarity of the two vectors. The query needs only
four bits per coordinate, with stochastic rounding to keep the estimate unbiased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LEVELS = 7


def unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized values of finite, nonzero embeddings, grouped by length."""
    lengths = pc.fill_null(pc.list_value_length(embeddings), 0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = pc.list_flatten(embeddings.take(rows)).to_numpy(zero_copy_only=False)
        vectors = values.astype(float).reshape(-1, length)
        max_abs = np.abs(vectors).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        if is_valid.any():
            # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
            vectors = np.ldexp(
                vectors[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
            )
            yield rows[is_valid], vectors / np.linalg.norm(
                vectors, axis=1, keepdims=True
            )


def code_dtype(dimensions: int) -> np.dtype:
    bits = -(-dimensions // 64) * 64
    return np.dtype(
        [
            ("signs", "u1", bits // 8),
            ("factor", "<f4"),
            ("levels", "u1", bits // 2),
            ("step", "<f4"),
        ]
    )


@lru_cache(maxsize=4)
def _generate_rotation_and_dither(
    dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a uniformly random rotation into the code's dimensions and the dither offsets for stochastic rounding."""
    rng = np.random.default_rng([seed, dimensions])
    bits = 8 * code_dtype(dimensions)["signs"].itemsize
    rotation, upper_triangular = np.linalg.qr(rng.standard_normal((bits, dimensions)))
    return (rotation * np.sign(np.diag(upper_triangular))).T, rng.random(bits)


def encode(normalized: np.ndarray, seed: int) -> np.ndarray:
    rotation, dither = _generate_rotation_and_dither(normalized.shape[1], seed)
    rotated = normalized @ rotation
    codes = np.empty(len(normalized), code_dtype(normalized.shape[1]))
    codes["signs"] = np.packbits(rotated > 0, axis=1)
    codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    codes["step"] = np.abs(rotated).max(axis=1) / _LEVELS
    levels = np.clip(
        np.floor(rotated / codes["step"][:, None] + dither) + _LEVELS, 0, 15
    ).astype(np.uint8)
    codes["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
    return codes


def estimate_cosines(stored: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return a stored-by-query matrix of cosine estimates. Dot products are integer-valued, so all tasks agree."""
    vertices = np.unpackbits(stored["signs"], axis=1).astype(np.float32) * 2 - 1
    levels = np.stack([queries["levels"] >> 4, queries["levels"] & 15], axis=2).reshape(
        len(queries), vertices.shape[1]
    )
    products = vertices @ (levels.astype(np.float32) - _LEVELS).T
    products *= queries["step"] / np.float32(math.sqrt(vertices.shape[1]))
    products /= stored["factor"][:, None]
    return products


def may_reach_threshold(
    stored: np.ndarray, queries: np.ndarray, min_cosine: float, risk: float
) -> np.ndarray:
    """Return a mask of pairs that may reach ``min_cosine``, with a false negative probability of at most ``risk``.

    The rotation and rounding errors both have lighter tails than a normal distribution with the variance used here.
    The rotation error shrinks as the true cosine grows, so the bound at ``min_cosine`` covers all higher values.
    """
    bits = 8 * stored["signs"].shape[1]
    factor = stored["factor"][:, None]
    rotation_variance = np.maximum(1 - factor**2, 0) * (1 - min_cosine**2) / (bits - 1)
    rounding_variance = np.square(queries["step"]) / 4
    upper_bound = np.sqrt(rotation_variance + rounding_variance)
    upper_bound *= math.sqrt(-2 * math.log(risk)) / factor
    upper_bound += estimate_cosines(stored, queries)
    return upper_bound >= min_cosine
