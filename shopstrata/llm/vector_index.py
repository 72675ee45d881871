"""Locality-sensitive hashing (LSH) index for generating and verifying near-duplicate candidate pairs.

Random hyperplanes partition the space into cells in several independent hash tables. Larger or denser datasets get
finer cells, and tables are added to keep the probability of missing a match constant.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from shopstrata.llm import vector_codes
from shopstrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
)
from shopstrata.llm.components import label_components
from shopstrata.llm.tasks import Columns
from shopstrata.llm.vector_codes import unit_vectors

_ROWS_PER_BATCH = 1024
# Cell ids must fit in a 64-bit integer.
_MAX_CELL_BITS = 62


@dataclass(frozen=True)
class VectorIndex:
    min_cosine: float
    miss_rate: float
    seed: int
    cell_bits: int

    @classmethod
    def fit(
        cls,
        sample: pa.Array,
        count: int,
        min_cosine: float,
        miss_rate: float,
        slice_size: int,
        seed: int,
    ) -> VectorIndex:
        """Choose the cell size for ``count`` vectors distributed like the sample.

        Embeddings from one model tend to share a direction, so unrelated vectors collide more often than by chance.
        The sample's pairwise cosines estimate that rate, and thus the number of hyperplanes that minimizes the work.
        """
        cosines = [np.zeros(0)]
        for _, normalized in unit_vectors(sample):
            products = normalized @ normalized.T
            cosines.append(products[products < min_cosine])
        pair_counts, bin_edges = np.histogram(
            np.concatenate(cosines), bins=1000, range=(-1, 1)
        )
        non_match_counts = count * pair_counts / max(len(sample), 1) ** 2

        def estimate_tiles_per_vector(index: VectorIndex) -> float:
            """Estimate the shuffle cost: a code is sent once per table, or once per slice in a dense cell."""
            return index.tables * max(
                1,
                non_match_counts
                @ _collision_probability(bin_edges[1:]) ** index.cell_bits
                / slice_size,
            )

        bits_if_uniform = math.ceil(math.log2(max(2 * count / slice_size, 1)))
        candidate_bits = range(bits_if_uniform, _MAX_CELL_BITS + 1)
        return min(
            (cls(min_cosine, miss_rate, seed, bits) for bits in candidate_bits),
            key=estimate_tiles_per_vector,
        )

    @property
    def tables(self) -> int:
        """Number of hash tables, sized for half of the miss rate. The other half goes to the confidence bounds."""
        collision_rate = _collision_probability(self.min_cosine) ** self.cell_bits
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_rate))
            if collision_rate < 1
            else 1
        )

    def cells(self, normalized: np.ndarray) -> np.ndarray:
        """Return a matrix of cell ids with one row per vector and one column per hash table."""
        rng = np.random.default_rng(self.seed)
        shape = (normalized.shape[1], self.cell_bits)
        signs_by_table = (
            normalized @ rng.standard_normal(shape) > 0 for _ in range(self.tables)
        )
        return np.stack(
            [signs @ (1 << np.arange(self.cell_bits)) for signs in signs_by_table],
            axis=1,
        )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each valid vector's ``fingerprint``, quantized ``code`` and ``cells`` by hash table."""
        chunks = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for chunk in chunks:
            for rows, normalized in unit_vectors(chunk["embedding"]):
                yield {
                    "vec_id": chunk["vec_id"].take(rows),
                    "fingerprint": list(map(xxh3_128_digest, normalized)),
                    "dimensions": np.full(len(rows), normalized.shape[1]),
                    "code": to_binary_array(
                        vector_codes.encode(normalized, self.seed),
                        np.ones(len(rows), int),
                    ),
                    "cells": to_list_array(
                        self.cells(normalized).ravel(), np.full(len(rows), self.tables)
                    ),
                }

    def shortlist(self, tile: pa.Table) -> Columns:
        """Return the tile's vectors that belong to a candidate pair, based on their quantized codes."""
        candidates = tile.take(np.unique(self._undecided_pairs(tile)))
        return {name: candidates[name] for name in ("tile", "slice", "vec_id")}

    def verify(self, tile: pa.Table) -> Columns:
        """Verify candidates exactly and return each matched vector's ``n_links`` and minimum reachable id in this tile.

        A pair is counted only in the first hash table in which it collides, where it belongs to exactly one tile. Each
        match is weighted by the other vector's ``copies``.
        """
        pairs = self._undecided_pairs(tile)
        cells = from_list_array(tile["cells"])[0].reshape(len(tile), -1)
        for earlier_cells in cells.T[: tile["tile"][0]["table"].as_py()]:
            pairs = pairs[:, earlier_cells[pairs[0]] != earlier_cells[pairs[1]]]
        ((_, normalized),) = unit_vectors(tile["embedding"].combine_chunks())
        chunks = np.array_split(pairs, pairs.shape[1] // _ROWS_PER_BATCH + 1, axis=1)
        cosines = np.concatenate(
            [
                np.einsum("ij,ij->i", normalized[left], normalized[right])
                for left, right in chunks
            ]
        )
        edges = pairs[:, cosines >= self.min_cosine]

        ids, node_indices = np.unique(
            tile["vec_id"].to_numpy()[edges], return_inverse=True
        )
        component_ids = ids[
            label_components(len(ids), *node_indices.reshape(edges.shape))
        ]
        counts = np.bincount(
            node_indices.ravel(), tile["copies"].to_numpy()[edges[::-1]].ravel()
        )
        return {
            "vec_id": ids,
            "n_links": counts.astype(np.int64),
            "reaches": component_ids,
        }

    def _undecided_pairs(self, tile: pa.Table) -> np.ndarray:
        """Return candidate row pairs across the tile's two slices or within its only one, excluding same-ball pairs."""
        key = tile["tile"][0].as_py()
        slices = tile["slice"].to_numpy()
        codes, _ = from_binary_array(
            tile["code"], vector_codes.code_dtype(key["dimensions"])
        )
        left_rows, right_rows = (
            np.flatnonzero(slices == key[side]) for side in ("low_slice", "high_slice")
        )
        bound_args = (self.min_cosine, self.miss_rate / 4)
        is_candidate = vector_codes.may_reach_threshold(
            codes[left_rows], codes[right_rows], *bound_args
        )
        if key["low_slice"] == key["high_slice"]:
            is_candidate = np.triu(is_candidate & is_candidate.T, 1)
        else:
            is_candidate &= vector_codes.may_reach_threshold(
                codes[right_rows], codes[left_rows], *bound_args
            ).T
        left_indices, right_indices = np.nonzero(is_candidate)
        pairs = np.stack([left_rows[left_indices], right_rows[right_indices]])
        in_same_ball = pc.equal(*(tile["ball"].take(side) for side in pairs)).fill_null(
            False
        )
        return pairs[:, ~np.asarray(in_same_ball, bool)]


def _collision_probability(cosine: np.ndarray | float) -> np.ndarray | float:
    """Return the probability that two vectors fall on the same side of a random hyperplane."""
    return 1 - np.arccos(cosine) / np.pi
