"""Detect large clusters of near-duplicate embeddings to skip pairwise comparisons within them.

A ball's radius is small enough that, by the triangle inequality, all its vectors match each other. Every dense cell is
searched, however small its share of the table. Dense cells caused by the same cluster are merged into a cell group
(``crowd``), candidate centroids are computed from a sample of each group, and every member is compared with them. Balls
are only an optimization: vectors outside any ball are compared as usual.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm import tasks
from shopstrata.llm.arrays import from_binary_array
from shopstrata.llm.vector_codes import unit_vectors
from shopstrata.operators.joins import broadcast_if_small, lookup_stored
from shopstrata.sources.scratch import keeps_only_result, materialize
from shopstrata.sources.tables import local_table

SAMPLES_PER_DENSE_CELL = 512
# Minimum number of sampled vectors near a centroid, which bounds the number of centroids per cell group.
_MIN_OCCURRENCES = 8
# A cell is assigned to a larger one if that is the primary cell of at least this fraction of its vectors.
_MIN_OVERLAP = 1 / 16


@keeps_only_result
def find_balls(seats: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return the ``ball`` of each ``vec_id`` that lies in one. Every pair in a ball meets the ``min_cosine`` threshold.

    ``seats`` has one row per ``vec_id`` and dense cell, with the cell's key (``place``) and vector ``count``.
    ``vectors`` has one valid ``embedding`` for each of these ids, all of the same length within a cell.
    """
    if seats.isEmpty():
        return local_table(seats.sparkSession, [], "vec_id long, ball long")
    cell_groups = _crowds(seats)
    # Spark applies this limit in each partition before the shuffle, so no task receives a whole cell group.
    sample_rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(F.xxhash64("vec_id"))
    )
    sampled_ids = materialize(
        cell_groups.withColumn("draw", sample_rank).where(
            F.col("draw") <= SAMPLES_PER_DENSE_CELL
        ),
        "drawn",
    )
    sample = vectors.join(broadcast_if_small(sampled_ids), "vec_id")
    schema = f"crowd {cell_groups.schema['crowd'].dataType.simpleString()}, ball long, sightings long, centre binary"
    centroids = materialize(
        tasks.map_groups(
            sample, ["crowd"], partial(_propose_centres, min_cosine), schema
        ),
        "centres",
    )

    candidates = lookup_stored(
        vectors.join(broadcast_if_small(cell_groups), "vec_id"),
        centroids,
        "crowd",
        "vec_id",
        "inner",
    )
    schema = "vec_id long, ball long, sightings long"
    members = tasks.map_partitions(
        candidates.drop("crowd"), partial(_filter_ball_members, min_cosine), schema
    )
    return members.groupBy("vec_id").agg(
        F.max_by("ball", F.struct("sightings", "ball")).alias("ball")
    )


@keeps_only_result
def _crowds(seats: DataFrame) -> DataFrame:
    """Assign each ``vec_id`` to a cell group (``crowd``), identified by the key of a representative cell.

    A vector's primary cell (``home``) is the largest of its cells. Hyperplanes can split a cluster across several
    primary cells, but these overlap, so each is assigned to the largest one that it overlaps with.
    """
    largest_cell = F.max(F.struct("count", "place")).over(Window.partitionBy("vec_id"))
    assignments = materialize(seats.withColumn("home", largest_cell), "homes")
    overlaps = assignments.groupBy("place", "count", "home").agg(
        F.count("*").alias("shared")
    )
    merge_candidates = overlaps.where(
        (F.col("shared") >= _MIN_OVERLAP * F.col("count"))
        | F.expr("place = home.place")
    )
    representatives = materialize(
        merge_candidates.groupBy("place").agg(F.max("home")["place"].alias("crowd")),
        "leaders",
    )
    return lookup_stored(
        assignments.where("place = home.place"), representatives, "place", "vec_id"
    ).select("vec_id", "crowd")


def _propose_centres(min_cosine: float, sample: pa.Table) -> tasks.Columns:
    """Return the centroids of the sample's densest disjoint neighbourhoods, each identified by its minimum id."""
    sample = sample.sort_by("vec_id")
    ((_, normalized),) = unit_vectors(sample["embedding"].combine_chunks())
    adjacency = normalized @ normalized.T >= min_cosine
    clusters = []
    while (
        len(members := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()]))
        >= _MIN_OCCURRENCES
    ):
        clusters.append(members)
        adjacency[:, members] = False
    first_rows = sample.take(np.array([members[0] for members in clusters], np.int64))
    totals = (normalized[members].sum(axis=0) for members in clusters)
    centroids = [(total / np.linalg.norm(total)).tobytes() for total in totals]
    return {
        "crowd": first_rows["crowd"],
        "ball": first_rows["vec_id"],
        "sightings": list(map(len, clusters)),
        "centre": centroids,
    }


def _filter_ball_members(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    for batch in batches:
        for rows, normalized in unit_vectors(batch["embedding"]):
            centroids, _ = from_binary_array(
                batch["centre"].take(rows), normalized.dtype
            )
            member_rows = rows[
                np.einsum("ij,ij->i", normalized, centroids.reshape(normalized.shape))
                >= half_angle_cosine
            ]
            yield {
                name: batch[name].take(member_rows)
                for name in ("vec_id", "ball", "sightings")
            }
