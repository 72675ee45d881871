"""Connected components for graphs of any size.

Each task first contracts bounded chunks of edges into stars. While the edges span more than one chunk, the large-star
and small-star operations (Kiveris et al.) halve the paths between them, converging in a logarithmic number of rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import tasks
from shopstrata.operators.joins import lookup
from shopstrata.sources.scratch import keeps_only_result, materialize

EDGES_PER_TASK = 1 << 20


@keeps_only_result
def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node, given edges as two integer columns.

    The smallest node itself gets no row. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    oriented = links.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(oriented.where("high > low"), "edges")
    while num_edges := edges.count():
        coalesced = edges.coalesce(math.ceil(num_edges / links_per_task))
        edges = tasks.map_partitions(
            coalesced,
            partial(_build_stars_in_chunks, links_per_task),
            "high long, low long",
        )
        if num_edges <= links_per_task:
            break
        edges = _small_star(_large_star(edges))
        if _is_star_forest(edges):
            break
    return edges.selectExpr("bigint(high) AS node", "bigint(low) AS component")


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node reachable through the given edges."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def _build_stars_in_chunks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        while buffer.shape[1] > size:
            yield _build_stars(buffer[:, :size])
            buffer = buffer[:, size:]
    yield _build_stars(buffer)


def _build_stars(endpoints: np.ndarray) -> tasks.Columns:
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(len(nodes), *node_indices.reshape(endpoints.shape))]
    return {"high": nodes[roots < nodes], "low": roots[roots < nodes]}


def _with_min_neighbour(
    edges: DataFrame, join_key: str, other_endpoint: str
) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    return lookup(
        edges,
        min_neighbours.withColumnRenamed("node", join_key),
        join_key,
        other_endpoint,
    )


@keeps_only_result
def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    with_min = _with_min_neighbour(materialize(edges, "stars"), "low", "high")
    return with_min.selectExpr("high", "coalesce(least, low) AS low").distinct()


@keeps_only_result
def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = _with_min_neighbour(edges, "high", "low")
    return with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return nodes.where("is_leaf AND links > 1").isEmpty()
