"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive ``terminal_capacities`` value is a node's capacity from the source, and a negative value is its capacity
    to the sink. Edges are undirected ``(u, v, capacity)`` tuples. Each node pushes its supply along shortest augmenting
    paths to the nearest node with demand. If a search finds none, every node it visited is permanently disconnected
    from the sink and is skipped by later searches, so chain-like page graphs take near-linear time.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(parents[path[-1]])
            flow = min(
                supply[start],
                -supply[end],
                *(residual[tail][head] for head, tail in pairwise(path)),
            )
            for head, tail in pairwise(path):
                residual[tail][head] -= flow
                residual[head][tail] += flow
            supply[start] -= flow
            supply[end] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in parents
                and not on_source_side[neighbour]
            ):
                parents[neighbour] = node
                if supply[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
