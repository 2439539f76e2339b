"""Exact binary labelling of a small sparse graph using max-flow/min-cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is the capacity from the source to a node; a negative one is the capacity from
    the node to the sink. Edges are undirected. Flow is sent along shortest augmenting paths. Once none remain,
    the source side is everything reachable in the residual graph from a node with unused source capacity.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
