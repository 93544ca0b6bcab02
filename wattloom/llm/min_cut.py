"""Minimum-cost binary labelling of a small graph, solved as a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties favour the smallest source side.

    A positive gain is the capacity from the source to a node; a negative gain is the capacity from the node to the
    sink. Edges are undirected. Flow is pushed from each node in turn along shortest augmenting paths. A search that
    fails to reach the sink has visited only source-side nodes, which no later path can pass through, so the running
    time is roughly linear even for long pages.
    """
    excess = list(gains)
    is_source_side = [False] * len(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for left, right, capacity in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + capacity
        )

    for start in range(len(gains)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for end in queue:
                if excess[end] < 0:
                    break
                for neighbour, capacity in residual[end].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not is_source_side[neighbour]
                    ):
                        predecessors[neighbour] = end
                        queue.append(neighbour)
            else:
                for node in queue:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[left][right] for left, right in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for left, right in path:
                residual[left][right] -= flow
                residual[right][left] += flow
    return is_source_side
