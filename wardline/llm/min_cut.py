"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximizes total ``gains`` minus the capacity of the cut edges.

    A positive gain is the capacity of an edge from the source; a negative gain represents an edge to the sink.
    ``edges`` are undirected ``(node, node, capacity)`` tuples. Flow is pushed along shortest augmenting paths until
    none remain. The nodes still reachable from the source in the residual graph form the source side of a minimum
    cut. If there are several minimum cuts, the smallest source side is returned.
    """
    excess = list(gains)
    residual = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, queue = {start: start}, [start]
            for end in queue:
                if excess[end] < 0:
                    break
                for neighbour, capacity in residual[end].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not is_source_side[neighbour]
                    ):
                        parents[neighbour] = end
                        queue.append(neighbour)
            else:
                for node in queue:
                    is_source_side[node] = True
                continue

            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side
