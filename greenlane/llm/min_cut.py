"""Binary labelling by minimum cut, using Dinic's maximum-flow algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    node_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    Labelling a node against the sign of its score costs the score's magnitude. A positive score is
    the node's capacity from the source, and a negative score its capacity to the sink. Giving the
    endpoints of an edge different labels costs the edge's weight.
    """
    graph = _ResidualGraph(node_scores, edges)
    while True:
        levels = graph.levels()
        if all(graph.balance[node] >= 0 for node in levels):
            return [node in levels for node in range(len(node_scores))]
        graph.push_blocking_flow(levels)


class _ResidualGraph:
    """Residual capacities between nodes, with signed source/sink capacities in ``balance``."""

    def __init__(
        self, node_scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
    ) -> None:
        self.balance = list(node_scores)
        self.residual: list[dict[int, int]] = [{} for _ in node_scores]
        for u, v, weight in edges:
            weight += self.residual[u].get(v, 0)
            self.residual[u][v] = self.residual[v][u] = weight

    def levels(self) -> dict[int, int]:
        """Return the BFS level of each node that is still reachable from the source."""
        queue = [node for node, balance in enumerate(self.balance) if balance > 0]
        levels = dict.fromkeys(queue, 0)
        for node in queue:
            for neighbour, capacity in self.residual[node].items():
                if capacity and neighbour not in levels:
                    levels[neighbour] = levels[node] + 1
                    queue.append(neighbour)
        return levels

    def push_blocking_flow(self, levels: dict[int, int]) -> None:
        """Saturate every source-to-sink path in the level graph."""
        successors = {
            node: [v for v in self.residual[node] if levels.get(v) == level + 1]
            for node, level in levels.items()
        }
        for start in levels:
            path = [start]
            while path and self.balance[start] > 0:
                node = path[-1]
                if self.balance[node] < 0:
                    self._augment(path)
                    path = [start]
                elif not successors[node]:
                    path.pop()
                    if path:
                        successors[path[-1]].pop()
                elif self.residual[node][successors[node][-1]]:
                    path.append(successors[node][-1])
                else:
                    successors[node].pop()

    def _augment(self, path: list[int]) -> None:
        edges = list(zip(path, path[1:], strict=False))
        capacities = (self.residual[u][v] for u, v in edges)
        flow = min(self.balance[path[0]], -self.balance[path[-1]], *capacities)
        self.balance[path[0]] -= flow
        self.balance[path[-1]] += flow
        for u, v in edges:
            self.residual[u][v] -= flow
            self.residual[v][u] += flow
