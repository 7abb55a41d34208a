"""Exact binary labelling via minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence
from itertools import pairwise


class _ResidualNetwork:
    """A residual network for Dinic's maximum flow algorithm.

    A positive ``excess`` is the residual capacity from the source to the node; a negative one
    represents the residual capacity from the node to the sink.
    """

    def __init__(self, gains: Sequence[int], edges: Iterable[tuple[int, int, int]]):
        self.excess = list(gains)
        self.capacity: list[dict[int, int]] = [{} for _ in gains]
        for a, b, weight in edges:
            self.capacity[a][b] = self.capacity[b][a] = (
                self.capacity[a].get(b, 0) + weight
            )

    def levels(self) -> dict[int, int]:
        """Return the BFS level of each node that is still reachable from the source."""
        queue = [node for node, excess in enumerate(self.excess) if excess > 0]
        levels = dict.fromkeys(queue, 0)
        for node in queue:
            for neighbour, capacity in self.capacity[node].items():
                if capacity and neighbour not in levels:
                    levels[neighbour] = levels[node] + 1
                    queue.append(neighbour)
        return levels

    def saturate(self, levels: dict[int, int]) -> None:
        """Push a blocking flow, leaving no augmenting path in the level graph."""
        level_graph = {
            node: [
                neighbour
                for neighbour in self.capacity[node]
                if levels.get(neighbour) == level + 1
            ]
            for node, level in levels.items()
        }
        for start in (node for node, level in levels.items() if level == 0):
            path = [start]
            while path and self.excess[start] > 0:
                node = path[-1]
                if self.excess[node] < 0:
                    self._augment(path)
                    path = [start]
                elif not level_graph[node]:
                    path.pop()
                    if path:
                        level_graph[path[-1]].pop()
                elif self.capacity[node][level_graph[node][-1]]:
                    path.append(level_graph[node][-1])
                else:
                    level_graph[node].pop()

    def _augment(self, path: list[int]) -> None:
        capacities = (self.capacity[a][b] for a, b in pairwise(path))
        flow = min(self.excess[path[0]], -self.excess[path[-1]], *capacities)
        self.excess[path[0]] -= flow
        self.excess[path[-1]] += flow
        for a, b in pairwise(path):
            self.capacity[a][b] -= flow
            self.capacity[b][a] += flow


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the labels that maximise the total gain of true nodes minus the weight of cut edges.

    A positive gain is a node's capacity from the source, and a negative gain is its capacity to the
    sink. An edge ``(a, b, weight)`` is cut if its endpoints have different labels. If several
    labellings are optimal, the one with the fewest true nodes is returned.
    """
    network = _ResidualNetwork(gains, edges)
    while True:
        levels = network.levels()
        if all(network.excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(gains))]
        network.saturate(levels)
