"""Shortest paths through a layered lattice using the auction algorithm.

Based on Bertsekas, "An Auction Algorithm for Shortest Paths" (1991). A node's price never exceeds
the length of any outgoing arc plus the price of that arc's head; an arc is *tight* when the two are
equal. The algorithm maintains a single path from the origin. If the last node has a tight arc, the
path is extended along it. Otherwise that node's price is raised and the path contracts. Once the
path reaches the destination, the prices on it equal the remaining distances, and the shortest paths
are those made of tight arcs.

Starting from zero prices, the running time is quadratic in the path length. To avoid this, auctions
are run from every few layers in reverse order, each stopping at a node whose price has converged.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

_LAYERS_PER_AUCTION = 8


class Arc(NamedTuple):
    head: int
    length: int
    label: Any


class Auction:
    """Computes converged ``prices`` for reaching ``destination``, a node in the last layer.

    ``arcs`` lists each node's outgoing arcs in priority order. Nodes are numbered layer by layer,
    with ``width`` nodes per layer. An arc stays in its layer or goes to the next, and every cycle
    must have a positive length. Nodes that cannot reach the destination have an infinite price.
    """

    def __init__(self, arcs: Sequence[Sequence[Arc]], width: int, destination: int):
        self._arcs = arcs
        self._destination = destination
        self._converged = {destination}
        self.prices = prices = self._opening_prices()
        for stop in range(len(arcs) - width, 0, -width * _LAYERS_PER_AUCTION):
            start = max(stop - width * _LAYERS_PER_AUCTION, 0)
            lower_bound = min(prices[stop : stop + width])
            prices[start:stop] = [
                max(price, lower_bound) for price in prices[start:stop]
            ]
            for origin in range(start, start + width):
                self._bid_from(origin)

    def path_from(self, origin: int) -> list[Arc] | None:
        """Return the shortest path from a first-layer node, breaking ties by arc priority.

        A price never exceeds the true distance, so every arc of a shortest path is tight when
        bidding traverses it. Both bidding and this path reconstruction take the first tight arc.
        """
        if self.prices[origin] == math.inf:
            return None
        self._bid_from(origin)
        path, node = [], origin
        while node != self._destination:
            path.append(self._best_arc(node))
            node = path[-1].head
        return path

    def _opening_prices(self) -> list[float]:
        predecessors: list[list[int]] = [[] for _ in self._arcs]
        for node, arcs in enumerate(self._arcs):
            for arc in arcs:
                predecessors[arc.head].append(node)
        prices = [math.inf] * len(predecessors)
        stack = [self._destination]
        while stack:
            if prices[node := stack.pop()]:
                prices[node] = 0
                stack += predecessors[node]
        return prices

    def _best_arc(self, node: int) -> Arc:
        return min(self._arcs[node], key=lambda arc: arc.length + self.prices[arc.head])

    def _bid_from(self, origin: int) -> None:
        prices, path = self.prices, [origin]
        while prices[origin] < math.inf and path[-1] not in self._converged:
            head, length, _ = self._best_arc(node := path[-1])
            if prices[node] == length + prices[head]:
                path.append(head)
            else:
                prices[node] = length + prices[head]
                if node != origin:
                    path.pop()
        self._converged.update(path)
