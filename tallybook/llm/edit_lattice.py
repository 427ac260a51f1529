"""Minimum-cost edits that repair a conversation's turn structure, found with bidirectional Dijkstra.

Each lattice node is a pair of (rows consumed, dialogue state). Keeping a row, reassigning its role or deleting it
advances to the next layer, while inserting a turn stays in the same layer.
"""

import math
from collections.abc import Sequence
from functools import cache
from heapq import heappop, heappush
from typing import NamedTuple

# A valid dialogue is either empty, or an optional system turn followed by complete user/assistant exchanges.
STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FINISHED = EMPTY
TRANSITIONS = {
    EMPTY: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1


class Edge(NamedTuple):
    """A transition from state ``source`` to ``target`` that moves ``advance`` layers. Labels break cost ties."""

    label: str | int
    source: int
    target: int
    advance: int
    cost: int


Layer = tuple[Edge, ...]
Node = tuple[int, int]

_STATE_AFTER_INSERT = {
    state: AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER for state in STATES
}
_INSERT_EDGES = tuple(
    Edge(INSERT, state, target, 0, COSTS[INSERT])
    for state, target in _STATE_AFTER_INSERT.items()
)

# The layer after the last row, from which only a complete dialogue reaches `FINISHED`.
FINAL_LAYER: Layer = (
    Edge("", EMPTY, FINISHED, 1, 0),
    Edge("", AFTER_ASSISTANT, FINISHED, 1, 0),
    *_INSERT_EDGES,
)


def get_row_layer(role: str, fault: str | None) -> Layer:
    """Return the edges for all allowed edits to a row, including insertions before it."""
    return _build_row_layer(role[:1] if role.startswith(("s", "u", "a")) else "", fault)


@cache
def _build_row_layer(initial: str, fault: str | None) -> Layer:
    edges = [
        *_INSERT_EDGES,
        *(Edge(DELETE, state, state, 1, COSTS[DELETE]) for state in STATES),
    ]
    if fault in (None, "truncated"):
        penalty = TRUNCATION_COST if fault else 0
        for state in STATES:
            edges.append(
                Edge(
                    REROLE,
                    state,
                    _STATE_AFTER_INSERT[state],
                    1,
                    COSTS[REROLE] + penalty,
                )
            )
            if initial in TRANSITIONS[state]:
                edges.append(
                    Edge(
                        KEEP,
                        state,
                        TRANSITIONS[state][initial],
                        1,
                        COSTS[KEEP] + penalty,
                    )
                )
    return tuple(edges)


class _DijkstraSearch:
    """Dijkstra's search from one end of the lattice, advanced one node at a time."""

    def __init__(self, layers: Sequence[Layer], origin: Node, forward: bool):
        self._layers = layers
        self._forward = forward
        self._heap = [(0, origin)]
        self.costs = {origin: 0}

    @property
    def radius(self) -> float:
        """The minimum cost in the queue. All nodes with a lower cost have been settled."""
        return self._heap[0][0] if self._heap else math.inf

    def steps(self, node: Node) -> list[tuple[Edge, Node]]:
        """Return the (edge, neighbor) pairs of ``node`` in the search direction."""
        depth, state = node
        if self._forward:
            layer = self._layers[depth] if depth < len(self._layers) else ()
            return [
                (edge, (depth + edge.advance, edge.target))
                for edge in layer
                if edge.source == state
            ]
        return [
            (edge, (depth - offset, edge.source))
            for offset in (0, 1)
            if 0 <= depth - offset < len(self._layers)
            for edge in self._layers[depth - offset]
            if edge.target == state and edge.advance == offset
        ]

    def settle(self) -> list[Node]:
        """Pop the lowest-cost node, relax its edges and return the neighbors whose cost decreased."""
        cost, node = heappop(self._heap)
        improved = []
        for edge, neighbor in self.steps(node) if cost == self.costs[node] else ():
            if cost + edge.cost < self.costs.get(neighbor, math.inf):
                self.costs[neighbor] = cost + edge.cost
                heappush(self._heap, (cost + edge.cost, neighbor))
                improved.append(neighbor)
        return improved


def find_shortest_path(
    layers: Sequence[Layer], start_state: int = EMPTY, end_state: int = FINISHED
) -> list[Edge] | None:
    """Return the minimum-cost path through all ``layers``, or ``None`` if no path exists.

    Ties are broken lexicographically by label, so a node's outgoing edges must have distinct labels.
    """
    start = (0, start_state)
    end = (len(layers), end_state)
    forward = _DijkstraSearch(layers, start, forward=True)
    backward = _DijkstraSearch(layers, end, forward=False)

    def cost_via(node: Node) -> float:
        return forward.costs.get(node, math.inf) + backward.costs.get(node, math.inf)

    # The first meeting node may not be optimal, and a path of equal cost may have smaller labels. Once the sum of the
    # radii exceeds the best cost, every shortest path contains a node that both searches have reached.
    best_cost = cost_via(start)
    while (
        radius_sum := forward.radius + backward.radius
    ) <= best_cost and radius_sum < math.inf:
        for search in (forward, backward):
            best_cost = min([best_cost, *map(cost_via, search.settle())])
    if best_cost == math.inf:
        return None

    meeting_costs = {
        node: cost
        for node, cost in forward.costs.items()
        if cost_via(node) == best_cost
    }
    cost_to_end = _trace_shortest_paths(
        {node: best_cost - cost for node, cost in meeting_costs.items()},
        backward,
        forward,
    )
    cost_from_start = _trace_shortest_paths(meeting_costs, forward, backward) | {
        node: best_cost - cost for node, cost in cost_to_end.items()
    }

    # Greedily taking the smallest label gives the lexicographically smallest path without enumerating the others.
    path, node = [], start
    while node != end:
        edge, node = min(
            step
            for step in forward.steps(node)
            if cost_from_start.get(step[1]) == cost_from_start[node] + step[0].cost
        )
        path.append(edge)
    return path


def _trace_shortest_paths(
    meeting_costs: dict[Node, int], search: _DijkstraSearch, opposite: _DijkstraSearch
) -> dict[Node, int]:
    """Map each node on a shortest path from the origin of ``search`` to a meeting node to its cost in ``search``."""
    path_costs = dict(meeting_costs)
    stack = list(meeting_costs)
    while stack:
        node = stack.pop()
        for edge, predecessor in opposite.steps(node):
            if (
                predecessor not in path_costs
                and search.costs.get(predecessor) == path_costs[node] - edge.cost
            ):
                path_costs[predecessor] = search.costs[predecessor]
                stack.append(predecessor)
    return path_costs
