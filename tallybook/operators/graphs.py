"""Graph algorithms that run in a logarithmic number of iterations, with no depth limit.

Each iteration is materialized to shared storage. This truncates lineage, tolerates executor loss, and
lets the next iteration read plain tables, to which Spark can apply skew join optimization.
"""

from pyspark.sql import DataFrame

from tallybook.functions.frames import project, union_by_name, summarize
from tallybook.operators.skew import with_group_totals
from tallybook.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth``, given acyclic ``node`` to ``parent`` edges, one per node.

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the distance covered.
    Nodes whose root is resolved are not rewritten.
    """
    current = project(edges, "node", root="parent", depth="1", found="false")
    resolved: list[DataFrame] = []
    while True:
        ancestors = project(
            union_by_name(current, *resolved),
            root="node",
            next_root="root",
            hops="depth",
            next_found="found",
        )
        updated = project(
            current.where("NOT found").join(ancestors, "root", "left"),
            "node",
            root="coalesce(next_root, root)",
            depth="depth + coalesce(hops, 0)",
            found="next_found IS NOT FALSE",
        )
        current = materialize(updated, "roots")
        if current.where("NOT found").isEmpty():
            return union_by_name(current, *resolved).drop("found")
        resolved.append(current.where("found"))
        current = current.where("NOT found")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given undirected edges between ``a`` and ``b``.

    The minimum node of each component is omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    current_edges = project(
        edges.where("a != b"), high="greatest(a, b)", low="least(a, b)"
    ).distinct()
    while True:
        updated_edges = _small_star(_large_star(current_edges))
        current_edges = materialize(
            summarize(updated_edges, ["high", "low"], moved="max(moved)"), "components"
        )
        if current_edges.where("moved").isEmpty():
            return project(current_edges, node="high", component="low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr(
        "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
    )
    with_min_neighbour = with_group_totals(
        adjacency, ["node"], "other", least_other=("min", "other")
    )
    return project(
        with_min_neighbour.where("other > node"),
        high="other",
        low="least(node, least_other)",
        moved="least_other < node",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    with_min_neighbour = with_group_totals(
        edges, ["high"], "low", least_low=("min", "low")
    )
    return project(
        with_min_neighbour,
        high="if(low = least_low, high, low)",
        low="least_low",
        moved="moved OR low != least_low",
    )
