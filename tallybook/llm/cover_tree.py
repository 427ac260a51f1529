"""A cover tree over the unit vectors of a single task, and a dual-tree traversal of two such trees.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et al.,
"Tree-Independent Dual-Tree Algorithms" (2013). Distances are Euclidean, ``sqrt(2 - 2 cosine)``.
"""

import io
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np

# Margin added to distance bounds, well above any rounding error. Nodes this small are not clustered further.
DISTANCE_TOLERANCE = 1e-6

# Maximum number of cosine similarities held in memory at once.
STEP_PAIRS = 1 << 20

# A traversal step with at least this many nodes on both sides is prefiltered before its cosines are computed.
SCREENED_NODES = 32

# The prefilter uses enough dimensions to separate unrelated vectors by about this multiple of the distance threshold.
SCREEN_CONTRAST = 2.55


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree, with points in depth-first order and nodes in breadth-first order from the root.

    A node covers the points in ``[low, high)``. The first is its center, and all lie within its ``radius``. Its
    children are the nodes in ``[children[node], children[node + 1])``. They are separated by more than half its
    level's radius and cover it at that radius; the first child shares its center. A leaf is a single point.
    """

    ids: np.ndarray
    weights: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, weights: np.ndarray, points: np.ndarray, reach: np.ndarray
    ) -> Self:
        """Build a tree over one or more balls with centers ``points`` and radii ``reach`` (0 for plain vectors)."""
        order = np.arange(len(points))
        queue = deque([(0, len(points))])
        spans, radii, children = [], [], [1]
        while queue:
            low, high = queue.popleft()
            members = order[low:high]
            sizes = []
            distances = np.zeros(1)
            if high - low > 1:
                distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
            spans.append((low, high))
            radii.append((distances + reach[members]).max())
            if high - low > 1:
                assignments = _assign_centers(points[members], distances)
                order[low:high] = members[np.argsort(assignments, kind="stable")]
                sizes = np.unique_counts(assignments).counts
                queue.extend(
                    zip(low + np.cumsum(sizes) - sizes, low + np.cumsum(sizes))
                )
            children.append(children[-1] + len(sizes))
        return cls(
            ids[order],
            weights[order],
            points[order],
            *np.array(spans).T,
            np.array(radii),
            np.array(children),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree to a single binary value that can be stored in a table row."""
        np.savez(
            buffer := io.BytesIO(),
            **{field.name: getattr(self, field.name) for field in fields(self)},
        )
        return buffer.getvalue()

    def is_leaf(self, nodes: np.ndarray | int) -> np.ndarray:
        """Return whether each of ``nodes`` is a single point."""
        return self.high[nodes] - self.low[nodes] == 1

    def parts(self, node: int) -> np.ndarray:
        """Expand ``node`` into its children for traversal, replacing small children with their leaves.

        In high dimensions, pruning by a small node's radius saves less than a separate traversal step for it costs.
        """
        if self.is_leaf(node):
            return np.array([node])
        children = np.arange(*self.children[node : node + 2])
        sizes = self.high[children] - self.low[children]
        is_small = sizes <= min(self.points.shape[1] // 2, SCREENED_NODES)
        leaves = self._leaf_of_point[self.low[node] : self.high[node]]
        return np.concatenate([children[~is_small], leaves[np.repeat(is_small, sizes)]])

    @cached_property
    def _leaf_of_point(self) -> np.ndarray:
        leaves = np.flatnonzero(self.high - self.low == 1)
        return leaves[np.argsort(self.low[leaves])]


def _assign_centers(points: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Assign each point to a center, using the largest radius in 1, 1/2, 1/4, ... that needs more than one center."""
    if distances.max() <= DISTANCE_TOLERANCE:
        return np.arange(len(points))
    scale = 2.0 ** np.ceil(np.log2(distances.max()) - 1)
    assignments = np.where(distances <= scale, 0, -1)
    for start in range(0, len(points), 256):
        unassigned = start + np.flatnonzero(assignments[start : start + 256] < 0)
        for center, covered in zip(
            unassigned, points[unassigned] @ points.T >= 1 - scale**2 / 2
        ):
            if assignments[center] < 0:
                assignments[covered & (assignments < 0)] = assignments[center] = center
    return assignments


def find_linked_node_pairs(
    tree_a: CoverTree, tree_b: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs, one node from each tree, whose points are all linked (cosine of at least ``min_cosine``).

    Every link appears in exactly one pair. A pair is pruned if its centers are farther apart than the sum of both
    radii and the distance threshold, accepted if no two of its points can exceed the threshold, and otherwise
    split at the node with the larger radius. Two plain vectors are compared by cosine alone, and two balls are
    linked if any vectors inside them could be. A self-join yields each link once and excludes self-links.
    """
    distance = np.sqrt(2 - 2 * min_cosine)
    stack = [(False, 0, np.zeros(1, int))]
    while stack:
        swapped, node, partners = stack.pop()
        tree, partner_tree = (tree_b, tree_a) if swapped else (tree_a, tree_b)
        nodes = tree.parts(node)
        batch_size = max(1, STEP_PAIRS // len(nodes))
        if len(partners) > batch_size:
            stack.append((swapped, node, partners[batch_size:]))
        a, b, cosine = _unpruned(
            tree, nodes, partner_tree, partners[:batch_size], distance
        )
        if not len(a):
            continue
        a, b = (b, a) if swapped else (a, b)

        leaf_a = tree_a.is_leaf(a)
        leaf_b = tree_b.is_leaf(b)
        radius_sums = tree_a.radius[a] + tree_b.radius[b]
        all_linked = (
            np.sqrt(np.maximum(2 - 2 * cosine, 0)) + radius_sums + DISTANCE_TOLERANCE
            <= distance
        )
        all_linked |= leaf_a & leaf_b & ((cosine >= min_cosine) | (radius_sums > 0))
        needs_split = ~(leaf_a & leaf_b)
        if tree_a is tree_b:
            all_linked &= tree_a.high[a] <= tree_b.low[b]
            needs_split &= tree_a.low[a] < tree_b.high[b] - 1
        needs_split &= ~all_linked
        if all_linked.any():
            yield a[all_linked], b[all_linked]

        split_b = leaf_a | ~leaf_b & (tree_b.radius[b] > tree_a.radius[a])
        stack += _group_by_node(
            False, a[needs_split & ~split_b], b[needs_split & ~split_b]
        )
        stack += _group_by_node(
            True, b[needs_split & split_b], a[needs_split & split_b]
        )


def _unpruned(
    tree: CoverTree,
    nodes: np.ndarray,
    facing: CoverTree,
    partners: np.ndarray,
    distance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs of ``nodes`` and ``partners`` not pruned by their covering radii, with their cosines."""
    if min(len(nodes), len(partners)) >= SCREENED_NODES:
        nodes, partners = _prune_by_partial_distance(
            tree, nodes, facing, partners, distance
        )
    cosines = tree.points[tree.low[nodes]] @ facing.points[facing.low[partners]].T
    max_distances = (tree.radius[nodes] + distance + DISTANCE_TOLERANCE)[
        :, None
    ] + facing.radius[partners]
    rows, columns = np.nonzero(cosines >= 1 - max_distances * max_distances / 2)
    return nodes[rows], partners[columns], cosines[rows, columns]


def _prune_by_partial_distance(
    tree: CoverTree,
    nodes: np.ndarray,
    facing: CoverTree,
    partners: np.ndarray,
    distance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop ``nodes`` and ``partners`` whose leading dimensions alone rule out any match on the other side.

    The partial distance is a lower bound on the full distance. Augmenting the vectors with three columns for radii and
    norms lets one float32 matrix product compute ``(bound**2 - partial_distance**2) / 2`` for every pair. The
    comparison allows for rounding error.
    """
    n_dims = 1 + int(tree.points.shape[1] * (SCREEN_CONTRAST * distance) ** 2 / 2)

    def augment(centers: np.ndarray, reach: np.ndarray, norm_column: int) -> np.ndarray:
        rows = np.ones((len(centers), 3 + centers.shape[1]), np.float32)
        rows[:, norm_column] = (
            reach * reach - np.einsum("ij,ij->i", centers, centers)
        ) / 2
        rows[:, 2], rows[:, 3:] = reach, centers
        return rows

    left = augment(
        tree.points[tree.low[nodes], :n_dims],
        tree.radius[nodes] + distance + DISTANCE_TOLERANCE,
        0,
    )
    right = augment(
        facing.points[facing.low[partners], :n_dims], facing.radius[partners], 1
    )
    tolerance = (
        (left.shape[1] + 4)
        * np.finfo(np.float32).eps
        * (2 + (left[:, 2].max() + right[:, 2].max()) ** 2)
    )
    margins = left @ right.T
    is_candidate = margins.max(axis=1) >= -tolerance
    return (
        nodes[is_candidate],
        partners[(margins[is_candidate] >= -tolerance).any(axis=0)],
    )


def _group_by_node(
    swapped: bool, nodes: np.ndarray, partners: np.ndarray
) -> list[tuple[bool, int, np.ndarray]]:
    """Group ``partners`` by node, so that one matrix product compares a node's children with all its partners."""
    if not len(nodes):
        return []
    order = np.argsort(nodes, kind="stable")
    unique_nodes, starts = np.unique(nodes[order], return_index=True)
    return [
        (swapped, node, group)
        for node, group in zip(unique_nodes, np.split(partners[order], starts[1:]))
    ]
