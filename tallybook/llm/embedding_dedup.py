"""Exact near-duplicate search over embeddings using dual-tree traversal of a distributed cover tree.

Vectors with the same direction are deduplicated into one weighted point. Nearby points are partitioned into cells,
and each cell becomes a cover tree stored as one row. The roots are bounding balls, far fewer than the points, and
are indexed recursively until a single tree remains. Traversal is top-down: the ball pairs that one level cannot
prune become the tree pairs that the next level joins and traverses, each in bounded memory.

Pruning requires data of low intrinsic dimension. When directions are spread uniformly over many dimensions, no
exact method can prune much, and the cost approaches that of a blocked matrix product of the leading coordinates.
"""

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from math import ceil, sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, floor, get, lit, pmod, xxhash64

from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    STEP_PAIRS,
    CoverTree,
    find_linked_node_pairs,
)
from tallybook.llm.links import union_components
from tallybook.llm.samples import bounded_sample
from tallybook.llm.texts import sizes_to_offsets
from tallybook.llm.vectors import prepare_vectors, to_list_array, to_matrix, pad_vectors
from tallybook.operators.graphs import connected_components
from tallybook.operators.skew import repartition_across_cluster
from tallybook.sources.scratch import LARGE_ROW_WRITER_OPTIONS, materialize

TREE_SIZE = 2048

# A tile holds the tree pairs between two bundles of neighboring trees, so its task receives each tree only once.
# Bundles grow from BUNDLE_TREES trees up to BUNDLE_BYTES bytes, as long as each core still gets a few tiles.
BUNDLE_TREES = 6
BUNDLE_BYTES = 48 << 20
TILES_PER_CORE = 3

_BALLS_SCHEMA = "id bigint, weight bigint, vector array<double>, reach double"


def find_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.95, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest connected id) and a ``kept`` flag for each ``vec_id``.

    Two embeddings are linked if their double-precision cosine similarity is at least ``min_cosine``. Null, empty
    and zero vectors, and those with null or non-finite elements, are never linked. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and for duplicate ids the smallest valid vector is used. Other
    columns are ignored.

    Tasks emit counts and spanning edges instead of all pairs, so the output per tree pair is linear in the size
    of a near-duplicate cluster. ``tree_size`` is also the sample size used to partition points into cells.
    """
    members, points = _deduplicate_directions(embeddings)
    link_counts = _traverse_tree_pairs(
        pad_vectors(points),
        min_cosine,
        tree_size,
        _aggregate_links,
        "id bigint, linked bigint, leader bigint",
    )
    link_counts = materialize(
        summarize(link_counts, ["id", "leader"], linked="sum(linked)"), "vector-links"
    )
    components = connected_components(project(link_counts, a="id", b="leader"))
    point_stats = (
        points.join(summarize(link_counts, ["id"], linked="sum(linked)"), "id", "left")
        .join(project(components, "component", id="node"), "id", "left")
        .drop("vector")
    )
    result = project(
        members.join(point_stats, "direction", "left"),
        "vec_id",
        n_links="coalesce(weight - 1, 0) + coalesce(linked, 0)",
        component_id="coalesce(component, id, vec_id)",
    )
    return derive(result, kept="vec_id = component_id")


def find_similar_pairs(
    embeddings: DataFrame, min_cosine: float = 0.95, tree_size: int = TREE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the links used by `find_near_duplicate_vectors`, between classes of vectors with the same direction.

    The first DataFrame lists each linked pair of classes once, by their minimum ids, as ``low_id`` and ``high_id``.
    The second maps each valid ``vec_id`` to its ``class_id``.
    """
    members, points = _deduplicate_directions(embeddings)
    pairs = project(
        _find_candidate_pairs(pad_vectors(points), min_cosine, tree_size),
        low_id="least(a, b)",
        high_id="greatest(a, b)",
    )
    return pairs, project(members.join(points, "direction"), "vec_id", class_id="id")


def trees_per_bundle(num_trees: int, tree_bytes: int, cores: int) -> int:
    """Return the bundle size. Each tree is shuffled once per bundle, so prefer larger bundles to more of them."""
    target_size = max(
        BUNDLE_TREES, ceil(num_trees / ceil(sqrt(2 * TILES_PER_CORE * cores)))
    )
    return max(1, min(target_size, BUNDLE_BYTES // tree_bytes))


def _deduplicate_directions(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``vec_id`` with its ``direction`` digest, and one zero-radius ball per distinct direction."""

    @arrow_udf("struct<vector array<double>, digest binary>")
    def normalize_and_hash(vectors: pa.Array) -> pa.Array:
        normalized = list(
            map(_normalize_vector, vectors.to_numpy(zero_copy_only=False))
        )
        digests = pa.array(
            [
                None if vector is None else sha256(vector).digest()
                for vector in normalized
            ],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(normalized, vectors.type), digests], ["vector", "digest"]
        )

    unit_vectors = prepare_vectors(embeddings).withColumn(
        "unit", normalize_and_hash("vector")
    )
    direction_expr = "coalesce(unit.digest, binary(string(vec_id)))"
    unit_vectors = materialize(
        project(unit_vectors, "vec_id", "unit.vector", direction=direction_expr),
        "directions",
    )
    points = summarize(
        unit_vectors.where("vector IS NOT NULL"),
        ["direction"],
        id="min(vec_id)",
        weight="count(*)",
        vector="first(vector)",
    )
    return unit_vectors.drop("vector"), materialize(
        derive(points, reach="0D"), "points"
    )


def _normalize_vector(vector: np.ndarray | None) -> np.ndarray | None:
    if vector is None or not vector.any():
        return None
    scaled = vector / np.abs(vector).max()
    return scaled / np.sqrt(scaled @ scaled)


def _find_candidate_pairs(
    balls: DataFrame, min_cosine: float, tree_size: int
) -> DataFrame:
    """Return the ids ``a`` and ``b`` of each pair of distinct balls that may contain linked vectors."""
    return _traverse_tree_pairs(
        balls, min_cosine, tree_size, _list_links, "a bigint, b bigint"
    )


def _traverse_tree_pairs(
    balls: DataFrame,
    min_cosine: float,
    tree_size: int,
    process_pair: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``process_pair`` to each tree paired with itself, and to each pair of trees that may contain links."""
    if not -1 <= min_cosine <= 1 or tree_size < 2:
        raise ValueError(
            "The cosine must lie between -1 and 1, and a tree must hold at least two vectors"
        )
    cells = _assign_cells(balls, tree_size).groupBy("cell")
    cell_trees = cells.applyInArrow(
        _build_cell_tree_table,
        f"{_BALLS_SCHEMA}, cell bigint, bytes bigint, tree binary",
    )
    forest = materialize(cell_trees, "cover-trees", LARGE_ROW_WRITER_OPTIONS)
    num_trees, tree_bytes = summarize(
        forest, [], trees="count(*)", bytes="coalesce(max(bytes), 1)"
    ).first()
    bundle_expr = f"cell div {trees_per_bundle(num_trees, tree_bytes, balls.sparkSession.sparkContext.defaultParallelism)}"
    pairs = project(forest, a="id", b="id")
    if num_trees > 1:
        pairs = union_by_name(
            pairs, _find_candidate_pairs(forest.drop("tree"), min_cosine, tree_size)
        )

    for side in ("a", "b"):
        pairs = pairs.join(
            project(forest, **{side: "id", f"bundle_{side}": bundle_expr}), side
        )
    pairs = materialize(
        project(pairs, "a", "b", tile="sort_array(array(bundle_a, bundle_b))"),
        "tree-pairs",
    )
    trees = (
        project(pairs, "tile", id="explode(array(a, b))")
        .distinct()
        .join(forest.select("id", "tree"), "id")
    )

    def traverse_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for _, tile_rows in groupby(rows, itemgetter("tile")):
            trees_by_id = {}
            for row in tile_rows:
                if row["tree"]:
                    trees_by_id[row["id"]] = CoverTree.from_bytes(row["tree"])
                else:
                    yield from filter(
                        len,
                        process_pair(
                            trees_by_id[row["a"]], trees_by_id[row["b"]], min_cosine
                        ),
                    )

    # Tree rows have a null ``a``, so they sort before the pair rows of their tile.
    return (
        repartition_across_cluster(union_by_name(trees, pairs), "tile")
        .sortWithinPartitions("tile", "a")
        .mapInArrow(traverse_tiles, schema)
    )


def _assign_cells(balls: DataFrame, tree_size: int) -> DataFrame:
    """Add a ``cell`` column that partitions the balls into groups of about ``tree_size`` neighbors.

    Balls are ordered by nearest landmark, following a cover tree built on a sample, and split into equal-sized
    ranges. Balls that share a landmark are distributed by hash, so a dense cluster spans multiple cells.
    """
    balls = balls.select("id", "weight", "vector", "reach")
    if balls.count() <= tree_size:
        return derive(balls, cell="0L")
    landmarks = _build_cover_tree(
        bounded_sample(balls, "id", tree_size).toArrow()
    ).points

    @arrow_udf("int")
    def find_nearest_landmark(vectors: pa.Array) -> pa.Array:
        chunks = np.array_split(
            to_matrix(vectors), 1 + len(vectors) * len(landmarks) // STEP_PAIRS
        )
        return pa.array(
            np.concatenate([(chunk @ landmarks.T).argmax(axis=1) for chunk in chunks]),
            pa.int32(),
        )

    assigned = materialize(
        balls.withColumn("landmark", find_nearest_landmark("vector")), "routed-points"
    )
    landmark_counts = np.zeros(len(landmarks), np.int64)
    for landmark, count in assigned.groupBy("landmark").count().collect():
        landmark_counts[landmark] = count
    offset, count = (
        get(lit(values), "landmark")
        for values in (sizes_to_offsets(landmark_counts), landmark_counts)
    )
    return assigned.withColumn(
        "cell", floor((offset + pmod(xxhash64("id"), count)) / tree_size)
    )


def _build_cover_tree(balls: pa.Table) -> CoverTree:
    balls = balls.sort_by("id")
    ids, weights, radii = (balls[name].to_numpy() for name in ("id", "weight", "reach"))
    return CoverTree.build(ids, weights, to_matrix(balls["vector"]), radii)


def _build_cell_tree_table(balls: pa.Table) -> pa.Table:
    """Build one cell's tree and return it serialized, with its root as a bounding ball for the level above."""
    tree = _build_cover_tree(balls)
    root = {
        "id": tree.ids[:1],
        "weight": [tree.weights.sum()],
        "vector": to_list_array(tree.points[:1]),
    }
    data, cell = tree.to_bytes(), balls["cell"][:1]
    return pa.table(
        {
            **root,
            "reach": tree.radius[:1] + DISTANCE_TOLERANCE,
            "cell": cell,
            "bytes": [len(data)],
            "tree": [data],
        }
    )


def _list_links(
    one: CoverTree, other: CoverTree, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for a, b in find_linked_node_pairs(one, other, min_cosine):
        widths = other.high[b] - other.low[b]
        offsets = sizes_to_offsets((one.high[a] - one.low[a]) * widths)
        pair_idx = np.repeat(np.arange(len(a)), np.diff(offsets))
        row, column = np.divmod(
            np.arange(offsets[-1]) - offsets[pair_idx], widths[pair_idx]
        )
        yield pa.record_batch(
            {
                "a": one.ids[one.low[a][pair_idx] + row],
                "b": other.ids[other.low[b][pair_idx] + column],
            }
        )


def _aggregate_links(
    one: CoverTree, other: CoverTree, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield the total neighbor weight and smallest connected id of each point linked within these trees."""
    ids = one.ids if one is other else np.concatenate([one.ids, other.ids])
    other_offset = len(ids) - len(other.ids)
    cumulative_weights = sizes_to_offsets(
        np.concatenate([one.weights[:other_offset], other.weights])
    )
    # Each node covers a contiguous range of points, so record range updates in difference arrays.
    weight_deltas = np.zeros(len(ids) + 1, np.int64)
    span_deltas = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for a, b in find_linked_node_pairs(one, other, min_cosine):
        ranges = (one.low[a], one.high[a]), (
            other.low[b] + other_offset,
            other.high[b] + other_offset,
        )
        for (low, high), (neighbor_low, neighbor_high) in (ranges, ranges[::-1]):
            neighbor_weights = (
                cumulative_weights[neighbor_high] - cumulative_weights[neighbor_low]
            )
            np.add.at(weight_deltas, low, neighbor_weights)
            np.subtract.at(weight_deltas, high, neighbor_weights)
            np.add.at(span_deltas, low, 1)
            np.subtract.at(span_deltas, high - 1, 1)
        union_components(roots, ranges[0][0], ranges[1][0])
    connected_to_next = np.flatnonzero(np.cumsum(span_deltas))
    union_components(roots, connected_to_next, connected_to_next + 1)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    totals = np.cumsum(weight_deltas[:-1])
    yield pa.record_batch(
        {"id": ids, "linked": totals, "leader": min_ids[roots]}
    ).filter(totals > 0)
