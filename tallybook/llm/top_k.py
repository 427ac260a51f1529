"""Exact top-k inner product search, using a pivot table to prune candidates (Micó, Oncina and Vidal, 1994).

Each vector's distances to the pivots are computed once. By the triangle inequality, the largest difference
between a query's and a candidate's pivot distances is a lower bound on the distance ``d`` between them. Since
``q.x = (|q|^2 + |x|^2 - d^2) / 2``, this gives an upper bound on their score. Candidates are scored in descending
order of upper bound, until the next bound is below the k-th best score.

The same pruning applies to blocks. Candidates are partitioned into blocks by their nearest pivots, and a block's
distance range bounds all of its scores. Each query searches its own block first, then probes only the blocks whose
upper bound reaches the k-th best score found there. Queries and candidates are cogrouped into tiles of bounded size,
and only the top hits are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.functions.frames import derive, over, project, union_by_name, summarize
from tallybook.llm.samples import bounded_sample
from tallybook.llm.vectors import prepare_vectors, to_list_array, to_matrix, pad_vectors
from tallybook.operators.ordering import number_rows
from tallybook.operators.skew import repartition_across_cluster
from tallybook.sources.scratch import materialize

# Distances are stored in single precision, so bounds are relaxed by this fraction, several times the rounding error.
TOLERANCE = 1e-6

# Candidates are scored in growing batches of up to this size. The stopping condition is checked between batches.
BATCH_ROWS = 2048

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_RANGES_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "nearest": pa.list_(pa.float32()),
        "farthest": pa.list_(pa.float32()),
    }
)
_VISITS_SCHEMA = pa.schema({"vec_id": pa.int64(), "blocks": pa.list_(pa.int64())})

# Scores that overflow 64 bits are clamped to this magnitude, and fail the search only if they appear in the result.
SCORE_LIMIT = 2**63 - 1


@dataclass(frozen=True)
class PivotRows:
    """Rows of the pivot table. ``distances`` has a row per pivot and a column per vector.

    ``vectors`` uses the smallest dtype that fits, since candidates are read by random access.
    """

    ids: np.ndarray
    vectors: np.ndarray
    squared_norms: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "PivotRows":
        """Build an instance from a non-empty Arrow table."""
        vectors = to_matrix(rows["vector"])
        vectors = vectors.astype(np.min_scalar_type(-1 - np.abs(vectors).max()))
        distances = np.ascontiguousarray(to_matrix(rows["distances"]).T)
        return cls(
            rows["vec_id"].to_numpy(),
            vectors,
            np.square(vectors, dtype=float).sum(axis=1),
            distances,
        )


def quantize_embeddings(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantized as ``floor(scale * x)``, for each valid embedding.

    Rows are invalid only if the id or embedding is null, or a component is null or non-finite. A component that
    overflows 64 bits fails the job. Duplicate ids are resolved by keeping the smallest valid vector. Other columns
    are ignored.
    """
    overflow_error = (
        "raise_error(concat('A component of vector ', vec_id, ' does not fit 64 bits'))"
    )
    component = (
        f"if(abs({scale}D * x) < pow(2, 63), floor({scale}D * x), {overflow_error})"
    )
    return derive(
        prepare_vectors(embeddings).where("vector IS NOT NULL"),
        vector=f"transform(vector, x -> {component})",
    )


def pivot_table(
    vectors: DataFrame, n_pivots: int = 32, sample_size: int = 4096
) -> DataFrame:
    """Materialize ``vectors`` from `quantize_embeddings` with their pivot ``distances``, for reuse across searches.

    Pivots are selected by farthest-first traversal of at most ``sample_size`` vectors. They affect only how much is
    pruned, never the result. Shorter vectors are zero-padded.
    """
    vectors = pad_vectors(materialize(vectors.select("vec_id", "vector"), "vectors"))
    sample = bounded_sample(vectors, "vec_id", sample_size).toArrow()["vector"]
    pivots = (
        _select_farthest_first_pivots(to_matrix(sample).astype(float), n_pivots)
        if len(sample)
        else np.zeros((1, 1))
    )

    @arrow_udf("array<float>")
    def compute_distances(batch: pa.Array) -> pa.Array:
        rows = to_matrix(batch)
        return to_list_array(
            np.stack(
                [np.linalg.norm(rows - pivot, axis=1) for pivot in pivots],
                axis=1,
                dtype=np.float32,
            )
        )

    return materialize(
        vectors.withColumn("distances", compute_distances("vector")), "pivot-table"
    )


def search(
    table: DataFrame,
    is_query: str,
    k: int = 20,
    query_block: int = 1024,
    block: int = 8192,
) -> DataFrame:
    """Find the top ``k`` other rows for each `pivot_table` row that matches the predicate ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Ties go to the smaller ``vec_id``.
    A query returns fewer than ``k`` rows if there are too few candidates, and none if there are no other vectors.
    The job fails if a returned score overflows 64 bits.
    """
    if min(k, query_block, block) < 1:
        raise ValueError("k and the sizes of blocks must be positive")
    blocked = _assign_blocks(
        project(table, "vec_id", "vector", "distances", is_query=f"({is_query})"), block
    )
    queries = derive(blocked.where("is_query"), floor=f"{-SCORE_LIMIT}L")
    initial_hits = materialize(
        _cogroup_by_tile(
            queries, blocked, ["block"], partial(_search_tile, k), _HITS_SCHEMA
        ),
        "first-hits",
    )
    thresholds = summarize(
        initial_hits,
        ["query_id AS vec_id"],
        kth=f"if(count(*) = {k}, min(score), NULL)",
    )
    queries = materialize(
        derive(
            queries.join(thresholds, "vec_id", "left"), floor="coalesce(kth, floor)"
        ),
        "queries",
    )

    # Blocks probed by many queries are replicated across tiles, and unprobed blocks are not shuffled at all.
    probes = materialize(_visits(queries, blocked, query_block, block), "visits")
    salt_counts = materialize(
        summarize(probes, ["block"], parts=f"ceil(count(*) / {query_block})"),
        "visited-blocks",
    )
    salted_probes = derive(
        probes.join(salt_counts, "block"), part="pmod(hash(vec_id), parts)"
    )
    salted_queries = salted_probes.join(queries.drop("block"), "vec_id")
    replicated_candidates = derive(
        blocked.join(salt_counts, "block"), part="explode(sequence(0L, parts - 1))"
    )
    hits = union_by_name(
        initial_hits,
        _cogroup_by_tile(
            salted_queries,
            replicated_candidates,
            ["block", "part"],
            partial(_search_tile, k),
            _HITS_SCHEMA,
        ),
    )

    top_hits = derive(
        hits, rank=f"row_number() {over(['query_id'], ['score DESC', 'vec_id'])}"
    ).where(f"rank <= {k}")
    overflow_error = "raise_error(concat('The score of vectors ', query_id, ' and ', vec_id, ' does not fit 64 bits'))"
    return project(
        top_hits,
        "query_id",
        "rank",
        "vec_id",
        score=f"if(abs(score) < {SCORE_LIMIT}, score, {overflow_error})",
    )


def search_top_k_with_pruning(
    queries: PivotRows,
    query_index: int,
    candidates: PivotRows,
    k: int,
    floor: int = -SCORE_LIMIT,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of a query's top ``k`` candidates scoring at least ``floor``, and the number scored."""
    order, bound_deltas, max_bound = _sort_by_upper_bound(
        queries, query_index, candidates
    )
    # No partial sum exceeds the product of the two norms, and floats sum integers exactly within their precision.
    max_norm_product = math.sqrt(
        queries.squared_norms[query_index] * candidates.squared_norms.max()
    )
    dtype_by_limit = {
        2**23: np.float32,
        2**52: np.float64,
        2**62: np.int64,
        math.inf: object,
    }
    exact_type = next(
        exact_type
        for limit, exact_type in dtype_by_limit.items()
        if max_norm_product < limit
    )
    vector = queries.vectors[query_index].astype(exact_type)

    ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    num_scored = 0
    initial_batch_size = 2 * k if floor == -SCORE_LIMIT else BATCH_ROWS
    # A candidate whose bound equals the k-th score can still win the tie. Rounding is monotonic, so none is pruned.
    while num_scored < (
        cutoff := bound_deltas.searchsorted(_narrowed(max_bound - floor), "right")
    ):
        batch = order[
            num_scored : min(
                3 * num_scored + initial_batch_size, num_scored + BATCH_ROWS, cutoff
            )
        ]
        batch_scores = (
            candidates.vectors.take(batch, axis=0).astype(exact_type) @ vector
        )
        batch_scores = (
            batch_scores.clip(-SCORE_LIMIT, SCORE_LIMIT)
            if exact_type is object
            else batch_scores
        ).astype(np.int64)
        num_scored += len(batch)
        eligible = np.flatnonzero(batch_scores >= floor)
        eligible = eligible[candidates.ids[batch[eligible]] != queries.ids[query_index]]
        if len(eligible):
            ids = np.append(ids, candidates.ids[batch[eligible]])
            scores = np.append(scores, batch_scores[eligible])
            top_indices = np.lexsort([ids, -scores])[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            floor = scores[-1] if len(scores) == k else floor
    return ids, scores, num_scored


def _score_upper_bounds(
    queries: PivotRows,
    query_index: int,
    distance_diffs: np.ndarray,
    squared_norms: np.ndarray,
) -> np.ndarray:
    """Return score upper bounds for vectors whose distance to a pivot differs from the query's by ``distance_diffs``."""
    slack = TOLERANCE * queries.distances[:, query_index].max()
    min_distances = np.maximum(
        distance_diffs.astype(float) * (1 - TOLERANCE) - slack, 0
    )
    upper_bounds = (
        (queries.squared_norms[query_index] + squared_norms) * (1 + TOLERANCE)
        - min_distances**2
    ) / 2
    return np.maximum(upper_bounds, -SCORE_LIMIT, out=upper_bounds)


def _sort_by_upper_bound(
    queries: PivotRows, query_index: int, candidates: PivotRows
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return candidate indices by descending upper bound, each bound's difference from the maximum, and the maximum."""
    distance_diffs = candidates.distances - queries.distances[:, query_index, None]
    upper_bounds = _score_upper_bounds(
        queries,
        query_index,
        np.abs(distance_diffs, out=distance_diffs).max(axis=0),
        candidates.squared_norms,
    )
    max_bound = upper_bounds.max()
    # Non-negative floats sort like their bit patterns, and sorting them packed with the row index is faster than argsort.
    packed = np.empty(len(upper_bounds), [("row", "<i4"), ("shortfall", "<f4")])
    packed["row"], packed["shortfall"] = np.arange(len(upper_bounds)), _narrowed(
        max_bound - upper_bounds
    )
    packed.view("<i8").sort()
    return packed["row"], packed["shortfall"].copy(), max_bound


def _narrowed(bound_deltas: np.ndarray) -> np.ndarray:
    return np.minimum(bound_deltas, 1e38).astype(np.float32)


def _assign_blocks(table: DataFrame, size: int) -> DataFrame:
    """Order rows by their two nearest pivots and assign a ``block`` id to every ``size`` consecutive rows."""
    # Sort the first pivot last: it is the origin, which in high dimensions is nearest to almost every vector.
    by_distance = "sort_array(transform(distances, (distance, pivot) -> struct(pivot = 0 AS last, distance, pivot)))"
    with_sort_keys = derive(
        table, region=f"slice({by_distance}.pivot, 1, 2)", length="distances[0]"
    )
    numbered = number_rows(with_sort_keys, [], ["region", "length", "vec_id"])
    return materialize(
        project(numbered, *table.columns, block=f"(position - 1) div {size}"),
        "pivot-blocks",
    )


def _visits(
    queries: DataFrame, blocked: DataFrame, query_block: int, block: int
) -> DataFrame:
    """Pair each query's ``vec_id`` with every other ``block`` whose score upper bound is at least its ``floor``."""
    ranges = (
        blocked.select("block", "distances")
        .groupBy("block")
        .applyInArrow(_block_distance_range, from_arrow_schema(_RANGES_SCHEMA))
    )
    num_query_buckets = max(1, math.ceil(queries.count() / query_block))
    num_range_buckets = max(1, math.ceil(blocked.count() / block**2))
    tiled_queries = derive(
        queries,
        x=f"pmod(hash(vec_id), {num_query_buckets})",
        y=f"explode(sequence(0L, {num_range_buckets - 1}))",
    )
    tiled_ranges = derive(
        ranges,
        x=f"explode(sequence(0, {num_query_buckets - 1}))",
        y=f"block % {num_range_buckets}",
    )
    return project(
        _cogroup_by_tile(
            tiled_queries,
            tiled_ranges,
            ["x", "y"],
            _select_candidate_blocks,
            _VISITS_SCHEMA,
        ),
        "vec_id",
        block="explode(blocks)",
    )


def _cogroup_by_tile(
    asking: DataFrame,
    offered: DataFrame,
    tile: list[str],
    process_tile: Callable,
    schema: pa.Schema,
) -> DataFrame:
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides derive from the same table.
    left, right = (
        repartition_across_cluster(df.toDF(*df.columns), *tile).groupBy(*tile)
        for df in (asking, offered)
    )
    return left.cogroup(right).applyInArrow(process_tile, from_arrow_schema(schema))


def _block_distance_range(rows: pa.Table) -> pa.Table:
    distances = to_matrix(rows["distances"])
    return pa.table(
        [rows["block"][:1], [distances.min(axis=0)], [distances.max(axis=0)]],
        schema=_RANGES_SCHEMA,
    )


def _select_candidate_blocks(asking: pa.Table, ranges: pa.Table) -> pa.Table:
    if not len(asking) or not len(ranges):
        return _VISITS_SCHEMA.empty_table()
    queries = PivotRows.of(asking)
    blocks = ranges["block"].to_numpy()
    min_distances = to_matrix(ranges["nearest"])
    max_distances = to_matrix(ranges["farthest"])
    max_squared_norms = np.square(max_distances[:, 0], dtype=float)
    candidate_blocks = []
    for query_index, (own_block, floor) in enumerate(
        zip(asking["block"].to_pylist(), asking["floor"].to_pylist())
    ):
        query_distances = queries.distances[:, query_index]
        upper_bounds = _score_upper_bounds(
            queries,
            query_index,
            np.maximum(
                min_distances - query_distances, query_distances - max_distances
            ).max(axis=1),
            max_squared_norms,
        )
        candidate_blocks.append(blocks[(upper_bounds >= floor) & (blocks != own_block)])
    return pa.table([queries.ids, candidate_blocks], schema=_VISITS_SCHEMA)


def _search_tile(k: int, asking: pa.Table, offered: pa.Table) -> pa.Table:
    if not len(asking) or not len(offered):
        return _HITS_SCHEMA.empty_table()
    queries = PivotRows.of(asking)
    candidates = PivotRows.of(offered)
    thresholds = asking["floor"].to_pylist()
    ids, scores, _ = zip(
        *(
            search_top_k_with_pruning(queries, query_index, candidates, k, floor)
            for query_index, floor in enumerate(thresholds)
        )
    )
    query_ids = np.repeat(queries.ids, [len(hit_ids) for hit_ids in ids])
    return pa.table(
        [query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_HITS_SCHEMA
    )


def _select_farthest_first_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting at the origin, which bounds a score by the two norms."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)
