"""Tests that top-k search with pivot-based pruning matches brute-force scoring."""

import math

import numpy as np
import pytest

from tallybook.llm import top_k
from tallybook.llm.top_k import (
    PivotRows,
    search_top_k_with_pruning,
    pivot_table,
    quantize_embeddings,
    search,
)
from tests.llm.corpus import make_embeddings_df, to_multiset


def brute_force_top_k(
    embeddings: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(64 * float(np.float32(x))) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    hits = []
    for query_id in query_ids:
        candidate_ids = quantized.keys() - {query_id}
        scored = sorted(
            (-sum(map(math.prod, zip(quantized[query_id], quantized[vec_id]))), vec_id)
            for vec_id in candidate_ids
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return hits


@pytest.mark.parametrize(("dimensions", "spread"), [(2, 0.03), (24, 1), (3, 3e6)])
def test_tiled_search_matches_brute_force_with_ties_duplicates_and_large_scores(
    spark, dimensions, spread
):
    rng = np.random.default_rng(dimensions)
    vectors = (
        rng.normal(size=(300, dimensions))
        * spread
        * rng.choice([0, 0.2, 1, 1], (300, 1))
    )
    vectors[100:200] = vectors[0]
    embeddings = dict(
        zip(rng.permutation(np.arange(-50, 250)).tolist(), vectors.tolist())
    )
    pivot_df = pivot_table(
        quantize_embeddings(make_embeddings_df(spark, embeddings.items())),
        n_pivots=8,
        sample_size=50,
    )
    hits_df = search(pivot_df, "vec_id % 5 = 0", k=7, query_block=25, block=100)
    assert to_multiset(hits_df) == to_multiset(
        brute_force_top_k(
            embeddings, [vec_id for vec_id in embeddings if vec_id % 5 == 0], 7
        )
    )


def test_most_candidates_are_pruned_in_low_dimensions(spark):
    embeddings = dict(
        enumerate(np.random.default_rng(0).normal(size=(3000, 3)).tolist())
    )
    pivot_rows = PivotRows.of(
        pivot_table(quantize_embeddings(make_embeddings_df(spark, embeddings.items())))
        .toArrow()
        .sort_by("vec_id")
    )
    results = [
        search_top_k_with_pruning(pivot_rows, query, pivot_rows, 5)
        for query in range(20)
    ]
    assert [vec_id for ids, _, _ in results for vec_id in ids] == [
        hit[2] for hit in brute_force_top_k(embeddings, range(20), 5)
    ]
    assert np.median([n_scored for _, _, n_scored in results]) < 300


def test_search_excludes_invalid_vectors_and_handles_fewer_than_k_candidates(spark):
    valid_embeddings = {
        0: [1.0, -0.001],
        1: [0.5],
        2: [],
        3: [0.0, 0.0],
        4: [-1.0, 2.0, 3.0],
    }
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [1.0]),
    ]
    pivot_df = pivot_table(
        quantize_embeddings(
            make_embeddings_df(
                spark,
                [
                    *valid_embeddings.items(),
                    *valid_embeddings.items(),
                    (1, None),
                    *invalid_rows,
                ],
            )
        )
    )
    assert to_multiset(search(pivot_df, "true")) == to_multiset(
        brute_force_top_k(valid_embeddings, list(valid_embeddings), 20)
    )
    assert search(pivot_df.where("vec_id = 0"), "true").collect() == []


def test_queries_scan_few_blocks_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.permutation(
        np.repeat(4 * np.eye(20), 100, axis=0) + rng.normal(size=(2000, 20)) / 10
    )
    embeddings = dict(enumerate(vectors.tolist()))
    captured_plans = []
    plan_visits = top_k._visits
    monkeypatch.setattr(
        top_k,
        "_visits",
        lambda *args: captured_plans.append(plan_visits(*args)) or captured_plans[0],
    )
    hits_df = search(
        pivot_table(quantize_embeddings(make_embeddings_df(spark, embeddings.items()))),
        "vec_id % 20 = 0",
        k=5,
        block=50,
    )
    assert to_multiset(hits_df) == to_multiset(
        brute_force_top_k(embeddings, range(0, 2000, 20), 5)
    )
    n_queries, n_blocks = 100, 40
    assert captured_plans[0].count() < n_queries * n_blocks / 10


def test_large_magnitude_vectors_raise_only_when_result_overflows(spark):
    embeddings = {
        0: [1, 0],
        1: [4e7, 0],
        2: [0.5, 0],
        20: [0, 4e7],
        3: [-1e17, 0],
        4: [1e17, 1e17],
    }
    pivot_df = pivot_table(
        quantize_embeddings(
            make_embeddings_df(
                spark,
                (
                    (vec_id, list(map(float, vector)))
                    for vec_id, vector in embeddings.items()
                ),
            )
        )
    )
    hits_df = search(pivot_df.where("vec_id != 4"), "vec_id % 20 = 0", k=3)
    assert to_multiset(hits_df) == to_multiset(
        brute_force_top_k(
            {vec_id: vector for vec_id, vector in embeddings.items() if vec_id != 4},
            [0, 20],
            3,
        )
    )
    with pytest.raises(Exception, match="score of vectors .* does not fit"):
        search(pivot_df, "vec_id = 0").collect()
    with pytest.raises(Exception, match="vector 9 does not fit"):
        quantize_embeddings(make_embeddings_df(spark, [(9, [3e38])])).collect()


def test_empty_input_returns_no_hits(spark):
    assert (
        search(
            pivot_table(quantize_embeddings(make_embeddings_df(spark, []))), "true"
        ).collect()
        == []
    )
