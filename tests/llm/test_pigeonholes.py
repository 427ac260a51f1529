"""Tests that partitioning an oversized bucket co-locates every close pair and never emits more rows than slicing."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallybook.llm.pigeonholes import assign_tiles

TILE_SIZE = 8


def create_single_bucket_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value, 7) for value in fingerprints], "fingerprint bigint, key int"
    ).coalesce(2)


def generate_fingerprints_with_neighbours(
    count: int, bits: int, distance: int
) -> list[int]:
    """Generate random fingerprints of width ``bits``, each with a neighbour at exactly the given Hamming distance."""
    rng = random.Random(count)
    values = [rng.getrandbits(bits) for _ in range(count // 2)]
    neighbours = [
        value ^ sum(1 << bit for bit in rng.sample(range(bits), distance))
        for value in values
    ]
    return np.array(sorted({*values, *neighbours}), np.uint64).view(np.int64).tolist()


def count_rows_if_sliced(fingerprints) -> int:
    return len(fingerprints) * math.ceil(len(fingerprints) / TILE_SIZE)


@pytest.mark.parametrize(("bits", "distance"), [(64, 4), (20, 4), (64, 8)])
def test_pairs_within_distance_share_a_tile_of_bounded_size(spark, bits, distance):
    fingerprints = generate_fingerprints_with_neighbours(1200, bits, distance)
    rows = (
        assign_tiles(create_single_bucket_df(spark, fingerprints), distance, TILE_SIZE)
        .toArrow()
        .to_pylist()
    )
    tiles_by_fingerprint = defaultdict(set)
    for row in rows:
        tiles_by_fingerprint[row["fingerprint"]].add((row["key"], row["tile"]))
    values = np.array(fingerprints).view(np.uint64)
    close_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance)
    assert all(
        tiles_by_fingerprint[fingerprints[i]] & tiles_by_fingerprint[fingerprints[j]]
        for i, j in close_pairs
    )
    assert (
        max(Counter((row["key"], row["tile"]) for row in rows).values())
        <= 5 * TILE_SIZE
    )
    assert len(rows) < count_rows_if_sliced(fingerprints) / 2


def test_row_count_scales_linearly_with_bucket_size_for_random_fingerprints(spark):
    small_count, large_count = (
        assign_tiles(
            create_single_bucket_df(
                spark, generate_fingerprints_with_neighbours(count, 64, 4)
            ),
            4,
            TILE_SIZE,
        ).count()
        for count in (1000, 8000)
    )
    assert large_count < 9 * small_count


def test_dense_cluster_is_sliced_when_partitioning_costs_more(spark):
    fingerprints = [1 << bit for bit in range(63)]
    assert assign_tiles(
        create_single_bucket_df(spark, fingerprints), 4, TILE_SIZE
    ).count() == count_rows_if_sliced(fingerprints)
