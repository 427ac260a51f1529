"""Tests that SimHash groups match the brute-force connected components of pairs within the Hamming distance."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallybook.llm import golay
from tallybook.llm.links import union_components
from tallybook.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_component_labels,
    edge_case_rows,
    prose,
    to_multiset,
)
from tests.plans import (
    NO_BROADCAST_CONF,
    get_explain_output,
    measure_max_shuffle_rows,
    session_settings,
)


def reference_fingerprint(text: str | None, size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + size] for start in range(max(1, len(words) - size + 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def to_signed_int64(values) -> np.ndarray:
    return np.array(values, np.uint64).view(np.int64)


def find_pairs_within_distance(fingerprints, distance: int) -> np.ndarray:
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= distance)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows, a large duplicate group, and a chain of increasingly distant near-duplicates."""
    words, chain = prose(5, 400).split(), []
    for step in range(40):
        words[step * 10] = "changed"
        chain.append((200 - step, " ".join(words)))
    duplicates = [
        (doc_id, prose(6, 80).upper() if doc_id % 2 else prose(6, 80))
        for doc_id in range(300, 360)
    ]
    return [
        *edge_case_rows(),
        *chain,
        *duplicates,
        *((doc_id, prose(doc_id, 60)) for doc_id in range(10, 40)),
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference(size):
    for text in [
        *EDGE_CASE_TEXTS,
        "A b\x0bC d",
        "É é\x1c x y z",
        "a b c d e",
        "a b " * 9,
        prose(1, 400_000),
    ]:
        assert compute_simhash(text or "", size) == reference_fingerprint(text, size)


def test_golay_code_is_perfect_and_words_decode_to_one_or_six_indices():
    indices = golay.decode_with_neighbors(
        np.random.default_rng(0).integers(0, 1 << 23, 3000)
    )
    assert {len(set(row)) for row in indices} == {1, 6}
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(23), weight)
    ]
    assert (
        np.count_nonzero(golay.decode_with_neighbors(np.array(errors))[:, 0] == 0)
        == 1 << 11
    )


@pytest.mark.parametrize("distance", range(golay.MAX_DISTANCE + 1))
def test_fingerprints_within_distance_share_a_blocking_key(distance):
    rng = random.Random(distance)
    for _ in range(300):
        fingerprint = rng.getrandbits(64)
        neighbour = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), distance)
        )
        assert set.intersection(
            *(
                set(golay.generate_blocking_keys(to_signed_int64([value]), distance)[1])
                for value in (fingerprint, neighbour)
            )
        )


def test_incremental_union_matches_reference_components():
    edges = np.random.default_rng(0).integers(0, 300, (260, 2))
    labels = np.arange(300)
    for batch in np.array_split(edges, 5):
        union_components(labels, *batch.T)
    assert labels.tolist() == reference_component_labels(range(300), edges)


@pytest.mark.parametrize(("distance", "tile_size"), [(4, 16), (7, 1024)])
def test_tiling_oversized_bucket_preserves_connected_components(
    spark, distance, tile_size
):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(10, 50), rng.randint(distance - 1, distance + 5))
        for _ in range(600)
    )
    fingerprints = list({centre ^ sum(1 << bit for bit in bits) for bits in bit_flips})
    index_by_fingerprint = {
        value: i for i, value in enumerate(to_signed_int64(fingerprints).tolist())
    }
    edges = find_spanning_edges(
        spark.createDataFrame(zip(index_by_fingerprint), "fingerprint bigint"),
        distance,
        tile_size,
    ).collect()
    expected = reference_component_labels(
        range(len(fingerprints)), find_pairs_within_distance(fingerprints, distance)
    )
    assert 20 < len(set(expected)) < 500
    assert (
        reference_component_labels(
            range(len(fingerprints)),
            [(index_by_fingerprint[a], index_by_fingerprint[b]) for a, b in edges],
        )
        == expected
    )


def test_groups_match_brute_force(spark, rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    expected = reference_component_labels(
        ids, find_pairs_within_distance(fingerprints, 4)
    )
    assert len(set(expected)) < len(set(fingerprints)) - 10
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == to_multiset(zip(ids, to_signed_int64(fingerprints).tolist(), expected))


def test_deduplication_keeps_one_complete_row_per_group(spark, rows):
    pairs = find_pairs_within_distance(
        [reference_fingerprint(text) for _, text in rows], 4
    )
    representatives = set(
        reference_component_labels(
            [(doc_id is None, doc_id, i) for i, (doc_id, _) in enumerate(rows)], pairs
        )
    )
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert deduped_df.columns == make_documents_df(spark, rows).columns
    with session_settings(spark, NO_BROADCAST_CONF):
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(.*identity",
                    get_explain_output(deduped_df),
                )
            )
            == 2
        )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        rows[i] for _, _, i in representatives
    )


def test_only_removal_candidates_are_shuffled(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(
            spark, ((doc_id, prose(doc_id % 300, 40)) for doc_id in range(305))
        )
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert measure_max_shuffle_rows(deduped_df, into="Window") == 5
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(zip(range(300)))


def test_empty_input_returns_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_distance_above_blocking_key_limit_raises(spark):
    with pytest.raises(ValueError, match="up to 8 bits"):
        find_spanning_edges(spark.range(1).toDF("fingerprint"), max_distance=9)
