"""Fuzzy blocking keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords and decodes to its index.
Together, a word and its 23 one-bit neighbors decode to either one or six distinct indices. Two words within
distance 2 are both within distance 1 of some word, so they share at least one of these indices.

A fingerprint is split into three segments. If at most four bits differ, the two closest segments differ in at
most two bits in total, so a key is a pair of indices obtained by flipping at most one bit across both. If at
most eight bits differ, some segment differs in at most two, so a key is a single index.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 8
MAX_DISTANCE_OF_PAIRS = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11

# The (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return ``words``, treated as polynomials, modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


_BIT_MASKS = [1 << bit for bit in range(WORD_BITS)]
_FLIP_MASKS = np.array([0, *_BIT_MASKS])
_ERROR_PATTERNS = np.array(
    [sum(bits) for weight in range(4) for bits in combinations(_BIT_MASKS, weight)]
)
_ERROR_BY_SYNDROME = _ERROR_PATTERNS[np.argsort(_compute_syndromes(_ERROR_PATTERNS))]


def decode_with_neighbors(words: np.ndarray) -> np.ndarray:
    """Return one row per word: its decoded index, followed by those of its 23 one-bit neighbors."""
    errors = _ERROR_BY_SYNDROME[
        _compute_syndromes(words)[:, None] ^ _compute_syndromes(_FLIP_MASKS)
    ]
    return (words[:, None] ^ _FLIP_MASKS ^ errors) >> CHECK_BITS


def generate_blocking_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprints and keys. Fingerprints within ``max_distance`` bits share a key."""
    segments = [
        decode_with_neighbors(fingerprints >> offset & (1 << width) - 1)
        for offset, width in SEGMENTS
    ]
    if max_distance > MAX_DISTANCE_OF_PAIRS:
        bands = segments
    else:
        bands = [
            np.hstack(
                [left << INDEX_BITS | right[:, :1], left[:, :1] << INDEX_BITS | right]
            )
            for left, right in combinations(segments, 2)
        ]
    keys = np.sort(
        np.hstack(
            [band_id << 2 * INDEX_BITS | band for band_id, band in enumerate(bands)]
        )
    )
    rows, columns = np.nonzero(np.diff(keys, prepend=-1))
    return fingerprints[rows], keys[rows, columns].astype(np.int32)
