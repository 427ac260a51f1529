import tracemalloc

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.shingles import iter_shingle_hashes, iter_utf8_chunks
from tallybook.llm.simhash import SEED, compute_simhash


def reference_hashes(text: str, width: int) -> list[int]:
    words = text.encode().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + width]), SEED)
        for start in starts
    ]


@settings(max_examples=1500, deadline=None)
@given(st.text("abé日  \t\n", max_size=40), st.integers(1, 6), st.integers(1, 45))
def test_hashes_are_independent_of_chunk_boundaries(text, width, chunk_size):
    batches = list(iter_shingle_hashes(iter_utf8_chunks(text, chunk_size), width, SEED))
    assert all(map(len, batches))
    assert [value for batch in batches for value in batch.tolist()] == reference_hashes(
        text, width
    )


@pytest.mark.parametrize("parts", [[], [b""], [b" ", b"", b"\n"]])
def test_text_without_words_has_no_shingles(parts):
    assert list(iter_shingle_hashes(parts, 4)) == []


def test_fingerprinting_long_text_without_whitespace_uses_bounded_memory():
    text = "日本" * 10_000_000
    tracemalloc.start()
    try:
        fingerprint, (_, peak_bytes) = (
            compute_simhash(text),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert fingerprint == xxhash.xxh64_intdigest(text.encode(), SEED)
    assert peak_bytes < len(text.encode()) / 2
