"""Streaming word-shingle hashing, with memory use independent of both text length and word length."""

from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import xxhash

from tallybook.llm.texts import BLOCK_BYTES


def iter_utf8_chunks(text: str, chunk_size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Yield ``text`` as UTF-8, ``chunk_size`` characters at a time. A chunk boundary may fall inside a word."""
    return (
        text[start : start + chunk_size].encode()
        for start in range(0, len(text), chunk_size)
    )


def iter_shingle_hashes(
    chunks: Iterable[bytes], width: int, seed: int = 0
) -> Iterator[np.ndarray]:
    """Yield the XXH64 of every ``width`` consecutive words joined by spaces, in order, as non-empty arrays.

    Words are delimited by ASCII whitespace and may span ``chunks``. A text with fewer than ``width`` words is a single
    shingle, and one with no words has none. Shingles that may continue in a later chunk are kept as hash states
    rather than as text.
    """
    chunks, pending_states, in_word = filter(None, chunks), [], False
    chunk = next(chunks, None)
    while chunk:
        words, next_chunk = chunk.split(), next(chunks, None)
        word_suffix = words.pop(0) if in_word and not chunk[:1].isspace() else b""
        for n_missing, state in enumerate(pending_states, width - len(pending_states)):
            state.update(b" ".join([word_suffix, *words[:n_missing]]))
        states = pending_states + [
            xxhash.xxh64(b" ".join(words[i:]), seed) for i in range(len(words))[-width:]
        ]
        pending_states = states[-width:]

        carryover_hashes = (state.intdigest() for state in states[:-width])
        shingles = map(b" ".join, zip(*(words[i:-1] for i in range(width))))
        final_hashes = (
            [] if next_chunk else [state.intdigest() for state in pending_states[:1]]
        )
        hashes = np.fromiter(
            chain(
                carryover_hashes,
                map(xxhash.xxh64_intdigest, shingles, repeat(seed)),
                final_hashes,
            ),
            np.uint64,
        )
        if len(hashes):
            yield hashes
        chunk, in_word = next_chunk, not chunk[-1:].isspace()
