"""Exact token counts, with large documents distributed across the cluster as overlapping chunks.

Chunks are encoded independently, so tokens near their edges are unreliable. Adjacent chunks are merged at
an *anchor*: a token boundary that both have at the same character offset, between the same two tokens, and
at least `GUARD` characters from either edge. This merge is provably correct. The tokenizer needs fewer than
`GUARD` characters of context to find word boundaries, and within a word, a token sequence is the correct
encoding if and only if each adjacent pair is correct on its own; every adjacent pair in the merged result
comes from a single chunk. If any split point (``seam``) has no anchor, the document is retried with a larger
overlap, in the worst case as a single chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.llm.texts import iter_blocks, select_id_and_text
from tallybook.llm.vocabularies import Tokenizer, load_tokenizer
from tallybook.operators.skew import repartition_across_cluster
from tallybook.sources.scratch import LARGE_ROW_WRITER_OPTIONS, materialize

GUARD = 48
OVERLAP_GROWTH_FACTOR = 8

_CHUNKS_SCHEMA = "row bigint, chunk bigint, is_last boolean, text string"
_BOUNDARIES_SCHEMA = "row bigint, seam bigint, at bigint, left_id bigint, right_id bigint, sides bigint, tokens bigint"


@dataclass(frozen=True)
class _Layout:
    """Chunk layout: split point ``n`` is at character ``n * stride``, and adjacent chunks extend ``overlap`` past it."""

    stride: int
    overlap: int

    def start(self, chunk_index: int) -> int:
        return max(0, chunk_index * self.stride - self.overlap)

    def widened(self) -> "_Layout":
        return _Layout(
            max(self.stride, 2 * OVERLAP_GROWTH_FACTOR * self.overlap),
            OVERLAP_GROWTH_FACTOR * self.overlap,
        )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each ``text``, plus the ``n_chunks`` and ``overlap`` used.

    Counts match encoding the whole text at once without added tokens. Texts of up to ``chunk_chars`` characters
    are counted as a single chunk without a shuffle. Each input row produces one output row, including duplicates
    and rows with a null ``doc_id``. Null text is treated as empty. Other columns are ignored.
    """
    if not GUARD < overlap <= chunk_chars // 2:
        raise ValueError(
            f"The overlap must be more than {GUARD} characters and at most half a chunk"
        )
    tokenizer = load_tokenizer(tokenizer_path)
    layout = _Layout(chunk_chars, overlap)
    texts = select_id_and_text(documents)
    needs_chunking = f"length(text) > {chunk_chars}"

    unchunked_counts = texts.where(f"NOT {needs_chunking}").mapInArrow(
        partial(_count_unchunked_tokens, tokenizer),
        "doc_id bigint, n_bytes bigint, n_tokens bigint",
    )
    counts = [derive(unchunked_counts, n_chunks="1L", overlap="0L")]
    pending = large_texts = materialize(
        derive(
            texts.where(needs_chunking),
            row="monotonically_increasing_id()",
            n_bytes="bigint(octet_length(text))",
        ),
        "huge-texts",
        LARGE_ROW_WRITER_OPTIONS,
    )
    while True:
        totals = materialize(
            _count_chunked_tokens(pending, tokenizer, layout), "splices"
        )
        completed = large_texts.drop("text").join(totals.where("aligned"), "row")
        counts.append(
            project(
                completed,
                "doc_id",
                "n_bytes",
                "n_tokens",
                "n_chunks",
                overlap=f"{layout.overlap}L",
            )
        )
        failed = totals.where("NOT aligned")
        if failed.isEmpty():
            return union_by_name(*counts)
        pending = large_texts.join(failed, "row", "left_semi")
        layout = layout.widened()


def _count_chunked_tokens(
    texts: DataFrame, tokenizer: Tokenizer, layout: _Layout
) -> DataFrame:
    """Count tokens per text. A count is valid only if ``aligned`` is true, meaning every split point has an anchor."""
    chunks = texts.select("row", "text").mapInArrow(
        partial(_split_into_chunks, layout), _CHUNKS_SCHEMA
    )
    boundaries = repartition_across_cluster(chunks, "row", "chunk").mapInArrow(
        partial(_iter_anchor_candidates, tokenizer, layout), _BOUNDARIES_SCHEMA
    )
    candidates = summarize(
        boundaries,
        ["row", "seam", "at", "left_id", "right_id"],
        sides="sum(sides)",
        tokens="sum(tokens)",
    )
    anchors = summarize(
        candidates.where("sides = 2"), ["row", "seam"], tokens="min_by(tokens, at)"
    )
    return summarize(
        anchors,
        ["row"],
        n_tokens="sum(tokens)",
        n_chunks="max(seam)",
        aligned="count(*) = max(seam)",
    )


def _count_unchunked_tokens(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        _, offsets = tokenizer.encode(block["text"])
        n_bytes = pc.binary_length(block["text"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": np.diff(offsets),
            }
        )


def _split_into_chunks(
    layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Slice in Python because Spark's substring rescans the text from the start for every chunk.
    for block in iter_blocks(batches):
        for row_id, text in zip(block["row"].to_pylist(), block["text"].to_pylist()):
            for chunk_index, end in enumerate(
                range(layout.stride, len(text) + layout.stride, layout.stride)
            ):
                chunk_text = text[layout.start(chunk_index) : end + layout.overlap]
                yield pa.record_batch(
                    {
                        "row": [row_id],
                        "chunk": [chunk_index],
                        "is_last": [end >= len(text)],
                        "text": [chunk_text],
                    }
                )


def _iter_anchor_candidates(
    tokenizer: Tokenizer, layout: _Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's candidate anchors, with the number of tokens that precede each one in the chunk.

    The count is negated at the chunk's leading split point, so summing over a text's anchors gives its total.
    The end of the text is emitted as a final split point that needs no match from another chunk.
    """
    for block in iter_blocks(batches):
        for row_id, chunk_index, is_last, text in zip(*block.to_pydict().values()):
            token_ids, starts, ends = tokenizer.locate(text)
            boundary_indices = (
                np.flatnonzero((starts[:-1] < starts[1:]) & (ends[:-1] <= starts[1:]))
                + 1
            )
            char_offsets = layout.start(chunk_index) + starts[boundary_indices]
            for split_index, sign, has_neighbor in (chunk_index, -1, chunk_index > 0), (
                chunk_index + 1,
                1,
                not is_last,
            ):
                in_window = has_neighbor & (
                    np.abs(char_offsets - split_index * layout.stride)
                    <= layout.overlap - GUARD
                )
                yield _build_boundary_batch(
                    row_id,
                    split_index,
                    char_offsets[in_window],
                    token_ids[boundary_indices[in_window] - 1],
                    token_ids[boundary_indices[in_window]],
                    1,
                    sign * boundary_indices[in_window],
                )
            if is_last:
                yield _build_boundary_batch(
                    row_id,
                    chunk_index + 1,
                    [layout.start(chunk_index) + len(text)],
                    0,
                    0,
                    2,
                    len(token_ids),
                )


def _build_boundary_batch(*columns) -> pa.RecordBatch:
    names = [field.split()[0] for field in _BOUNDARIES_SCHEMA.split(",")]
    return pa.record_batch(
        [column.astype(np.int64) for column in np.broadcast_arrays(*columns)], names
    )
