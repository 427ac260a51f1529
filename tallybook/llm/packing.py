"""Concatenate-and-chunk sequence packing: treat the corpus as one token stream and split it into fixed-length windows.

The first pass tokenizes each partition into *slabs*: runs of consecutive documents, tagged with their offset within
the partition. Prefix sums over the partition totals make these offsets global, and the second pass splits the slabs
at multiples of the window length. Only windows that span slabs are shuffled, about one in 400.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, project, summarize
from tallybook.llm.merges import ID_TYPE
from tallybook.llm.texts import (
    Batches,
    iter_blocks,
    sizes_to_offsets,
    cut,
    select_id_and_text,
)
from tallybook.llm.vocabularies import Tokenizer, load_tokenizer
from tallybook.sources.scratch import LARGE_ROW_WRITER_OPTIONS, materialize

_SLABS_SCHEMA = "offset bigint, n_tokens bigint, ids binary, doc_ids array<bigint>, doc_tokens array<bigint>"
_SEQUENCES_SCHEMA = """
    sequence_id bigint, n_tokens bigint, ids binary,
    pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>
"""


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    separator_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences of ``length`` tokens, appending ``separator_id`` to each ``text``.

    Each output row has ``sequence_id`` (consecutive from 0), ``n_tokens``, ``ids`` (32-bit little-endian) and the
    document boundaries in ``pieces``. Each piece holds the ``doc_id``, the ``start`` within the document, the
    ``length``, the document's total ``doc_tokens`` and the ``offset`` in the sequence. Only the last sequence can
    be short; it is padded with ``pad_id`` unless its length is a power of two.

    Documents keep the input's partition and row order. That order is materialized before any offset is used,
    so executor loss cannot change it. Every row is packed, including duplicates and rows with a null ``doc_id``.
    Null or empty text yields only the separator, empty input yields no sequences, and other columns are ignored.
    """
    if length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenize = partial(
        _tokenize_and_concatenate, load_tokenizer(tokenizer_path), separator_id
    )
    encoded = select_id_and_text(documents).mapInArrow(tokenize, _SLABS_SCHEMA)
    window_bytes = length * ID_TYPE.itemsize
    # Store both ends of each slab separately so partial windows can be built without reading the full ids column.
    edge_columns = {
        "front": f"substring(ids, 1, {window_bytes})",
        "back": f"substring(ids, -{window_bytes})",
    }
    slabs = materialize(
        derive(encoded, part="spark_partition_id()", **edge_columns),
        "slabs",
        LARGE_ROW_WRITER_OPTIONS,
    )

    partition_totals = dict(
        sorted(summarize(slabs, ["part"], n_tokens="sum(n_tokens)").collect())
    )
    partition_offsets = dict(
        zip(
            partition_totals, sizes_to_offsets(list(partition_totals.values())).tolist()
        )
    )

    full_windows = slabs.drop(*edge_columns).mapInArrow(
        partial(_iter_full_windows, partition_offsets, length), _SEQUENCES_SCHEMA
    )
    partial_windows = slabs.drop("ids").mapInArrow(
        partial(_iter_partial_windows, partition_offsets, length), _SEQUENCES_SCHEMA
    )
    return full_windows.unionByName(
        _merge_partial_windows(partial_windows, length, pad_id)
    )


def _tokenize_and_concatenate(
    tokenizer: Tokenizer, separator: int, batches: Batches
) -> Batches:
    offset = 0
    for block in iter_blocks(batches):
        ids, bounds = tokenizer.encode(block["text"])
        ids = np.insert(ids, bounds[1:], separator)
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_tokens": [len(ids)],
                "ids": cut(ids, [0, len(ids)]),
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "doc_tokens": [np.diff(bounds) + 1],
            }
        )
        offset += len(ids)


def _iter_full_windows(
    offsets: Mapping[int, int], length: int, batches: Batches
) -> Batches:
    """Yield the full-length windows contained in a single slab."""
    for slab, windows in _split_slabs_into_windows(offsets, length, batches):
        ids = cut(
            np.frombuffer(slab["ids"].as_buffer(), ID_TYPE),
            sizes_to_offsets(windows["n_tokens"].to_numpy()),
        )
        yield windows.add_column(2, "ids", ids).filter(
            pc.equal(windows["n_tokens"], length)
        )


def _iter_partial_windows(
    offsets: Mapping[int, int], length: int, batches: Batches
) -> Batches:
    """Yield the partial windows at the start and end of each slab."""
    for slab, windows in _split_slabs_into_windows(offsets, length, batches):
        edge_windows = windows.take([0, len(windows) - 1])
        head_bytes, tail_bytes = edge_windows["n_tokens"].to_numpy() * ID_TYPE.itemsize
        ids = pa.array(
            [slab["front"].as_py()[:head_bytes], slab["back"].as_py()[-tail_bytes:]]
        )
        edge_windows = edge_windows.add_column(2, "ids", ids).slice(0, len(windows))
        yield edge_windows.filter(pc.less(edge_windows["n_tokens"], length))


def _split_slabs_into_windows(
    partition_offsets: Mapping[int, int], length: int, batches: Batches
) -> Iterator[tuple[pa.StructScalar, pa.RecordBatch]]:
    """Yield each slab with the sequence id, token count and document boundaries of every window it overlaps."""
    for slab in (slab for batch in batches for slab in batch.to_struct_array()):
        doc_tokens = slab["doc_tokens"].values.to_numpy()
        doc_bounds = (
            partition_offsets[slab["part"].as_py()]
            + slab["offset"].as_py()
            + sizes_to_offsets(doc_tokens)
        )
        sequence_ids = np.arange(
            doc_bounds[0] // length, (doc_bounds[-1] - 1) // length + 2
        )
        window_bounds = np.clip(sequence_ids * length, doc_bounds[0], doc_bounds[-1])

        piece_bounds = np.union1d(doc_bounds, window_bounds)
        doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
        piece_columns = {
            "doc_id": slab["doc_ids"].values.take(doc_indices),
            "start": piece_bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_tokens[doc_indices],
            "offset": piece_bounds[:-1] % length,
        }
        list_offsets = np.searchsorted(piece_bounds, window_bounds)
        pieces = pa.ListArray.from_arrays(
            list_offsets, pa.record_batch(piece_columns).to_struct_array()
        )
        yield slab, pa.record_batch(
            {
                "sequence_id": sequence_ids[:-1],
                "n_tokens": np.diff(window_bounds),
                "pieces": pieces,
            }
        )


def _merge_partial_windows(
    partial_windows: DataFrame, length: int, pad_id: int
) -> DataFrame:
    """Merge the windows that span slabs. The parts of one window total at most ``length`` tokens."""
    grouped = summarize(
        partial_windows,
        ["sequence_id"],
        n_tokens="sum(n_tokens)",
        scraps="sort_array(collect_list(struct(pieces[0].offset, ids, pieces)))",
    )
    padded_bytes = (
        f"{ID_TYPE.itemsize} * int(if(bit_count(n_tokens) = 1, n_tokens, {length}))"
    )
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return project(
        grouped,
        "sequence_id",
        "n_tokens",
        ids=f"rpad(reduce(scraps.ids, X'', (front, scrap) -> concat(front, scrap)), {padded_bytes}, X'{pad_hex}')",
        pieces="flatten(scraps.pieces)",
    )
