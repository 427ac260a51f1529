"""Near-duplicate document detection with SimHash, using Golay-code blocking keys to generate candidate pairs.

Finding edges never shuffles the texts. Fingerprints are deduplicated and bucketed by blocking key, and each
task verifies Hamming distances within its buckets. Tasks emit a spanning forest instead of all matching pairs,
and oversized buckets are split into tiles, which bounds task size without losing connectivity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, to_json

from tallybook.functions.frames import derive, project, summarize
from tallybook.llm import golay
from tallybook.llm.links import union_components
from tallybook.llm.pigeonholes import assign_tiles
from tallybook.llm.shingles import iter_shingle_hashes, iter_utf8_chunks
from tallybook.llm.texts import SANITIZED_TEXT_SQL, iter_blocks, select_id_and_text
from tallybook.operators.graphs import connected_components
from tallybook.operators.sieve import split_by_bloom_filter
from tallybook.operators.skew import with_group_totals
from tallybook.sources.scratch import materialize

SEED = 42
TILE_SIZE = 1024


def compute_simhash(text: str, shingle_words: int = 4) -> int:
    """Return the SimHash: the bits set in more than half of the shingles' XXH64 hashes, including duplicates.

    Only A to Z are lowercased, and words are split on ASCII whitespace. A text with too few words is a single
    shingle, and one with no words has fingerprint 0. Long texts are processed in chunks, even without whitespace.
    """
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for hashes in iter_shingle_hashes(
        map(bytes.lower, iter_utf8_chunks(text)), shingle_words, SEED
    ):
        bit_counts += (
            np.unpackbits(hashes.astype(">u8").view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(np.packbits(2 * bit_counts > shingle_count).tobytes())


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, signed ``fingerprint`` and ``component_id``, the connected component's minimum ``doc_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each input row produces one
    output row based on its own text, even if its ``doc_id`` is duplicated. Null text is treated as empty and has
    fingerprint 0, which is matched like any other. ``component_id`` is null only if every id in the component is
    null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _with_component_root(
        summarize(fingerprints, ["fingerprint"], first_id="min(doc_id)"),
        max_distance,
        tile_size,
    )
    components = with_group_totals(
        groups, ["root"], "fingerprint", component_id=("min", "first_id")
    )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by `find_near_duplicate_groups`.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last. Ties are broken by text hash and then by
    the other columns. Only rows that match a Bloom filter of the ids with rows to drop are shuffled.
    """
    sort_key_template = "struct(doc_id IS NULL, bigint(doc_id), {text_hash})"
    stored_key, computed_key = (
        sort_key_template.format(text_hash=hash_sql)
        for hash_sql in ("text_hash", f"xxhash64({SANITIZED_TEXT_SQL})")
    )
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _with_component_root(
        summarize(fingerprints, ["fingerprint"], first=f"min({stored_key})"),
        max_distance,
        tile_size,
    )
    canonical_keys = materialize(
        summarize(groups, ["root"], identity="string(min(first))", kept="1"), "keepers"
    )
    row_counts = summarize(
        fingerprints, ["doc_id", f"string({stored_key}) AS identity"], rows="count(*)"
    )
    duplicate_ids = (
        row_counts.join(canonical_keys, "identity", "left")
        .where("rows > coalesce(kept, 0)")
        .select("doc_id")
    )

    rows = project(
        documents,
        row="struct(*)",
        identity=f"string({computed_key})",
        doc_id="bigint(doc_id)",
    )
    candidates, unaffected = split_by_bloom_filter(
        rows, materialize(duplicate_ids, "losing-ids")
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = candidates.withColumn("copy", row_number().over(dedup_window)).where(
        "copy = 1"
    )
    return (
        unaffected.select("row")
        .union(deduplicated.join(canonical_keys, "identity", "left_semi").select("row"))
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct ``fingerprint`` values with the same connectivity as all matching pairs.

    Buckets larger than ``tile_size`` are split by additional exact-match keys or into slices; see `assign_tiles`.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Fuzzy keys find distances of up to {golay.MAX_DISTANCE} bits"
        )
    keyed = fingerprints.select("fingerprint").mapInArrow(
        partial(_emit_blocking_keys, max_distance), "fingerprint bigint, key int"
    )
    tiled = (
        assign_tiles(keyed, max_distance, tile_size)
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
    )
    return tiled.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "a bigint, b bigint"
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle must hold at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            fingerprints = np.array(
                [
                    compute_simhash(text, shingle_words)
                    for text in block["text"].to_pylist()
                ],
                np.uint64,
            )
            yield block.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    texts = derive(select_id_and_text(documents), text_hash="xxhash64(text)")
    return materialize(
        texts.mapInArrow(
            fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
        ),
        "fingerprints",
    )


def _with_component_root(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each connected component. Expects one row per ``fingerprint``."""
    fingerprints = materialize(fingerprints, "fingerprint-classes")
    roots = connected_components(
        materialize(
            find_spanning_edges(fingerprints, max_distance, tile_size),
            "fingerprint-links",
        )
    )
    joined = fingerprints.join(
        project(roots, fingerprint="node", root="component"), "fingerprint", "left"
    )
    return derive(joined, root="coalesce(root, fingerprint)")


def _emit_blocking_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, keys = golay.generate_blocking_keys(
            batch["fingerprint"].to_numpy(), max_distance
        )
        yield pa.record_batch({"fingerprint": fingerprints, "key": keys})


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for matches within each tile, comparing rows at increasing offsets in all tiles at once."""
    for fingerprints, tile_ends in _iter_complete_tiles(batches):
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(distinct))
        rows = np.arange(len(fingerprints))
        offset = 1
        while len(rows := rows[rows + offset < tile_ends[rows]]):
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            union_components(roots, node_ids[matches], node_ids[matches + offset])
            offset += 1
        is_non_root = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
        )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding the fingerprints and the end offset of each row's tile."""
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("fingerprint", "key", "tile")],
            ]
        )
        offsets = np.concatenate(
            [[0], np.flatnonzero(np.diff(rows[1:]).any(axis=0)) + 1]
        )
        yield rows[0, : offsets[-1]], np.repeat(offsets[1:], np.diff(offsets))
        buffered = rows[:, offsets[-1] :]
    yield buffered[0], np.full(buffered.shape[1], buffered.shape[1])
