"""Streaming BPE encoding and decoding, using transducers whose state is bounded regardless of text length.

Each task processes its texts block by block with a single `Encoder`. Token ids are packed into one binary value
per text as little-endian 32-bit integers, so Spark can store, slice and hash them without unpacking.
"""

import codecs
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tallybook.functions.frames import derive
from tallybook.llm.merges import END_ID, ID_TYPE, MergeList
from tallybook.llm.pieces import END_OF_TEXT, StreamingPreTokenizer
from tallybook.llm.texts import (
    BLOCK_BYTES,
    iter_blocks,
    get_bytes_and_offsets,
    cut,
    select_id_and_text,
)


class Encoder:
    """Encodes a stream of UTF-8 bytes as token ids. `END_OF_TEXT` terminates a text and is emitted as `END_ID`.

    A token is stable once its pre-token has ended or it is followed by the merge list's full lookahead, so
    the encoder buffers at most about twice the lookahead between calls.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._splitter = StreamingPreTokenizer(merges.marks)
        self.open_piece = b""

    def feed(self, block: bytes) -> np.ndarray:
        """Consume ``block`` and return the token ids that are now stable."""
        ready_bytes, piece_ends = self._splitter.feed(block)
        data = self.open_piece + ready_bytes
        offsets = np.concatenate([[0], piece_ends + len(self.open_piece)])
        complete_pieces = cut(
            np.frombuffer(data, np.uint8), offsets
        ).dictionary_encode()
        ids, _ = get_bytes_and_offsets(
            self._merges.merge_all(complete_pieces.dictionary).take(
                complete_pieces.indices
            )
        )
        self.open_piece = data[offsets[-1] :]
        return np.concatenate([ids.view(ID_TYPE), self._stable_front()])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode complete ``texts`` and return the concatenated token ids and each text's offsets into them."""
        data, offsets = get_bytes_and_offsets(texts)
        stream = np.insert(data, offsets[1:], ord(END_OF_TEXT))
        chunks = np.array_split(stream, max(1, len(stream) // BLOCK_BYTES))
        ids = np.concatenate([self.feed(chunk.tobytes()) for chunk in chunks])
        text_ends = np.flatnonzero(ids == END_ID)
        return np.delete(ids, text_ends), np.concatenate(
            [[0], text_ends - np.arange(len(text_ends))]
        )

    def _stable_front(self) -> np.ndarray:
        # Buffering twice the lookahead ensures that no byte is merged more than twice.
        if len(self.open_piece) <= 2 * self._merges.lookahead:
            return np.empty(0, ID_TYPE)
        ids = self._merges.merge(self.open_piece)
        _, offsets = self._merges.spell(ids)
        n_stable = (
            np.searchsorted(
                offsets, len(self.open_piece) - self._merges.lookahead, "right"
            )
            - 1
        )
        self.open_piece = self.open_piece[offsets[n_stable] :]
        return ids[:n_stable]


class Decoder:
    """Decodes a stream of token ids to text, buffering an incomplete trailing UTF-8 character between calls.

    Invalid UTF-8 bytes are replaced with U+FFFD, and out-of-vocabulary ids are ignored.
    """

    def __init__(self, merges: MergeList):
        self._merges = merges
        self.open_character = b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Return the characters completed by ``ids``. Set ``last`` at the end of a text to flush the buffer."""
        data = self.open_character + self._merges.spell(ids)[0].tobytes()
        text, n_consumed = codecs.utf_8_decode(data, "replace", last)
        self.open_character = data[n_consumed:]
        return text

    def decode(self, packed_ids: bytes) -> str:
        """Decode the packed token ids of one complete text."""
        if len(packed_ids) % ID_TYPE.itemsize:
            raise ValueError(
                f"Ids take {ID_TYPE.itemsize} bytes each, but a value has {len(packed_ids)} bytes"
            )
        ids = np.frombuffer(packed_ids, ID_TYPE)
        step = BLOCK_BYTES // ID_TYPE.itemsize
        return "".join(
            self.feed(ids[i : i + step], i + step >= len(ids))
            for i in range(0, len(ids), step)
        )


def read_merges(tokenizer_path: str) -> MergeList:
    """Read the merge list from a ``tokenizers`` file. It ships in the task closure, so executors need no file access."""
    return MergeList(json.loads(Path(tokenizer_path).read_bytes()))


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` without a shuffle, returning ``doc_id``, ``n_tokens`` and ``ids``.

    The ids match those of the tokenizers library. No tokens are added or truncated, and a special token's string
    inside a text is encoded as that token. Each input row produces one output row, including duplicates and rows
    with a null ``doc_id``. A null or empty text has no ids. Other columns are ignored.
    """
    merges = read_merges(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges)
        for block in iter_blocks(batches):
            ids, offsets = encoder.encode(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": cut(ids, offsets),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        encode_batches, "doc_id bigint, n_tokens bigint, ids binary"
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens, without a shuffle.

    Null or empty ids decode to an empty string. All rows and other columns are preserved, except that an existing
    ``text`` column is replaced. A value that ends in the middle of an id raises `ValueError`.
    """
    merges = read_merges(tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(merges)
        for block in iter_blocks(batches, "ids"):
            texts = pa.array(map(decoder.decode, block["ids"].to_pylist()), pa.string())
            yield block.drop_columns("ids").append_column("text", texts)

    schema = StructType(
        [*encoded.drop("ids", "text").schema, StructField("text", StringType())]
    )
    return derive(encoded.drop("text"), ids="coalesce(ids, X'')").mapInArrow(
        decode_batches, schema
    )
