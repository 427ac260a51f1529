"""Helpers for passing text to Python workers and processing it in size-bounded batches."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallybook.functions.frames import project

BLOCK_BYTES = 1 << 20

# By default Spark sends 64 MB batches to Python, and both the JVM and the worker hold several copies of each.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * BLOCK_BYTES

# Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
SANITIZED_TEXT_SQL = "make_valid_utf8(coalesce(string(text), ''))"

Batches = Iterator[pa.RecordBatch]

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless one is already configured. Does not affect results."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid name collisions with an operator's internal columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return project(documents, doc_id="bigint(doc_id)", text=SANITIZED_TEXT_SQL)


def apply_text_udf(function: Callable[[str], object], result_type: str) -> Column:
    """Return a column that applies ``function`` to each row's `SANITIZED_TEXT_SQL`, decoding one text at a time.

    Use it in either a select or a filter. If used in both, Spark evaluates it twice, in two Python workers.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return apply(expr(SANITIZED_TEXT_SQL))


def iter_blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Slice ``batches`` into blocks containing about `BLOCK_BYTES` of ``column``, or a single larger value."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        split_points = (
            np.flatnonzero(
                np.diff(
                    end_offsets
                    * round(end_offsets[-1] / BLOCK_BYTES)
                    // (end_offsets[-1] + 1)
                )
            )
            + 1
        )
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)


def stretches(text: str, size: int = BLOCK_BYTES) -> Iterator[str]:
    """Yield ``text`` in chunks of about ``size`` characters, splitting after whitespace to keep words intact."""
    start = 0
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + size)
        stop = whitespace.end() if whitespace else len(text)
        yield text[start:stop]
        start = stop


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert ``sizes`` to Arrow-style offsets: the start of each value, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``values``, and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the element ``offsets``. Inverse of `get_bytes_and_offsets`."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
