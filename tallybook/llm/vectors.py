"""How embeddings reach a task: checked, of one length, and as a matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallybook.functions.frames import derive, project, summarize

_IS_FINITE = "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per ``vec_id`` that is not null, with its ``embedding`` as a ``vector`` of doubles.

    The vector is null if the embedding is, or holds a null or a value that is not finite. Of several rows
    with one id, the least usable vector counts.
    """
    rows = project(
        embeddings, vec_id="bigint(vec_id)", vector="CAST(embedding AS array<double>)"
    )
    return summarize(
        rows.where("vec_id IS NOT NULL"),
        ["vec_id"],
        vector=f"min(if({_IS_FINITE}, vector, NULL))",
    )


def pad_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` with every ``vector`` filled with zeros to the length of the longest."""
    length = summarize(rows, [], length="max(size(vector))").first().length or 1
    return derive(
        rows, vector=f"concat(vector, array_repeat(0, {length} - size(vector)))"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more lists of one length as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_list_array(rows: np.ndarray) -> pa.Array:
    """Undo `matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
