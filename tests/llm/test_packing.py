"""Tests that packed sequences concatenate the corpus's token IDs and their metadata can reconstruct every document."""

import numpy as np
import pytest

from tallybook.llm.packing import pack
from tallybook.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    make_documents_df,
    library_ids,
    edge_case_rows,
    pack_token_ids,
    prose,
)

SEPARATOR, PAD = 50256, 7


@pytest.mark.parametrize(
    ("length", "rows"),
    [(1024, edge_case_rows()), (7, edge_case_rows()[:9]), (1, edge_case_rows()[:6])],
)
def test_sequences_concatenate_documents_in_order(spark, length, rows):
    rows = [*rows, *((doc_id, prose(doc_id, 3 * doc_id)) for doc_id in range(30))]
    sequences = sorted(
        pack(
            make_documents_df(spark, rows), tokenizer_file(), length, SEPARATOR, PAD
        ).collect()
    )
    expected = [(doc_id, [*library_ids(text), SEPARATOR]) for doc_id, text in rows]

    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert all(
        sequence.n_tokens == length == len(sequence.ids) // 4
        for sequence in sequences[:-1]
    )
    restored = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            if piece.start == 0:
                restored.append((piece.doc_id, []))
            assert (piece.offset, piece.start) == (offset, len(restored[-1][1]))
            assert piece.doc_tokens == len(expected[len(restored) - 1][1])
            restored[-1][1].extend(token_ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == sequence.n_tokens and set(token_ids[offset:]) <= {PAD}
    assert restored == expected


@pytest.mark.parametrize(("empty_documents", "padding"), [(3, 13), (4, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_documents, padding
):
    docs_df = make_documents_df(spark, [(1, None)] * empty_documents)
    (sequence,) = pack(docs_df, tokenizer_file(), 16, SEPARATOR, PAD).collect()
    assert sequence.ids == pack_token_ids(
        [SEPARATOR] * empty_documents + [PAD] * padding
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack(make_documents_df(spark, []), tokenizer_file()).collect() == []
