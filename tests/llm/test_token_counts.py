"""Tests that chunked token counts match the tokenizer library's count for the full text."""

import random

import pytest
import sentencepiece

from tallybook.llm.token_counts import count_tokens
from tallybook.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library,
    library_ids,
    edge_case_rows,
    prose,
    to_multiset,
)


def generate_edge_case_texts() -> list[str]:
    """Generate texts that stress chunk boundaries: long words, whitespace runs, special tokens, multibyte characters."""
    rng = random.Random(0)
    alphabets = [
        ["<|endoftext|>", " a", "'s", "'"],
        " \n\u2003x",
        "etaoin",
        "0123456789",
        "🙂日本語e\u0301",
        "=- ",
    ]
    runs = [
        "b" + "a" * 3000,
        prose(1, 50) + " " * 2001 + prose(2, 50),
        "x" * 257,
        "y " * 256,
    ]
    return [
        *("".join(rng.choices(alphabet, k=1500)) for alphabet in alphabets),
        *runs,
        prose(3, 1000),
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_with_small_chunks_match_full_text_counts(spark, name):
    def reference_count(text: str) -> int:
        if name.endswith(".model"):
            return len(
                sentencepiece.SentencePieceProcessor(
                    model_file=tokenizer_file(name)
                ).encode(text)
            )
        return len(library(name).encode(text, add_special_tokens=False))

    texts = [*generate_edge_case_texts(), *EDGE_CASE_TEXTS]
    counts_df = count_tokens(
        make_documents_df(spark, enumerate(texts)),
        tokenizer_file(name),
        chunk_chars=256,
        overlap=64,
    )
    rows = sorted(counts_df.collect())
    assert [row.n_tokens for row in rows] == [
        reference_count(text or "") for text in texts
    ]
    prose_row = rows[len(generate_edge_case_texts()) - 1]
    assert prose_row.n_chunks > 20 and prose_row.overlap == 64
    assert max(row.overlap for row in rows) > 64


def test_edge_case_rows_with_default_chunk_size(spark):
    rows = edge_case_rows()
    rows += [(None, prose(4, 9000))] * 2
    counts_df = count_tokens(make_documents_df(spark, rows), tokenizer_file()).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert to_multiset(counts_df) == to_multiset(
        (id_, len((text or "").encode()), len(library_ids(text))) for id_, text in rows
    )


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(make_documents_df(spark, []), tokenizer_file()).collect() == []


@pytest.mark.parametrize("overlap", [10, 200])
def test_out_of_range_overlap_raises(spark, overlap):
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(
            make_documents_df(spark, []),
            tokenizer_file(),
            chunk_chars=256,
            overlap=overlap,
        )
