"""Test that the streaming BPE encoder and decoder match the tokenizers library for any input chunking."""

import json
import random
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import bpe
from tallybook.llm.merges import END_ID, compute_required_lookahead
from tallybook.llm.pieces import END_OF_TEXT
from tallybook.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    make_documents_df,
    library,
    library_ids,
    edge_case_rows,
    pack_token_ids,
    to_multiset,
)

FRAGMENTS = [*"'s \n\u2003\x85\x1caé1٣!🙂中", "re", "ll", "  ", "<|"]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def merges():
    return bpe.read_merges(tokenizer_file())


@pytest.fixture(scope="module")
def encoder(merges):
    return bpe.Encoder(merges)


def encode_in_chunks(encoder: bpe.Encoder, text: str, chunk_size: int) -> list[int]:
    data = text.encode() + END_OF_TEXT
    return np.concatenate(
        [
            encoder.feed(data[i : i + chunk_size])
            for i in range(0, len(data), chunk_size)
        ]
    ).tolist()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(text=TEXTS, step=st.integers(1, 40))
def test_encoding_matches_library_for_any_chunk_size(encoder, text, step):
    assert encode_in_chunks(encoder, text, step) == [*library_ids(text), END_ID]


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "0123456789", " ", "\n ", "=-", "日本語", "🙂"]
)
def test_long_word_is_encoded_incrementally_in_constant_memory(
    merges, encoder, alphabet
):
    text = "x" + "".join(random.Random(0).choices(alphabet, k=6001))
    data, ids = text.encode(), []
    for start in range(0, len(data), 97):
        ids += encoder.feed(data[start : start + 97]).tolist()
        assert len(encoder.open_piece) <= 2 * merges.lookahead
    assert len(ids) > 0.8 * len(library_ids(text))
    assert ids + encoder.feed(END_OF_TEXT).tolist() == [*library_ids(text), END_ID]


def reference_bpe_merge(text: bytes, rules: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in text]
    for left, right in rules:
        for pos in range(len(text)):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [left + right]
    return tokens


def test_lookahead_depends_on_longest_merge_rule_chain():
    letters = [bytes([letter]) for letter in b"abcdef"]
    reversed_rules = list(pairwise(letters))[::-1]
    assert (
        compute_required_lookahead(reversed_rules),
        compute_required_lookahead(reversed_rules[::-1]),
    ) == (5, 1)
    assert (
        reference_bpe_merge(b"abcde", reversed_rules)[0]
        != reference_bpe_merge(b"abcdef", reversed_rules)[0]
    )


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    rules = []
    while len(rules) < 4:
        rule = rng.choice(tokens), rng.choice(tokens)
        if b"".join(rule) not in tokens:
            rules.append(rule)
            tokens.append(b"".join(rule))
    lookahead = compute_required_lookahead(rules)
    for text in map(bytes, product(b"ab", repeat=10)):
        full_tokens = reference_bpe_merge(text, rules)
        for prefix_len in range(lookahead + 1, len(text)):
            prefix_tokens = reference_bpe_merge(text[:prefix_len], rules)
            num_stable = np.count_nonzero(
                np.cumsum([len(token) for token in prefix_tokens])
                <= prefix_len - lookahead
            )
            assert prefix_tokens[:num_stable] == full_tokens[:num_stable]


def test_incremental_decoding_matches_library_including_invalid_utf8(merges):
    rng = random.Random(0)
    decoder = bpe.Decoder(merges)
    for _ in range(300):
        ids = rng.choices(
            [*range(94, 256), *library_ids("🙂 日本 a<|endoftext|>") * 20, 60_000], k=8
        )
        text = ""
        for pos, token in enumerate(ids, 1):
            text += decoder.feed(np.array([token]), last=pos == len(ids))
            assert len(decoder.open_character) <= 3
        assert text == library().decode(ids, skip_special_tokens=False)


def test_edge_case_rows_match_library_and_round_trip(spark):
    rows = edge_case_rows()
    encoded_df = bpe.encode(make_documents_df(spark, rows), tokenizer_file())
    assert to_multiset(encoded_df) == to_multiset(
        (id_, len(library_ids(text)), pack_token_ids(library_ids(text)))
        for id_, text in rows
    )
    decoded_df = bpe.decode(
        encoded_df.selectExpr("doc_id", "ids", "'stale' AS text"), tokenizer_file()
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_handles_invalid_bytes_null_ids_and_empty_input(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_utf8_df, tokenizer_file()), tokenizer_file())
        .first()
        .text
        == "a�b"
    )
    assert (
        bpe.decode(spark.sql("SELECT binary(NULL) AS ids"), tokenizer_file())
        .first()
        .text
        == ""
    )
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer_file()), tokenizer_file()
        ).collect()
        == []
    )


def test_rejects_non_streamable_vocabulary(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_merges(tokenizer_file("word_bpe_49k.json"))
    spec = json.loads(Path(tokenizer_file()).read_bytes())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="two earlier ones"):
        bpe.read_merges(str(tmp_path / "reversed.json"))


def test_rejects_truncated_token_id(merges):
    with pytest.raises(ValueError, match="4 bytes each, but a value has 6"):
        bpe.Decoder(merges).decode(bytes(6))
