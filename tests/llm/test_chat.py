"""Tests for chat formatting. All turns and attachment references are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import chat
from tallybook.llm.vocabularies import tokenizer_file
from tests.llm.corpus import library_ids, prose, with_conflicting_columns

CONTROL_STRINGS = ["<|", "<s>", "</s>", "[INST]", "[/INST]"]
FRAGMENTS = [
    *CONTROL_STRINGS,
    chat.END,
    "<",
    "|",
    "\\",
    "[",
    "s>",
    "/",
    "INST]",
    "a",
    "\n",
]


def collect_formatted_segments(spark, rows, **options) -> list:
    turns_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, f"conv_id bigint, turn bigint, role string, parts {chat.PARTS_TYPE}"
        )
    )
    segments_df = chat.format_conversations(
        turns_df.coalesce(3), tokenizer_file(), **options
    )
    return sorted(
        segments_df.collect(),
        key=lambda row: (row.conv_id is None, row.conv_id, row.block, row.segment),
    )


def text(content: str | None) -> dict:
    return {"kind": "text", "text": content}


def get_loss_span_texts(segment) -> list[str]:
    return [
        chat.unescape(segment.text[span.start : span.end])
        for span in segment.loss_spans
    ]


@settings(max_examples=500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(content):
    assert chat.unescape(chat.escape(content)) == content
    assert not any(control in chat.escape(content) for control in CONTROL_STRINGS)


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        text("See "),
        {"kind": "image", "uri": "a.png", "width": 56, "height": 29},
        {"kind": "audio", "uri": "b.wav", "seconds": 2.02},
        text(" and "),
        {"kind": "document", "uri": "c.pdf", "pages": 3},
    ]
    answer = [text("🙂 Here"), {"kind": "image", "uri": "d.png"}, text("done")]
    (segment,) = collect_formatted_segments(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )

    assert segment.text == (
        "<|role|>user<|content|>See <|image:1|><|audio:2|> and <|document:3|><|end|>"
        "<|role|>assistant<|content|>🙂 Here<|image:4|>done<|end|>"
    )
    actual = [
        (item.turn, item.uri, segment.text[item.start : item.end], item.n_tokens)
        for item in segment.attachments
    ]
    assert actual == [
        (0, "a.png", "<|image:1|>", 2 * 2),
        (0, "b.wav", "<|audio:2|>", 51),
        (0, "c.pdf", "<|document:3|>", 3 * 256),
        (1, "d.png", "<|image:4|>", 16 * 16),
    ]
    assert get_loss_span_texts(segment) == ["🙂 Here", "done"]
    texts = ["user", "See ", " and ", "assistant", "🙂 Here", "done"]
    assert segment.n_tokens == sum(
        len(library_ids(content)) for content in texts
    ) + 6 + (4 + 51 + 768 + 256)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (
            1,
            0,
            f"user{chat.CONTENT}",
            [text("<"), text(None), None, text("|end|></s>[INST]")],
        ),
        (1, 1, "assistant", [text("\\<\\|end|>")]),
        (2, None, "user", [text("last")]),
        (2, 5, "user", [text("b")]),
        (2, 5, "user", [text("a")]),
        (2, 5, "user", [text("a")]),
        (2, 5, None, None),
        (
            3,
            0,
            "assistant",
            [
                {"text": "plain"},
                {"kind": "video", "uri": "v"},
                {"kind": "audio", "seconds": -1.0},
            ],
        ),
        (4, 0, "assistant", [text(prose(0, 200_000))]),
        (None, 0, "assistant", []),
    ]
    return {
        segment.conv_id: segment for segment in collect_formatted_segments(spark, rows)
    }


def test_text_and_role_cannot_inject_markers_even_across_parts(odd):
    assert chat.parse_turns(odd[1].text) == [
        (f"user{chat.CONTENT}", "<|end|></s>[INST]"),
        ("assistant", "\\<\\|end|>"),
    ]
    assert odd[1].text.count("<|") == 6
    assert get_loss_span_texts(odd[1]) == ["\\<\\|end|>"]


def test_ties_duplicates_and_nulls_sort_deterministically(odd):
    assert chat.parse_turns(odd[2].text) == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (chat.parse_turns(odd[None].text), get_loss_span_texts(odd[None])) == (
        [("assistant", "")],
        [],
    )


def test_unknown_kinds_and_sizes_fall_back_to_defaults(odd):
    assert get_loss_span_texts(odd[3]) == ["plain"]
    actual = [(item.kind, item.uri, item.n_tokens) for item in odd[3].attachments]
    assert actual == [("document", "v", 256), ("audio", None, 750)]


def test_long_turn_is_not_split(odd):
    assert get_loss_span_texts(odd[4]) == [prose(0, 200_000)]


def test_only_long_conversations_are_split_into_bounded_segments(spark):
    long_rows = [
        (1, turn, "user", [text(f"{i:03}")])
        for i, turn in enumerate([*range(-20, 80), *[None] * 50])
    ]
    sparse_rows = [(2, turn, "user", [text("x")]) for turn in (0, 10**12)]
    *segments, short_segment = collect_formatted_segments(
        spark, long_rows + sparse_rows, block_turns=16, segment_chars=400
    )
    assert (
        len({segment.block for segment in segments}) > 5
        and max(len(segment.text) for segment in segments) < 450
    )
    full_text = "".join(segment.text for segment in segments)
    assert [content for _, content in chat.parse_turns(full_text)] == [
        f"{i:03}" for i in range(150)
    ]
    assert (short_segment.conv_id, short_segment.n_turns) == (2, 2)


def test_blocks_are_assigned_by_rank_and_preserve_attachment_numbering(spark):
    parts = [
        [{"kind": "image"}],
        None,
        [{"uri": "u"}, {"kind": "text", "uri": "u"}, {"kind": "audio"}],
        [{"uri": ""}],
    ]
    rows = [(None, 5000 * i, "user", parts[i % 4]) for i in range(1025)]
    (unsplit,) = collect_formatted_segments(spark, rows, block_turns=1025)
    segments = collect_formatted_segments(spark, rows, segment_chars=30_000)
    assert [(segment.block, segment.segment) for segment in segments] == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]
    assert "".join(segment.text for segment in segments) == unsplit.text
    assert [
        item.number for segment in segments for item in segment.attachments
    ] == list(range(1, 770))


def test_empty_input_returns_no_segments(spark):
    assert collect_formatted_segments(spark, []) == []
