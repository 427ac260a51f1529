"""Chat formatting for turns that are lists of typed parts: text, images, audio and documents.

A visitor flattens each conversation into ``<|role|>user<|content|>Look: <|image:1|><|end|>`` and so on. Each
attachment becomes a numbered placeholder plus a record of its URI and the number of tokens the model will
expand it into. Control strings inside texts and roles are escaped, so no text can open or close a turn.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.functions.frames import (
    PRECEDING_ROWS_FRAME,
    derive,
    join_null_safe,
    over,
    project,
    union_by_name,
    summarize,
)
from tallybook.llm.texts import BLOCK_BYTES, SANITIZED_TEXT_SQL, sizes_to_offsets
from tallybook.llm.vocabularies import Tokenizer, load_tokenizer
from tallybook.operators.ordering import number_rows
from tallybook.sources.scratch import LARGE_ROW_WRITER_OPTIONS, materialize

ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "<|end|>"
TRAINED_ROLE = "assistant"

PARTS_TYPE = "array<struct<kind string, text string, uri string, width int, height int, seconds double, pages int>>"
SEGMENTS_SCHEMA = """
    conv_id bigint, block bigint, segment int, n_turns bigint, text string, n_tokens bigint,
    loss_spans array<struct<start bigint, end bigint>>,
    attachments array<struct<
        number bigint, kind string, uri string, turn bigint, start bigint, end bigint, n_tokens bigint
    >>
"""

# Matches the position after the first character of "<|", which starts every marker, and of <s>, </s>, [INST] and
# [/INST], which other templates use. Escaping inserts a backslash there, even if backslashes are already present.
_ESCAPE_POSITION_PATTERN = r"(?:(?<=<)(?=\\*+(?:\||/?s>))|(?<=\[)(?=\\*+/?INST\]))"
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, [ROLE, CONTENT, END])), re.DOTALL
)

# SQL predicate for the parts that `_get_part_kind` does not classify as text.
_IS_ATTACHMENT = "it.kind IN ('image', 'audio', 'document') OR (it.kind IS DISTINCT FROM 'text' AND it.uri != '')"


def escape(text: str) -> str:
    """Escape the control strings in ``text``. Text with no control strings, escaped or not, is returned unchanged."""
    return (
        re.sub(_ESCAPE_POSITION_PATTERN, r"\\", text)
        if "<" in text or "[" in text
        else text
    )


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(_ESCAPE_POSITION_PATTERN + r"\\", "", text) if "\\" in text else text


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, content) pair per turn, leaving placeholders in place."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(formatted)
    ]


@dataclass(frozen=True)
class AttachmentTokenConfig:
    """Settings for counting a model's attachment tokens, with default sizes for parts that specify none."""

    patch_pixels: int = 28
    tokens_per_second: float = 25
    tokens_per_page: int = 256
    usual_pixels: int = 448
    usual_seconds: float = 30
    usual_pages: int = 1


class TranscriptBuilder:
    """Visitor that appends turns to a transcript and records loss spans and attachment positions."""

    def __init__(self, expansion: AttachmentTokenConfig, attachment_offset: int = 0):
        self._expansion = expansion
        self._turn = None
        self._trained = False
        self.last_number = attachment_offset
        self.written = []
        self.prose = []
        self.loss_spans = []
        self.attachments = []
        self.length = self.n_turns = self.fixed_tokens = 0

    def visit_turn(
        self, turn: int | None, role: str, parts: Iterable[Mapping | None] | None
    ) -> None:
        """Append one turn."""
        self._turn, self._trained = turn, role == TRAINED_ROLE
        self._write(ROLE, tokens=1)
        self._write(escape(role))
        self._write(CONTENT, tokens=1)
        for kind, group in groupby(filter(None, parts or []), _get_part_kind):
            # Concatenate adjacent text parts before escaping, since a control string could span them.
            for part in (
                [{"text": "".join(part["text"] or "" for part in group)}]
                if kind == "text"
                else group
            ):
                getattr(self, f"visit_{kind}")(part)
        self._write(END, tokens=1)
        self.n_turns += 1

    def visit_text(self, part: Mapping) -> None:
        """Append a text part, recording a loss span for `TRAINED_ROLE`. Only text contributes to the loss."""
        start = self.length
        self._write(escape(part["text"]))
        if self._trained and self.length > start:
            self.loss_spans.append((start, self.length))

    def visit_image(self, part: Mapping) -> None:
        """Append an image placeholder, counting one token per patch."""
        sides = (
            _size_or_default(part[side], self._expansion.usual_pixels)
            for side in ("width", "height")
        )
        self._attach(
            "image",
            part,
            math.prod(math.ceil(side / self._expansion.patch_pixels) for side in sides),
        )

    def visit_audio(self, part: Mapping) -> None:
        """Append an audio placeholder, counting tokens by duration."""
        seconds = _size_or_default(part["seconds"], self._expansion.usual_seconds)
        self._attach(
            "audio", part, math.ceil(seconds * self._expansion.tokens_per_second)
        )

    def visit_document(self, part: Mapping) -> None:
        """Append a document placeholder, counting tokens by number of pages."""
        pages = _size_or_default(part["pages"], self._expansion.usual_pages)
        self._attach("document", part, pages * self._expansion.tokens_per_page)

    def _attach(self, kind: str, part: Mapping, tokens: int) -> None:
        self.last_number += 1
        number, start = self.last_number, self.length
        self._write(f"<|{kind}:{number}|>", tokens)
        self.attachments.append(
            (number, kind, part["uri"], self._turn, start, self.length, tokens)
        )

    def _write(self, text: str, tokens: int | None = None) -> None:
        """Append ``text``. Its token count is ``tokens`` if given, and is otherwise computed later by the tokenizer."""
        self.written.append(text)
        self.length += len(text)
        if tokens is None:
            self.prose.append(text)
        else:
            self.fixed_tokens += tokens


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Convert turns with a plain ``text`` column to the input schema of `format_conversations`."""
    parts_sql = f"array(named_struct('kind', 'text', 'text', {SANITIZED_TEXT_SQL}))"
    return project(turns, "conv_id", "turn", "role", parts=parts_sql)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    expansion: AttachmentTokenConfig = AttachmentTokenConfig(),
    block_turns: int = 1024,
    segment_chars: int = 4 << 20,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into `SEGMENTS_SCHEMA` rows.

    ``parts`` has type `PARTS_TYPE`, though fields may be missing. ``loss_spans`` locate the assistant's text and
    ``attachments`` locate the placeholders, both as code point offsets into ``text``. ``n_tokens`` is the tokenizer's
    count for roles and text, plus one per marker, plus the expanded size of each attachment.

    Each conversation produces one row unless it is oversized. A new segment starts at the first turn beyond
    ``segment_chars`` and follows the previous one in the same partition. Only conversations with more than
    ``block_turns`` turns are split across tasks, in blocks of that many turns, and flagged ``is_spread``. Concatenating
    their texts in ``block`` and ``segment`` order gives exactly the unsplit text. Attachments are numbered across
    the whole conversation, while offsets restart in each segment.

    Turns are sorted by number, nulls last, with ties broken by role and then parts. Duplicate rows are kept. A null
    role or text is treated as empty, null parts are skipped, and rows with a null ``conv_id`` form one conversation.
    A part of unknown kind is a document if it has a ``uri`` and text otherwise. Other columns are ignored.
    """
    df = project(
        turns,
        "parts",
        conv_id="bigint(conv_id)",
        turn="bigint(turn)",
        role="coalesce(string(role), '')",
    )
    df = df.to(
        StructType.fromDDL(
            f"conv_id bigint, turn bigint, role string, parts {PARTS_TYPE}"
        )
    )
    long_conv_ids = materialize(
        df.groupBy("conv_id").count().where(f"count > {block_turns}").drop("count"),
        "huge-conversations",
    )
    schema = StructType.fromDDL(SEGMENTS_SCHEMA)
    format_partition = partial(
        _format_batches,
        load_tokenizer(tokenizer_path),
        expansion,
        segment_chars,
        to_arrow_schema(schema),
    )

    def format_blocks(blocks: DataFrame, is_spread: bool) -> DataFrame:
        sort_cols = ["conv_id", "block", asc_nulls_last("turn"), "role", "parts"]
        segments = (
            blocks.repartition("conv_id", "block")
            .sortWithinPartitions(sort_cols)
            .mapInArrow(format_partition, schema)
        )
        return segments.withColumn("is_spread", lit(is_spread))

    short_conv_segments = format_blocks(
        derive(
            join_null_safe(df, long_conv_ids, ["conv_id"], "left_anti"),
            block="0L",
            attached="0L",
        ),
        False,
    )
    if long_conv_ids.isEmpty():
        return short_conv_segments
    return union_by_name(
        short_conv_segments,
        format_blocks(
            _assign_blocks(
                join_null_safe(df, long_conv_ids, ["conv_id"], "left_semi"), block_turns
            ),
            True,
        ),
    )


def _assign_blocks(df: DataFrame, block_turns: int) -> DataFrame:
    """Assign each turn a ``block`` by row number, and add ``attached``, the attachment count of earlier blocks."""
    # The tie-breaker allows a range partition boundary to fall between identical rows, which are interchangeable.
    keys = {
        "conversation": "struct(conv_id)",
        "is_last": "turn IS NULL",
        "arrival": "monotonically_increasing_id()",
    }
    keyed_turns = materialize(
        derive(df, **keys), "huge-turns", LARGE_ROW_WRITER_OPTIONS
    )
    numbered = number_rows(
        keyed_turns, ["conversation"], ["is_last", "turn", "role", "parts", "arrival"]
    )
    blocks = materialize(
        derive(numbered, block=f"(position - 1) div {block_turns}"),
        "turn-blocks",
        LARGE_ROW_WRITER_OPTIONS,
    )
    attachment_counts = summarize(
        blocks,
        ["conversation", "block"],
        own=f"sum(array_size(filter(parts, it -> {_IS_ATTACHMENT})))",
    )
    offsets = derive(
        attachment_counts,
        attached=f"coalesce(sum(own) {over(['conversation'], ['block'], PRECEDING_ROWS_FRAME)}, 0)",
    )
    return blocks.join(offsets, ["conversation", "block"]).select(
        *df.columns, "block", "attached"
    )


def _format_batches(
    tokenizer: Tokenizer,
    expansion: AttachmentTokenConfig,
    segment_chars: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments, buffered_chars = [], 0
    for key, transcript in _iter_transcripts(batches, expansion, segment_chars):
        segments.append((key, transcript))
        buffered_chars += transcript.length
        if buffered_chars >= BLOCK_BYTES:
            yield _to_record_batch(segments, tokenizer, schema)
            segments, buffered_chars = [], 0
    if segments:
        yield _to_record_batch(segments, tokenizer, schema)


def _iter_transcripts(
    batches: Iterator[pa.RecordBatch],
    expansion: AttachmentTokenConfig,
    segment_chars: int,
) -> Iterator[tuple[tuple, TranscriptBuilder]]:
    """Yield a ``(conv_id, block, segment)`` key and a transcript for each segment. Turns must be sorted."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for block_key, turns in groupby(rows, itemgetter("conv_id", "block")):
        segment, transcript = 0, None
        for row in turns:
            transcript = transcript or TranscriptBuilder(expansion, row["attached"])
            if transcript.length >= segment_chars:
                yield (*block_key, segment), transcript
                segment = segment + 1
                transcript = TranscriptBuilder(expansion, transcript.last_number)
            transcript.visit_turn(row["turn"], row["role"], row["parts"])
        yield (*block_key, segment), transcript


def _to_record_batch(
    segments: list[tuple[tuple, TranscriptBuilder]],
    tokenizer: Tokenizer,
    schema: pa.Schema,
) -> pa.RecordBatch:
    _, offsets = tokenizer.encode(
        pa.array([text for _, transcript in segments for text in transcript.prose])
    )
    text_token_counts = np.diff(
        offsets[sizes_to_offsets([len(transcript.prose) for _, transcript in segments])]
    )
    rows = [
        (
            *key,
            transcript.n_turns,
            "".join(transcript.written),
            transcript.fixed_tokens + tokens,
            transcript.loss_spans,
            transcript.attachments,
        )
        for (key, transcript), tokens in zip(segments, text_token_counts)
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _get_part_kind(part: Mapping) -> str:
    if part["kind"] in ("text", "image", "audio", "document"):
        return part["kind"]
    return "document" if part["uri"] else "text"


def _size_or_default(size: float | None, default: float) -> float:
    """Return ``size``, or ``default`` if it is missing, non-positive or implausibly large."""
    return size if size and 0 < size < 1 << 31 else default
