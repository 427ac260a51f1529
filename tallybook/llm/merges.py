"""Apply the merge rules of a byte-level BPE vocabulary and compute the lookahead they require."""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallybook.llm.pieces import END_OF_TEXT
from tallybook.llm.texts import sizes_to_offsets, get_bytes_and_offsets, cut

ID_TYPE = np.dtype("<u4")
END_ID = 0xFFFFFFFF

# Pieces of up to this many bytes are merged in vectorized batches; longer ones are merged individually with a heap.
SHORT_PIECE_THRESHOLD = 96

# Vocabulary files store these bytes unchanged and map the rest, in order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_BY_CODE_POINT = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
)


def is_plain_byte_level(spec: Mapping) -> bool:
    """Return whether a parsed ``tokenizers`` file is byte-level BPE using only options that `MergeList` supports."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    special_tokens = [token["content"] for token in added_tokens]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        ),
        *(
            _can_overlap(left, right)
            for left in special_tokens
            for right in special_tokens
        ),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)


def _can_overlap(left: str, right: str) -> bool:
    return (left != right and right in left) or any(
        right.startswith(left[start:]) for start in range(1, len(left))
    )


def compute_required_lookahead(rules: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Apply the rules in order to a text and to any extension of it. The two tokenizations agree up to a boundary,
    initially the end of the text. A rule moves the boundary back by the length of its left token only if its
    right token immediately follows the boundary and was built from the left token of the last rule to move
    it. The longest such chain of rules gives the bound. See Berglund and van der Merwe, "Formalizing BPE
    Tokenization" (2023).
    """
    left_ancestors = {bytes([byte]): (bytes([byte]),) for byte in range(256)}
    lookaheads: dict[bytes, int] = {}
    for left, right in rules:
        if (
            left not in left_ancestors
            or right not in left_ancestors
            or left + right in left_ancestors
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} does not make a new token of two earlier ones"
            )
        distance = len(left) + max(
            lookaheads.get(ancestor, 0) for ancestor in left_ancestors[right]
        )
        lookaheads[left] = max(distance, lookaheads.get(left, 0))
        left_ancestors[left + right] = (*left_ancestors[left], left + right)
    return max(lookaheads.values(), default=0)


class MergeList:
    """The vocabulary and ranked merge rules of a parsed ``tokenizers`` file."""

    def __init__(self, spec: Mapping):
        if not is_plain_byte_level(spec):
            raise ValueError(
                "Only byte-level BPE without a normalizer or other options can be streamed"
            )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        rules = [
            (_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges
        ]
        vocab = {
            _token_to_bytes(token): token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        added_vocab = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        token_by_id = {
            token_id: token for token, token_id in (vocab | added_vocab).items()
        }

        self.lookahead = compute_required_lookahead(rules)
        self.marks = added_vocab | {END_OF_TEXT: END_ID}
        # The last entry is an empty placeholder for all out-of-vocabulary ids.
        self._spellings = pa.array(
            [token_by_id.get(i, b"") for i in range(max(token_by_id) + 2)],
            pa.large_binary(),
        )
        self._byte_ids = np.array([vocab[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules], dtype=np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in rules], np.int64
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``ids`` and return the bytes with the token offsets."""
        return get_bytes_and_offsets(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )

    def merge(self, piece: bytes) -> np.ndarray:
        """Encode one piece as token ids by merging the lowest-rank pair, leftmost first, until no rule applies."""
        rules = self._rules
        tokens = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        queue = [
            rules[pair][0] << 32 | pos
            for pos, pair in enumerate(pairwise(tokens))
            if pair in rules
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = divmod(heapq.heappop(queue), 1 << 32)
            right_pos = next_pos[pos]
            current_rank, merged_id = rules.get(
                (tokens[pos], tokens[right_pos]), (None, None)
            )
            if current_rank != rank:
                continue
            tokens[pos], tokens[right_pos] = merged_id, None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if rule := rules.get((tokens[left], tokens[right])):
                    heapq.heappush(queue, rule[0] << 32 | left)
        return np.array([token for token in tokens if token is not None], ID_TYPE)

    def merge_all(self, pieces: pa.Array) -> pa.Array:
        """Encode a batch of distinct pieces, packing each piece's token ids into one binary value."""
        data, offsets = get_bytes_and_offsets(pieces)
        starts = offsets[:-1]
        counts = np.diff(offsets)
        id_buffer = self._byte_ids[data]
        for special_token, special_id in self.marks.items():
            if (row := pieces.index(special_token).as_py()) >= 0:
                id_buffer[starts[row]], counts[row] = special_id, 1
        for row in np.flatnonzero(counts > SHORT_PIECE_THRESHOLD):
            ids = self.merge(pieces[row].as_py())
            id_buffer[starts[row] : starts[row] + len(ids)], counts[row] = ids, len(ids)

        # Batch pieces by token count, longest first. Each merge shortens a piece by one, moving it to the next batch.
        for width in range(min(SHORT_PIECE_THRESHOLD, counts.max(initial=0)), 1, -1):
            rows = np.flatnonzero(counts == width)
            columns = np.arange(width)[:, None]
            tokens = id_buffer.take(starts[rows] + columns)
            ranks = self._pairs.get_indexer(
                (tokens[:-1] << 32 | tokens[1:]).ravel()
            ).astype(np.uint32)
            rank, best_pos = np.divmod(
                (ranks.reshape(width - 1, -1) * np.int64(width) + columns[:-1]).min(
                    axis=0
                ),
                width,
            )
            mergeable = np.flatnonzero(rank < len(self._results))
            rows = rows[mergeable]
            best_pos = best_pos[mergeable]
            tokens = tokens.take(mergeable, axis=1)
            id_buffer.put(
                starts[rows] + columns[:-1],
                np.where(columns[:-1] < best_pos, tokens[:-1], tokens[1:]),
            )
            id_buffer[starts[rows] + best_pos] = self._results[rank[mergeable]]
            counts[rows] -= 1

        is_used = np.arange(len(id_buffer)) < np.repeat(
            starts + counts, np.diff(offsets)
        )
        return cut(id_buffer[is_used].astype(ID_TYPE), sizes_to_offsets(counts))

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        """A mapping from each mergeable pair of token ids to its (rank, merged id)."""
        return dict(
            zip(
                (divmod(pair, 1 << 32) for pair in self._pairs),
                enumerate(self._results.tolist()),
            )
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_BY_CODE_POINT).encode("latin-1")
