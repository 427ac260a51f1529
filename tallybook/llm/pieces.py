r"""Pre-tokenization for byte-level BPE: split UTF-8 text into pre-tokens, whose boundaries merges never cross.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each boundary depends only on a few surrounding bytes, so a stream can be split incrementally.
"""

import re
import sys
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# This byte never occurs in valid UTF-8, so it can terminate each text in a stream.
END_OF_TEXT = b"\xff"

LETTER, NUMBER, OTHER, BLANK, MARK, UNSEEN = range(6)

_CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class StreamingPreTokenizer:
    """Finds pre-token boundaries in a byte stream. Each special token in ``marks`` is its own pre-token."""

    def __init__(self, marks: Collection[bytes]):
        self._marks = re.compile(b"|".join(map(re.escape, marks)))
        self._reach = max(map(len, marks)) + 8
        self._ascii_kinds = bytes(map(_classify_code_point, range(128))).ljust(
            256, bytes([OTHER])
        )
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        self._kinds[0xDC80:0xDD00] = OTHER
        self._window, self._settled = b"", 0

    def feed(self, block: bytes) -> tuple[bytes, np.ndarray]:
        """Return the bytes whose boundaries later input cannot change, and the pre-token end offsets within them."""
        window = self._window + block
        start = self._settled
        stop = (
            len(window)
            if window.endswith(END_OF_TEXT)
            else max(start, len(window) - self._reach)
        )
        context_start = max(0, stop - self._reach)
        self._window, self._settled = window[context_start:], stop - context_start
        return (
            window[start:stop],
            np.flatnonzero(self._cuts(window)[start + 1 : stop + 1]) + 1,
        )

    def _cuts(self, window: bytes) -> np.ndarray:
        data = np.frombuffer(window, np.uint8)
        char_classes = self._byte_kinds(window)
        is_boundary = np.zeros(len(data) + 1, bool)
        for match in self._marks.finditer(window):
            char_classes[match.start() : match.end()] = MARK
            is_boundary[match.end()] = True

        # The last whitespace character before visible text starts a pre-token, and joins that text if it is a space.
        is_last_whitespace = (char_classes[:-1] == BLANK) & (char_classes[1:] < BLANK)
        is_boundary[1:-1] |= (char_classes[:-1] != char_classes[1:]) & ~(
            is_last_whitespace & (data[:-1] == ord(" "))
        )
        is_continuation = data[:-1] & 0xC0 == 0x80
        for _ in range(2):
            is_last_whitespace[:-1] |= is_last_whitespace[1:] & is_continuation[1:]
        is_boundary[:-2] |= is_last_whitespace & ~is_continuation

        for start, end in map(re.Match.span, _CONTRACTION_PATTERN.finditer(window)):
            if (
                is_boundary[start]
                and char_classes[start] == OTHER
                and char_classes[end - 1] == LETTER
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
        return is_boundary

    def _byte_kinds(self, window: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = np.frombuffer(window, np.uint8)
        char_classes = np.frombuffer(
            window.translate(self._ascii_kinds), np.uint8
        ).copy()
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        characters = data[non_ascii_indices].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            characters.encode("utf-32-le", "surrogatepass"), "<u4"
        )
        for point in np.unique(code_points[self._kinds[code_points] == UNSEEN]):
            self._kinds[point] = _classify_code_point(point)
        is_invalid_byte = (code_points >= 0xDC80) & (code_points < 0xDD00)
        byte_lengths = np.where(
            is_invalid_byte, 1, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        char_classes[non_ascii_indices] = np.repeat(
            self._kinds[code_points], byte_lengths
        )
        return char_classes


def _classify_code_point(point: int) -> int:
    """Classify a code point using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(pre_tokenize(sample + chr(point))) == 1
        ),
        BLANK,
    )
