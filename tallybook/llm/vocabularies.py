"""Common interface to the BPE tokenizers that operators accept: ``tokenizers`` files and SentencePiece models."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tallybook.llm.bpe import Encoder
from tallybook.llm.merges import ID_TYPE, MergeList, is_plain_byte_level
from tallybook.llm.texts import sizes_to_offsets


class Tokenizer(Protocol):
    """Encodes text without BOS/EOS tokens, truncation or padding."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more ``texts`` and the offsets that delimit each text."""

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids of ``text`` and the start and end offsets of the characters each token overlaps."""


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``.model`` or ``.json`` tokenizer. It is serialized with the task, so executors do not need the file."""
    if path.endswith(".model"):
        return _SentencePieceTokenizer(path)
    spec = json.loads(Path(path).read_bytes())
    if spec["model"].get("type") != "BPE":
        raise ValueError(f"{path} holds no BPE model")
    return (
        _ByteLevelTokenizer(MergeList(spec))
        if is_plain_byte_level(spec)
        else _HuggingFaceTokenizer(path)
    )


class _ByteLevelTokenizer:
    """Wraps the streaming encoder, which produces the same ids as the tokenizers library several times faster."""

    def __init__(self, merges: MergeList):
        self._merges = merges

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self._merges)

    def encode(self, texts):
        return self._encoder.encode(texts)

    def locate(self, text):
        ids, _ = self.encode(pa.array([text]))
        token_bytes, byte_offsets = self._merges.spell(ids)
        byte_to_char = np.cumsum(token_bytes & 0xC0 != 0x80) - 1
        return (
            ids,
            byte_to_char[byte_offsets[:-1]],
            byte_to_char[byte_offsets[1:] - 1] + 1,
        )


class _HuggingFaceTokenizer:
    def __init__(self, path: str):
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts):
        return _flatten_token_ids(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    def locate(self, text):
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            np.array(encoding.ids, ID_TYPE),
            *np.array(encoding.offsets, np.int64).reshape(-1, 2).T,
        )


class _SentencePieceTokenizer:
    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, texts):
        return _flatten_token_ids(self._model.encode(texts.to_pylist(), num_threads=1))

    def locate(self, text):
        encoding = self._model.encode(text, return_type="offset_mapping")
        return (
            np.array(encoding["ids"], ID_TYPE),
            *np.array(encoding["offsets"], np.int64).reshape(-1, 2).T,
        )


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), ID_TYPE), sizes_to_offsets(
        [len(ids) for ids in encoded]
    )
