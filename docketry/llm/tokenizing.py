"""Batched byte-level BPE tokenization that encodes each distinct word once."""

import json
import os
import re
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from docketry.llm.batches import from_binary, to_binary

ID_TYPE = "<u4"

_WORD_CACHE_SIZE = 800_000

# Latin letters with an optional leading space, which the pre-tokenizer would not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SPECIAL_TOKEN = re.compile(r"<[^\s.,]+>")

# The model maps printable bytes to themselves and all others to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]

# Bytes that cannot start whitespace (including non-ASCII whitespace) or a special token.
_STARTS_WORD = ~np.isin(range(256), [*range(0x21), *b"<\xc2\xe1\xe2\xe3"])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_SENTENCE_ENDS = tuple(b".!?\n")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read and validate byte-level BPE tokenizer JSON from ``folder`` (default ``$TOKENIZER_DIR``)."""
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if config["normalizer"] or not splits_words or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            f"{name} is not a byte-level tokenizer that leaves the text as it is"
        )
    if not all(
        _SPECIAL_TOKEN.fullmatch(token["content"]) for token in config["added_tokens"]
    ):
        raise ValueError(f"{name} has added tokens that are not of the form <name>")
    return definition


@dataclass(frozen=True)
class Tokens:
    """Concatenated token IDs for a batch of texts, with text and sentence start offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    sentences: np.ndarray


class WordTokenizer:
    """Produces the same IDs as tokenizing whole texts, several times faster, by caching words.

    A byte-level tokenizer never merges the last whitespace character before a word with the
    preceding text, or a letter with a punctuation mark. Texts can therefore be split at those
    boundaries and the token IDs of each piece cached.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> Tokens:
        """Tokenize ``texts``, which must not contain nulls, and append ``end_id`` to each."""
        data, offsets = from_binary(texts)
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[whitespace_indices] = _STARTS_WORD[data[whitespace_indices + 1]]
        is_boundary[offsets - 1] = False
        punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation_indices] = _IS_LETTER[data[punctuation_indices - 1]]
        is_boundary[offsets] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = to_binary(data, word_bounds).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, word_token_offsets = from_binary(
            self._ids_of(distinct_words).take(words.indices), ID_TYPE
        )

        inner_bounds = word_bounds[1:-1]
        is_sentence_start = (data[inner_bounds] == ord("\n")) | np.isin(
            data[inner_bounds - 1], _SENTENCE_ENDS
        )
        end_token_counts = np.searchsorted(
            offsets[1:], inner_bounds[is_sentence_start], "right"
        )
        text_token_offsets = word_token_offsets[np.searchsorted(word_bounds, offsets)]
        return Tokens(
            np.insert(ids, text_token_offsets[1:], end_id),
            text_token_offsets + np.arange(len(offsets)),
            word_token_offsets[1:-1][is_sentence_start] + end_token_counts,
        )

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        self._known |= {
            word: self._encode(word) for word in words if word not in self._known
        }
        return pa.array(list(map(self._known.__getitem__, words)), pa.large_binary())

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)
