"""Encode texts with a byte-level BPE tokenizer, caching the token ids of each distinct word.

These tokenizers never merge a word with the space or punctuation that follows it. A text can
therefore be split at those boundaries, and concatenating the cached ids of its words gives exactly
the same ids as encoding the whole text.
"""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flowsieve.llm.batches import lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# About 100 MB per task. The cache is cleared once it exceeds this size.
MAX_CACHED_WORDS = 600_000
WORDS_PER_TEXT = 256
TEXTS_PER_CALL = 32

_SPACE, _LINE_BREAK, _TWO_BYTE_LEAD, _SYMBOL, _PUNCTUATION, _ALPHANUMERIC = range(1, 7)
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(b" \n")] = _SPACE, _LINE_BREAK
_BYTE_KINDS[0xC3:0xE0] = _TWO_BYTE_LEAD
_BYTE_KINDS[0x21:0x7F] = _SYMBOL
_BYTE_KINDS[list(b".,;:!?")] = _PUNCTUATION
_BYTE_KINDS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a tokenizer's JSON definition, by default from TOKENIZER_DIR.

    The definition is serialized with the tasks, so executors do not need the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    if not _splits_at_spaces(json.loads(definition)):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return definition


def _splits_at_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or _contains_word_boundary(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _contains_word_boundary(token: str) -> bool:
    return _word_starts(np.frombuffer(f"a{token}".encode(), np.uint8))[2:].any()


@dataclass(frozen=True)
class EncodedBatch:
    """Concatenated UTF-8 `data` and token `ids` of a batch, with each text's offset into `ids`."""

    data: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray


class Encoder:
    """Per-task tokenizer with a word cache. Does not add special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[bytes, bytes] = {}

        # The vocabulary represents each byte as one character; added tokens are plain text.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode texts to token ids without truncation. Texts must not be null."""
        raw_bytes, text_offsets = _concat_with_offsets(texts.cast(pa.large_binary()))
        data = np.frombuffer(raw_bytes, np.uint8)
        is_boundary = _word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _split_at_offsets(raw_bytes, boundaries).dictionary_encode()
        packed_ids, offsets = _concat_with_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        id_offsets = (
            offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return EncodedBatch(data, np.frombuffer(packed_ids, TOKEN_ID_DTYPE), id_offsets)

    def character_spans(self, encoded: EncodedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's [start, end) character offsets in the concatenated texts.

        A token that covers only part of a multi-byte character spans the whole character.
        """
        cumulative_chars = np.cumsum(encoded.data & 0xC0 != 0x80)
        byte_offsets = lengths_to_offsets(self._token_bytes[encoded.ids])
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return packed token ids for distinct words, tokenizing and caching any cache misses."""
        if len(self._remembered) > MAX_CACHED_WORDS:
            self._remembered.clear()
        cached_ids = pa.array(
            map(self._remembered.get, words.to_numpy(False)), pa.large_binary()
        )
        is_cache_miss = cached_ids.is_null()
        new_words = words.filter(is_cache_miss)
        new_ids = self._tokenize(new_words)
        self._remembered.update(
            zip(new_words.to_numpy(False), new_ids.to_numpy(False), strict=True)
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _tokenize(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Tokenize words, concatenating them for speed where the tokenizer will re-split them."""
        raw_bytes, word_offsets = _concat_with_offsets(words)
        needs_split = ~_word_starts(np.frombuffer(raw_bytes, np.uint8))[word_offsets]
        needs_split[::WORDS_PER_TEXT] = True
        texts = [
            raw_bytes[start:end].decode()
            for start, end in pairwise(word_offsets[needs_split].tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), TOKEN_ID_DTYPE)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return _split_at_offsets(ids, id_offsets * TOKEN_ID_DTYPE.itemsize)

    def _ids(self, texts: list[str]) -> Iterator[list[int]]:
        for batch in batched(texts, TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


def _concat_with_offsets(values: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the values and their boundary offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _split_at_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Split a buffer at the given byte offsets. Inverse of `_concat_with_offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over all byte offsets, including the end.

    Regardless of context, a token starts at a space or newline after a visible character, at the
    character after a single newline, and at a punctuation mark after a letter or digit. Visible
    characters are printable ASCII and U+00C0 to U+07FF.
    """
    kinds = _BYTE_KINDS[np.pad(data, (2, 1))]
    prev2 = kinds[:-2]
    prev = kinds[1:-1]
    current = kinds[2:]
    after_visible = (prev >= _SYMBOL) | (prev2 == _TWO_BYTE_LEAD)
    return (
        after_visible & ((current == _SPACE) | (current == _LINE_BREAK))
        | (prev2 >= _SYMBOL) & (prev == _LINE_BREAK) & (current >= _TWO_BYTE_LEAD)
        | (prev == _ALPHANUMERIC) & (current == _PUNCTUATION)
    )
