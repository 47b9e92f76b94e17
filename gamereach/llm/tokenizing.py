"""Batch tokenization that encodes each distinct word once.

A tokenizer first splits text into pre-tokens and never merges across them. Some of those boundaries
can be detected from the two adjacent characters: before whitespace that follows non-whitespace, and
before a full stop or comma that follows a letter. This module calls the spans between such
boundaries *words*. A text's token IDs are the concatenation of its words' token IDs.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_BYTES = 4
# Together, these limits cap each worker's word cache at about 100 MB.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 24

WORD_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-z])(?=[.,])")
PROBE_TEXT = (
    "It's 12.5 km,  isn't it?\n\nYes...\tÉté, \u00a0 x.y ,z\r\n New York. e\u0301 東京 "
)


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SPACES = _byte_set(b" \t\n\r")
_PUNCTUATION = _byte_set(b".,")
_LETTERS = _byte_set(string.ascii_letters.encode())
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WIDE_SPACE_HINTS = _byte_set(b"\xc2\x80\x81\x9a\xa0")


@dataclass(frozen=True)
class EncodedTexts:
    """The words and token IDs of a batch of texts, in order.

    Attributes:
        words: Each word's text.
        ids: Each word's token IDs, packed as little-endian unsigned 32-bit integers.
        first_words: Word offsets. Text ``i`` spans ``words[first_words[i]:first_words[i + 1]]``.
    """

    words: pa.LargeStringArray
    ids: pa.LargeBinaryArray
    first_words: np.ndarray

    def word_chars(self) -> np.ndarray:
        return pc.utf8_length(self.words).to_numpy()

    def word_tokens(self) -> np.ndarray:
        return np.diff(_offsets(self.ids)) // ID_BYTES

    def text_ids(self) -> pa.LargeBinaryArray:
        return _with_offsets(self.ids, _offsets(self.ids)[self.first_words])


def _offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def _with_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of the same data buffer with new offsets."""
    buffers = [None, pa.py_buffer(offsets), values.buffers()[2]]
    return pa.Array.from_buffers(values.type, len(offsets) - 1, buffers)


def _word_offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous ``WORD_BOUNDARY`` matches."""
    text_offsets = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    candidates = np.flatnonzero(data[2:] <= ord("."))
    prev2 = data[candidates]
    prev = data[1:][candidates]
    curr = data[2:][candidates]
    ends_word = (prev > ord(" ")) & ((prev < 0x80) | ~_WIDE_SPACE_HINTS[prev2])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][candidates] = (_SPACES[curr] & ends_word) | (
        _PUNCTUATION[curr] & _LETTERS[prev]
    )
    is_boundary[text_offsets - text_offsets[0]] = True
    return np.flatnonzero(is_boundary) + text_offsets[0]


class WordEncoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str):
        # Spark allocates one core per task, so extra threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}

    def respects_words(self) -> bool:
        """Return whether whole-text and per-word encoding agree on a set of boundary edge cases."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text = " ".join(
            [PROBE_TEXT, *(token.content for token in added_tokens), PROBE_TEXT]
        )
        return (
            b"".join(self.encode_words(WORD_BOUNDARY.split(text)))
            == self.encode_words([text])[0]
        )

    def encode_words(self, words: list[str]) -> list[bytes]:
        cache = self._known
        token_ids = list(map(cache.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(token_ids) if ids is None], 1024
        ):
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(cache) + len(miss_indices) - MAX_CACHED_WORDS):
                cache.popitem()
            uncached_words = [words[i] for i in miss_indices]
            encodings = self._tokenizer.encode_batch_fast(
                uncached_words, add_special_tokens=False
            )
            for i, word, encoding in zip(miss_indices, uncached_words, encodings):
                token_ids[i] = ids = array("I", encoding.ids).tobytes()
                if len(word) <= MAX_CACHED_WORD_LENGTH:
                    cache[word] = ids
        return token_ids

    def encode_texts(self, texts: pa.Array) -> EncodedTexts:
        """Encode an array of non-null texts."""
        texts = texts.cast(pa.large_string())
        offsets = _word_offsets(texts)
        words = _with_offsets(texts, offsets)
        dict_array = words.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self.encode_words(unique_words), pa.large_binary()).take(
            dict_array.indices
        )
        return EncodedTexts(words, ids, np.searchsorted(offsets, _offsets(texts)))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return WordEncoder(definition)


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file to the executors. Its size scales with the vocabulary.

    Raises:
        ValueError: If the tokenizer merges across word boundaries, which breaks per-word encoding.
    """
    definition = Path(path).read_text(encoding="utf-8")
    if not word_encoder(definition).respects_words():
        raise ValueError(f"The tokenizer in {path} has tokens that span words.")
    return spark.sparkContext.broadcast(definition)
